"""Main text of web pages by a minimum cut between content and boilerplate.

A page is read as a row of text blocks. For each block, what is known about it
(the elements around it, their names, its length, how much of it is links)
gives a cost for calling it content and a cost for calling it boilerplate.
Neighbouring blocks, and blocks of the same parent element, pay for being
called differently. An element whose name speaks for boilerplate costs something
once if any ordinary text in it is called content, so much text outweighs its
name; the same holds for forms, which some sites put around whole pages, and for
menus that are never closed. The cheapest labelling of all together is a minimum
cut, found as a maximum flow.

What a block's own text costs comes from a classifier. It learns from pages that
mark their article and their menus, and judges the blocks that nothing marks.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelhouse.llm.storage import read_table

#: Elements whose text is never shown as part of a page's body. Those that hold
#: nothing but text run to the end of the page if they are not closed.
UNSEEN_RAW = "script style title textarea iframe".split()
UNSEEN = frozenset("noscript template select svg math object video audio canvas button".split())
#: Elements that do not end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark picture q "
                   "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and roles that hold the article, and those that never do.
ARTICLE = frozenset("article main".split())
AROUND = frozenset("nav aside footer menu dialog navigation banner contentinfo complementary search alert "
                   "alertdialog menubar toolbar".split())
#: Words in class names and ids that speak for boilerplate, and for content.
AROUND_NAMES = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer disqus footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice "
    "notification pager pagination popup promo promotion promoted recommended related replies reply respond share "
    "sharing sidebar signup skip social sponsor sponsored subscribe subscription teaser toolbar widget".split())
ARTICLE_NAMES = frozenset("article content entry main post story".split())
#: Elements that end an open element of the same kind.
CLOSES_SAME = frozenset("p li dt dd tr td th option".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(UNSEEN_RAW)})(?=[\s/>])(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_HIDING_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.IGNORECASE)
_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")

#: What a block's surroundings count for, in the unit of the costs.
SURE = 40.0
INSIDE = 16.0
NAMED = 4.0
#: What an element named like boilerplate costs as content, and what a block in it
#: pays for being content without it: less than an article's text is sure of.
NAMED_AROUND = 16.0
ALONE = 12.0
#: What two neighbours pay for different labels, at most.
SMOOTH = 2.0
#: What a block's own text counts for, at most.
TEXT = 6.0
#: Weights of a block's features before anything is learned, and how many blocks they are worth.
WEIGHTS = (-1.0, 6.0, 1.5, -6.0)
PRIOR = 20.0
#: Pages that the classifier learns from.
SAMPLE_PAGES = 2000


def _element_evidence(tag: str, attributes: str, around: float, doubted: bool, closed: bool) -> tuple[float, bool]:
    """Evidence for content (above 0) or boilerplate (below) for all text of an element, and whether it raises doubt.

    ``doubted`` says that an element around it does, ``closed`` that it has an end tag.
    """
    if around <= -SURE:
        return around, False
    names, roles = set(), {tag}
    for kind, *values in _ATTRIBUTE.findall(attributes):
        kind, value = kind.lower(), "".join(values)
        if kind == "role":
            roles.add(value.lower())
        elif kind in ("class", "id"):
            names.update(part.lower() for part in _PARTS.findall(value))
        elif kind == "hidden" and value.lower() != "false" or kind == "style" and _HIDING_STYLE.search(value):
            # A page hidden as a whole is shown once its scripts have run.
            if tag not in ("html", "body"):
                return -SURE, False
    if roles & AROUND or tag == "header" and around < INSIDE:
        return (-SURE, False) if closed else (0.0, True)
    if tag == "form":
        return 0.0, True
    named = bool(names & AROUND_NAMES) and tag not in ("html", "body")
    # Comments and teasers are often articles of their own, named as what they are.
    if roles & ARTICLE and not (doubted and named):
        return INSIDE, False
    if named and (doubted or not names & ARTICLE_NAMES):
        return 0.0, True
    if names & ARTICLE_NAMES and around < INSIDE and tag not in ("html", "body"):
        return NAMED, False
    return around, False


def _closed_elements(tokens: list[re.Match]) -> dict[int, int]:
    """Where each element that is closed begins and ends, of the kinds whose end matters."""
    ends: dict[int, int] = {}
    begun: dict[str, list[int]] = {tag: [] for tag in (*UNSEEN, *AROUND, "header")}
    for match in tokens:
        tag = (match[3] or "").lower()
        if tag in begun:
            if not match[2]:
                if not match[4].endswith("/"):
                    begun[tag].append(match.start())
            elif begun[tag]:
                ends[begun[tag].pop()] = match.end()
    return ends


def text_blocks(page: str) -> tuple[list[tuple[str, float, int, int, int]], list[int]]:
    """The blocks of a page, and the elements named like boilerplate.

    A block is (text, evidence of its elements, characters inside links, number of
    its parent element, innermost element named like boilerplate or -1). For each
    element so named, the next one around it is given, or -1.
    """
    blocks: list[tuple[str, float, int, int, int]] = []
    doubts: list[int] = []
    stack: list[tuple[str, float, int, int]] = [("", 0.0, 0, -1)]
    parts: list[str] = []
    linked, in_link, elements, reached = 0, False, 0, 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append((text, stack[-1][1], min(linked, len(text)), *stack[-1][2:]))
            parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if in_link:
                linked += len(text)

    tokens = list(_TOKEN.finditer(page))
    ends = _closed_elements(tokens)
    for match in tokens:
        if match.start() < reached:
            continue
        add(page[reached:match.start()])
        tag = (match[3] or "").lower()
        reached = ends.get(match.start(), match.end()) if tag in UNSEEN else match.end()
        if not tag:
            continue
        if tag in UNSEEN or tag in UNSEEN_RAW:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not match[2]
            elif tag == "br":
                parts.append(" ")
            continue
        end_block()
        if match[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in VOID and not match[4].endswith("/"):
            if tag in CLOSES_SAME and stack[-1][0] == tag:
                stack.pop()
            elements += 1
            _, around, _, doubt = stack[-1]
            closed = match.start() in ends or tag not in AROUND and tag != "header"
            evidence, named = _element_evidence(tag, match[4], around, doubt >= 0, closed)
            if named:
                doubts.append(doubt)
                doubt = len(doubts) - 1
            stack.append((tag, evidence, elements, doubt))
    add(page[reached:])
    end_block()
    return blocks, doubts


def _features(text: str, linked: int) -> tuple[float, float, float, float]:
    """What the classifier knows of a block: its length, whether it ends like a sentence, and its share of links."""
    words = text.count(" ") + 1
    return 1.0, min(words, 40) / 40, float(text.endswith((".", "!", "?", ":", "”", '"', "…"))), linked / len(text)


def _block_evidence(text: str, evidence: float, linked: int, weights: tuple[float, ...]) -> float:
    """Add what the text itself says where its elements leave it open."""
    if abs(evidence) >= INSIDE:
        return evidence
    said = sum(w * x for w, x in zip(weights, _features(text, linked)))
    return evidence + min(max(said, -TEXT), TEXT)


def fit_weights(features: np.ndarray, content: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression whose two classes count alike; its log odds are costs.

    Without blocks of both classes the weights are ``WEIGHTS``, and few blocks move
    them little.
    """
    if not content.any() or content.all():
        return WEIGHTS
    weights, start = np.array(WEIGHTS), np.array(WEIGHTS)
    balance = np.where(content, 0.5 / content.mean(), 0.5 / (1 - content.mean()))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (balance * (content - p)) - PRIOR * (weights - start)
        curve = (features * (balance * p * (1 - p))[:, None]).T @ features + PRIOR * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights.tolist())


def minimum_cut(evidence: list[float], edges: list[tuple[int, int, float]],
                needs: Iterable[tuple[int, int, float]] = ()) -> list[bool]:
    """Label nodes True (content) or False at the least total cost.

    A node pays ``evidence`` if it is positive and the label False, or its
    negative if the label is True; an edge pays its weight if its ends differ,
    and one of ``needs`` only if its first end is True and its second False.
    Flow runs from positive to negative nodes; what positive nodes can
    still reach afterwards is content.
    """
    arcs: list[list[int]] = [[] for _ in evidence]
    heads: list[int] = []
    room: list[float] = []
    for a, b, weight, back in chain(((*edge, edge[2]) for edge in edges), ((*need, 0.0) for need in needs)):
        arcs[a].append(len(heads))
        arcs[b].append(len(heads) + 1)
        heads += [b, a]
        room += [weight, back]
    left = list(evidence)
    tiny = 1e-9
    while True:
        level = [-1] * len(left)
        queue = deque(n for n, e in enumerate(left) if e > tiny)
        for n in queue:
            level[n] = 0
        reached_sink = False
        while queue:
            n = queue.popleft()
            reached_sink |= left[n] < -tiny
            for arc in arcs[n]:
                if room[arc] > tiny and level[heads[arc]] < 0:
                    level[heads[arc]] = level[n] + 1
                    queue.append(heads[arc])
        if not reached_sink:
            return [depth >= 0 for depth in level]
        tried = [0] * len(left)
        for source, depth in enumerate(level):
            path: list[int] = []
            node = source
            while depth == 0 and left[source] > tiny:
                if left[node] < -tiny:
                    flow = min([left[source], -left[node], *(room[arc] for arc in path)])
                    left[source] -= flow
                    left[node] += flow
                    for arc in path:
                        room[arc] -= flow
                        room[arc ^ 1] += flow
                    path, node = [], source
                elif tried[node] < len(arcs[node]):
                    arc = arcs[node][tried[node]]
                    if room[arc] > tiny and level[heads[arc]] == level[node] + 1:
                        path.append(arc)
                        node = heads[arc]
                    else:
                        tried[node] += 1
                elif path:
                    node = heads[path.pop() ^ 1]
                    tried[node] += 1
                else:
                    break


def main_text(page: str | None, weights: tuple[float, ...] = WEIGHTS) -> str:
    """The article of a page: its blocks in order, joined by line breaks; empty if there is none."""
    blocks, doubts = text_blocks(page or "")
    edges, needs, last_of = [], [], {}
    for at, (_, known, _, parent, doubt) in enumerate(blocks):
        # A menu or footer says nothing about the text next to it.
        if known <= -SURE:
            continue
        if doubt >= 0:
            needs.append((at, len(blocks) + doubt, ALONE))
        if at and blocks[at - 1][1] > -SURE and blocks[at - 1][4] == doubt:
            apart = abs(parent - blocks[at - 1][3])
            edges.append((at - 1, at, SMOOTH / (1 + min(apart, 8) / 4)))
        if last_of.get(parent, at - 1) != at - 1:
            edges.append((last_of[parent], at, SMOOTH / 2))
        last_of[parent] = at
    needs += [(len(blocks) + inner, len(blocks) + outer, ALONE) for inner, outer in enumerate(doubts) if outer >= 0]
    evidence = [_block_evidence(text, known, linked, weights) for text, known, linked, *_ in blocks]
    content = minimum_cut(evidence + [-NAMED_AROUND] * len(doubts), edges, needs)
    return "\n".join(block[0] for block, keep in zip(blocks, content) if keep)


def learn_weights(pages: DataFrame, html_column: str = "html", sample_pages: int = SAMPLE_PAGES) -> tuple[float, ...]:
    """Fit the text classifier on the blocks that a sample of pages marks as article or as boilerplate.

    The sample is the ``sample_pages`` pages with the smallest hash, so reruns agree.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = [(*_features(text, linked), known > 0) for page in batch.column(0).to_pylist()
                      for text, known, linked, _, doubt in text_blocks(page or "")[0]
                      if abs(known) >= INSIDE and (known < 0 or doubt < 0)]
            table = np.array(marked, dtype=np.float64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in table.T], names=names)

    names = ["one", "length", "sentence", "links", "content"]
    sample = pages.select(html_column).orderBy(F.xxhash64(html_column)).limit(sample_pages)
    found = sample.mapInArrow(run, ", ".join(f"{c} double" for c in names)).toArrow()
    table = np.stack([found[c].to_numpy() for c in names], axis=1)
    return fit_weights(table[:, :4], table[:, 4] > 0)


def extract_main_text(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url"),
                      weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The columns ``keep``, ``text`` and ``n_chars`` (its code points) for every row of ``pages``.

    ``text`` is the article without menus, headers, footers, sidebars, notices,
    adverts, forms and comments. It is empty for a page without an article and
    for null or empty html. Whole pages are read, however long. ``weights`` come
    from ``learn_weights``.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [main_text(page.as_py(), weights) for page in part.column(len(keep))]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(texts, pa.string()), pa.array(np.array([*map(len, texts)], np.int64))],
                    names=[*keep, "text", "n_chars"])

    kinds = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in keep)
    return pages.select(*keep, html_column).mapInArrow(run, f"{kinds}text string, n_chars bigint")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, weights=learn_weights(pages))
