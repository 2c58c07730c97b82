"""License notices found by templates with optional and replaceable wording.

A template is the wording of a notice with markup: ``[...]`` may be left out,
and ``{n}`` stands for up to n words of any kind (a name, a year). Each
template is compiled into a small automaton over words. A text matches where
the mandatory words follow each other exactly, whatever case, punctuation and
line breaks they are written with.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barrelhouse.llm.storage import read_table

#: Phrases that name a license wherever they stand, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices and their labels.
TEMPLATES = {
    "mit-notice": ["[this {6} is] [released] [licensed] [distributed] [available] under the [terms of the] mit license",
                   "permission is hereby granted free of charge to any person obtaining a copy of this software "
                   "and associated documentation files [the software] to deal in the software without restriction"],
    "apache-2.0": ["licensed under the apache license version 2 0 [the license]"],
    "gpl-2.0": ["licensed under the [terms of the] gnu general public license [as published by the free software "
                "foundation] [either] version 2",
                "redistribute it and or modify it under the terms of the gnu general public license as published by "
                "the free software foundation [either] version 2"],
    "gpl-3.0": ["licensed under the [terms of the] gnu general public license [as published by the free software "
                "foundation] [either] version 3",
                "redistribute it and or modify it under the terms of the gnu general public license as published by "
                "the free software foundation [either] version 3"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"],
    "cc-by": ["licensed under [a] [the] [creative commons] [cc] by 4 0",
              "licensed under [a] [the] creative commons attribution [{2} international] [{2} unported] license"],
    "cc-by-nc": ["licensed under [a] [the] [creative commons] [cc] by nc [4 0]",
                 "licensed under [a] [the] creative commons attribution noncommercial [{2} international] "
                 "[{2} unported] license"],
    "cc-by-sa": ["[licensed] [available] under [a] [the] [creative commons] [cc] by sa [4 0]",
                 "licensed under [a] [the] creative commons attribution sharealike [{2} international] "
                 "[{2} unported] license"],
    "lgpl": ["licensed under the [terms of the] gnu lesser general public license",
             "redistribute it and or modify it under the terms of the gnu lesser general public license"],
    "agpl": ["licensed under the [terms of the] gnu affero general public license",
             "redistribute it and or modify it under the terms of the gnu affero general public license"],
    "mpl-2.0": ["subject to the terms of the mozilla public license v 2 0",
                "licensed under the [terms of the] mozilla public license [version] [v] 2 0"],
    "all-rights-reserved": ["[copyright [c] {8}] all rights reserved"],
}

# Bytes other than 0-9, a-z (A-Z count as a-z) and non-ASCII ones part words.
_WORDS_ONLY = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                    for c in range(256))


@dataclass(frozen=True)
class Automaton:
    """Arcs of one template: state -> (word or None for any word, next state). The last state accepts."""

    arcs: tuple[tuple[tuple[bytes | None, int], ...], ...]
    skips: tuple[frozenset[int], ...]

    def longest(self, words: list[bytes], start: int) -> int:
        """Where the longest match that begins at ``start`` ends, or -1."""
        states, found = self.skips[0], -1
        last = len(self.arcs) - 1
        for at in range(start, len(words) + 1):
            if last in states:
                found = at
            if at == len(words) or not states:
                break
            word = words[at]
            states = frozenset().union(*(self.skips[to] for state in states for want, to in self.arcs[state]
                                         if want is None or want == word))
        return found

    @property
    def openers(self) -> frozenset[bytes]:
        """The words a match can begin with."""
        words = {want for state in self.skips[0] for want, _ in self.arcs[state]}
        if None in words:
            raise ValueError("a template cannot begin with replaceable words")
        return frozenset(words)


def compile_template(template: str) -> Automaton:
    """Build the automaton of a template; groups may be nested."""
    arcs: list[list[tuple[bytes | None, int]]] = [[]]
    free: list[set[int]] = [set()]

    def state() -> int:
        arcs.append([])
        free.append(set())
        return len(arcs) - 1

    at, open_groups = 0, []
    for token in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
        if token == "[":
            open_groups.append(at)
        elif token == "]":
            free[open_groups.pop()].add(at)
        elif token[0] == "{":
            before = [at]
            for _ in range(int(token[1:-1])):
                after = state()
                arcs[at].append((None, after))
                at = after
                before.append(at)
            for earlier in before[:-1]:
                free[earlier].add(at)
        else:
            after = state()
            arcs[at].append((token.encode(), after))
            at = after
    if open_groups:
        raise ValueError(f"unclosed group in template: {template}")

    reach = []
    for first in range(len(arcs)):
        seen, todo = {first}, [first]
        while todo:
            for to in free[todo.pop()] - seen:
                seen.add(to)
                todo.append(to)
        reach.append(frozenset(seen))
    return Automaton(tuple(map(tuple, arcs)), tuple(reach))


def _required(template: str) -> str:
    """The longest run of words that every match of the template holds."""
    depth, runs = 0, [[]]
    for token in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
        if token in "[]" or token[0] == "{":
            depth += {"[": 1, "]": -1}.get(token, 0)
            runs.append([])
        elif not depth:
            runs[-1].append(token)
    return " ".join(max(runs, key=lambda run: len(" ".join(run))))


class LicenseScanner:
    """Finds phrases and template matches in one text."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, list[str]]):
        self.phrases = [(f" {phrase} ".encode(), len(phrase.split()), label) for phrase, label in phrases.items()]
        self.templates = []
        for label, wordings in templates.items():
            for wording in wordings:
                automaton = compile_template(wording)
                self.templates.append((f" {_required(wording)} ".encode(), automaton, automaton.openers, label))

    def scan(self, text: str | None) -> tuple[int, int, int | None, int | None, str, str, float]:
        """Words, phrase places, first and last of these, phrase labels, all labels, share of license wording."""
        words = (text or "").encode().translate(_WORDS_ONLY).split()
        line = b" " + b" ".join(words) + b" "
        places, labels, spans = [], set(), []
        for phrase, length, label in self.phrases:
            at = line.find(phrase)
            place = counted = 0
            while at >= 0:
                place, counted = place + line.count(b" ", counted, at), at
                places.append(place)
                spans.append((places[-1], places[-1] + length))
                labels.add(label)
                at = line.find(phrase, at + 1)
        every = set(labels)
        for required, automaton, openers, label in self.templates:
            if required in line:
                at = 0
                while at < len(words):
                    end = automaton.longest(words, at) if words[at] in openers else -1
                    if end > at:
                        spans.append((at, end))
                        every.add(label)
                    at = max(end, at + 1)
        covered, reached = 0, 0
        for start, end in sorted(spans):
            covered += max(0, end - max(start, reached))
            reached = max(reached, end)
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(labels)), ",".join(sorted(every)), covered / max(len(words), 1))


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: dict[str, str] | None = None, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """License notices in every whole text; one row per row of ``docs``.

    ``n_words`` counts the words; ``n_base``, ``first_word`` and ``last_word`` are
    the number of places where a phrase stands and the first and last of them
    (words count from 0; null without any); ``base_labels`` are the phrases'
    labels and ``labels`` those of templates too, distinct, sorted and joined by
    commas; ``score`` is the share of words that belong to license wording. A
    null text counts as empty. Other columns are ignored.
    """
    phrases = PHRASES if phrases is None else phrases
    templates = TEMPLATES if templates is None else templates
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()]
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(phrases, templates)
        for batch in batches:
            rows = [scanner.scan(text.as_py()) for text in batch.column(1)]
            found = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(found, types))],
                                             names=[id_column, *names])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        run, f"`{id_column}` {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
             "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in all documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
