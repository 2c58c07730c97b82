import base64
import gzip
import hashlib
import random
from itertools import product

import pytest

from barrelhouse.llm import pages, warc

# Made up for the tests.
PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<header><div>Site name</div></header><div class="cookie-notice">We use cookies.</div>
<div id=sidebar><p>Popular posts of all time, with quite a long text in this place.</p></div>
<div class="c"><h2>Title &amp;   more</h2><p>First paragraph of this story, which is a long text with many words.
<p>Second one with a <a href=x>link</a> inside,<br>and enough words to be read as text.</p></div>
<div class="comments"><p>Reader: I liked this long and winding story a lot, thanks for it.</p></div>
<form><p>Sign up for more of this</p></form><ul><li><a href=y>Home</a><li><a href=y>About us</a></ul></body></html>"""


def test_main_text_without_an_article_element():
    assert pages.main_text(PAGE) == (
        "Title & more\nFirst paragraph of this story, which is a long text with many words.\n"
        "Second one with a link inside, and enough words to be read as text.")


def test_everything_in_an_article_stays_but_its_comments():
    page = ("<nav>Menu</nav><article><header><h1>A</h1></header><p><b>In.<br><p>x | y</p><table><tr><td>1<td>2</table>"
            "<section id='comments'>No</section></article><footer>&copy; me</footer>")
    assert pages.main_text(page) == "A\nIn.\nx | y\n1\n2"


@pytest.mark.parametrize("attributes, shown", [
    ('class="overflow-hidden"', True), ('style="overflow:hidden"', True), ('class="lg:hidden"', True),
    ('data-state="hidden"', True), ('data-hidden="1"', True), ("hidden=false", True), ("", True),
    ("hidden", False), ('HIDDEN=""', False), ('style="color:red; display: none"', False), ("style=visibility:hidden", False)])
def test_only_hidden_elements_are_left_out(attributes, shown):
    page = f"<body {attributes}><article><p>Text.</p></article></body>"
    assert pages.main_text(page) == "Text."
    assert pages.main_text(page.replace("body", "div")) == ("Text." if shown else "")


@pytest.mark.parametrize("wrapper", ['id="page" class="site has-sidebar"', 'class="widget-area-left layout"'])
def test_text_outweighs_the_name_of_a_wrapper(wrapper):
    # Made up for the test.
    menu = "<nav>Menu</nav><div class=share><a href=x>Share this</a></div>"
    assert pages.main_text(f"<div {wrapper}>{menu}<article><p>Short.</p></article></div>") == "Short."
    assert pages.main_text(f"<main><div {wrapper}>{menu}<article><p>Short.</p></article></div></main>") == "Short."
    long = ["Title", *["This is a sentence of a long text that goes on and on. " * 5] * 5, "Short end."]
    paragraphs = "".join(f"<p>{text}</p>" for text in long)
    assert pages.main_text(f"<div {wrapper}>{menu}{paragraphs}</div>") == "\n".join(map(str.strip, long))


def test_comments_stay_out_however_they_are_nested():
    # Made up for the test.
    comment = "<li class=comment><article class=comment-body><div class=comment-content><p>{}</p></div></article></li>"
    text = "I liked this story a lot, and I will read it again with my friends. " * 4
    comments = f"<div id=comments><ol class=comment-list>{comment.format(text) * 20}</ol></div>"
    for article in ("<article><p>Text.</p></article>{}", "<main><p>Text.</p>{}</main>", "<article><p>Text.</p>{}</article>"):
        assert pages.main_text(article.format(comments)) == "Text."


@pytest.mark.parametrize("before", [
    "<head><meta charset=utf-8><title>T</title><body>", "<svg viewBox='0 0 1 1'/>", "<script src='a.js' />", "<iframe src=x />",
    "<video-player></video-player>", "<button-group>", "<title-bar/>", "<button>", "<video src=x>", "<button><button>no</button>",
    "<svg><svg></svg><text>no</text></svg>", "<select><option>no</select>", "<script>no</script >", "<style>no</style\n>",
    "<noscript><p>no</p></noscript>", "<template><article>no</article></template>"])
def test_unseen_elements_end_where_they_should(before):
    assert pages.main_text(f"{before}<article><p>First.</p><p>Last.</p></article>") == "First.\nLast."


LONG = "A paragraph of the article that goes on for a while, since it has much to say about its subject. "


@pytest.mark.parametrize("page,text", [
    ("<form id=page><ul><li><a>Home</a></ul><article><p>One.</p><p>Two.</p></article></form>", "One.\nTwo."),
    ("<form id=page><a>Home</a>" + f"<p>{LONG}</p>" * 12 + "<label>Name</label></form>", "\n".join([LONG.strip()] * 12)),
    ("<nav><ul><li><a>Home</a><li><a>News</a></ul><article><p>One.</p><p>Two.</p></article>", "One.\nTwo."),
    ("<nav><p>A closed menu.</p></nav><article><p>One.</p></article>", "One."),
    ("<p>The office is closed today.</p><p>Call again tomorrow.</p>", "The office is closed today.\nCall again tomorrow."),
    ("<article><p>Text.</p><form><label>Your email</label><p>Leave a reply.</p></form></article>", "Text.")])
def test_text_outweighs_what_is_wrapped_around_it(page, text):
    assert pages.main_text(page) == text


def test_classifier_learns_from_marked_pages(spark):
    poem = ["The wind went over the sea", "and nobody heard it go", "but the gulls, and you, and me"]
    marked = "<nav><p>Home.</p><p>News.</p></nav><article>" + "".join(f"<p>{line}</p>" for line in poem) + "</article>"
    table = spark.createDataFrame([(1, marked, "x")] * 100 + [(2, None, "x")], "page_id int, html string, one string")
    weights = pages.learn_weights(table)
    plain = "".join(f"<p>{line}</p>" for line in poem)
    assert pages.main_text(plain, weights) == "\n".join(poem)
    assert pages.learn_weights(table.limit(0)) == pages.WEIGHTS


@pytest.mark.parametrize("page", [None, "", "<" * 5000, "<a " + "x='" * 3000, "<!-- never closed", "<script>x"])
def test_pages_without_text(page):
    assert pages.main_text(page) == ""


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(8)
    for _ in range(150):
        n = rng.randint(1, 7)
        evidence = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(labels):
            return sum(max(e, 0) if not x else max(-e, 0) for e, x in zip(evidence, labels)) \
                + sum(w for a, b, w in edges if labels[a] != labels[b])

        assert cost(pages.minimum_cut(evidence, edges)) == pytest.approx(min(map(cost, product([True, False], repeat=n))))
        needs = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(n) if a != b and rng.random() < 0.3]

        def cost_with_needs(labels):
            return cost(labels) + sum(w for a, b, w in needs if labels[a] and not labels[b])

        assert cost_with_needs(pages.minimum_cut(evidence, edges, needs)) == pytest.approx(
            min(map(cost_with_needs, product([True, False], repeat=n))))


def test_texts_of_a_table(spark):
    long = "<article>" + "<p>Some words.</p>" * 20_000 + "</article>"
    rows = [(1, "u", PAGE, 5), (None, None, None, 5), (2, "u", long, 5), (2, "u", long, 5)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")
    found = pages.extract_main_text(table).collect()
    assert sorted(r["n_chars"] for r in found) == sorted([len(pages.main_text(PAGE)), 0, 240_000 - 1, 240_000 - 1])
    assert pages.extract_main_text(table.limit(0)).collect() == []


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warc"))
    rows = [(i, f"http://h/{i}", f"<p>{i % 40} é</p>" * (i % 5), 1) for i in range(200)]
    rows += [(500, None, None, 1), (None, "http://h/x y", "alone", 1), (None, None, rows[7][2], 1), rows[199], rows[199],
             (501, "http://h/big", "x" * 3_000_000, 1)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, payload int")
    return rows, folder, warc.write_archives(table, folder), table


def test_archives_read_back(archive):
    rows, folder, index, _ = archive
    newest = {}
    for own, _, text, _ in rows:
        newest[text or ""] = max(newest.get(text or "", -1), -1 if own is None else own)
    want = []
    for own, _, text, _ in rows:
        data, first = (text or "").encode(), newest[text or ""]
        revisit = first >= 0 and first != own
        want.append((own, "revisit" if revisit else "response", first if revisit else None, None if revisit else data,
                     base64.b32encode(hashlib.sha1(data).digest()).decode(), len(data)))
    found = [(r["id"], r["record_type"], r["refers_to"], None if r["payload"] is None else bytes(r["payload"]),
              r["payload_digest"], r["payload_bytes"]) for r in warc.read_records(index, folder).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_selected_records_only(archive):
    _, folder, index, _ = archive
    found = warc.read_records(index.where("id % 7 = 0"), folder).collect()
    assert sorted(r["id"] for r in found) == sorted(r["id"] for r in index.where("id % 7 = 0").collect())
    assert warc.read_records(index.limit(0), folder).collect() == []


def test_files_are_plain_archives(archive):
    _, folder, index, _ = archive
    name = index.first()["file"]
    with gzip.open(f"{folder}/{name}") as file:
        text = file.read()
    assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n")
    assert text.count(b"WARC-Record-ID: ") == index.where(f"file = '{name}'").count()


def test_small_payloads_are_never_revisits(archive, tmp_path):
    *_, table = archive
    index = warc.write_archives(table, str(tmp_path), least_revisit_bytes=20)
    assert index.where("record_type = 'revisit' and payload_bytes < 20").count() == 0
    assert index.where("record_type = 'revisit'").count() > 0


def test_damage_is_noticed(archive):
    _, folder, index, _ = archive
    row = index.where("id = 501").first()
    other = index.where("id = 501").withColumnRenamed("offset", "was").selectExpr("*", "was + 1 as offset")
    assert row["payload_bytes"] == 3_000_000
    with pytest.raises(Exception, match="header|incorrect|damaged"):
        warc.read_records(other, folder).collect()
