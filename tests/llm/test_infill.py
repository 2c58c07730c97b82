import hashlib
import random

import pytest

from barrelhouse.llm import infill

SCHEMA = "doc_id bigint, text string, form string, output int"


def expected(own, text, seed="1", marks=("<P>", "<S>", "<M>")):
    """Form and new text, cut with Python's own code points."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if own is None else own}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in marks) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    first, second = sorted(x % (len(text) + 1) for x in h[:2])
    p, m, s = text[:first], text[first:second], text[second:]
    if h[3] % 100 < 20:
        return len(text), "spm", first, second - first, marks[1] + s + marks[0] + p + marks[2] + m
    return len(text), "psm", first, second - first, marks[0] + p + marks[1] + s + marks[2] + m


def made_up_texts():
    """Random texts of one to four bytes a character, and odd ones."""
    rng = random.Random(3)
    alphabet = "ab <>PSM\n" + "éß" + "字テ" + "😀𝒳" + "é"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(600)]
    texts += [None, "", "a", "é", "😀", "x <M> y", "<", "字" * 400_000 + "end", "plain ascii " * 100_000]
    return [(i * 7 - 50, text, "clash", 1) for i, text in enumerate(texts)] + [(None, "no id", "c", 1)] * 2


def test_same_texts_as_cutting_strings(spark):
    rows = made_up_texts()
    found = infill.fill_in_middle(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r)[1:] for r in found] == [expected(own, text) for own, text, *_ in rows]
    assert {r["form"] for r in found} == {"plain", "spm", "psm"}


def test_the_text_comes_back(spark):
    rows = [r for r in made_up_texts() if r[0] is not None]
    made = infill.fill_in_middle(spark.createDataFrame(rows, SCHEMA), plain_percent=0, spm_percent=50)
    back = made.select("doc_id", infill.original_text(made["output"], made["form"]).alias("text")).collect()
    assert {r["doc_id"]: r["text"] for r in back} == {own: text or "" for own, text, *_ in rows}


def test_other_sentinels_and_an_empty_table(spark):
    marks = ("<|prefix|>", "<|suffix|>", "<|middle|>")
    rows = [(i, "some <P> text", "c", 1) for i in range(40)]
    made = infill.fill_in_middle(spark.createDataFrame(rows, SCHEMA), seed="x", sentinels=marks)
    assert [tuple(r)[1:] for r in made.collect()] == [expected(own, text, "x", marks) for own, text, *_ in rows]
    assert made.where(infill.original_text(made["output"], made["form"], marks) != "some <P> text").count() == 0
    assert infill.fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        infill.fill_in_middle(spark.createDataFrame([], SCHEMA), sentinels=("aba", "x", "y"))
