import random
import re
from collections import Counter

import numpy as np
import pytest

from barrelhouse.llm import repeats

SCHEMA = "doc_id bigint, text string, id string, start int"


def expected(rows, width):
    """Compare every window with all earlier ones."""
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, *_ in rows]
    first = {}
    places = sorted((own is not None, own or 0, start, row) for row, (own, *_) in enumerate(rows)
                    for start in range(len(texts[row]) - width + 1))
    gone = [set() for _ in rows]
    for has_id, own, start, row in places:
        place = (has_id, own, start)
        if first.setdefault(tuple(texts[row][start:start + width]), place) != place:
            gone[row].update(range(start, start + width))
    return Counter((own, len(words), len(lost), " ".join(w for i, w in enumerate(words) if i not in lost))
                   for (own, *_), words, lost in zip(rows, texts, gone))


def found(spark, rows, width):
    made = repeats.without_repeats(spark.createDataFrame(rows, SCHEMA), width=width)
    return Counter(tuple(r) for r in made.collect())


@pytest.mark.parametrize("width", [3, 12, 20])
def test_same_words_go_as_comparing_all_windows(spark, width):
    rng = random.Random(width)
    passages = [[rng.choice("abcdefgh") + rng.choice("ABC") for _ in range(rng.randrange(1, 50))] for _ in range(25)]
    rows = []
    for own in rng.sample(range(-90, 90), 120):
        words = [w for _ in range(rng.randrange(6)) for w in rng.choice([*passages, ["x"] * rng.randrange(45)])]
        for _ in range(rng.randrange(3)):
            words.insert(rng.randrange(len(words) + 1), f"n{rng.randrange(10**6)}")
        rows.append((own, rng.choice([" ", "\n\t ", "  "]).join(words), "clash", 1))
    assert found(spark, rows, width) == expected(rows, width)


def test_nulls_repeated_rows_and_long_texts(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    long = " ".join(f"n{i}" for i in range(200_000))
    rows = [(5, passage, "a", 1), (5, passage, "a", 1), (6, passage + " tail", "a", 1), (7, None, "a", 1), (8, "", None, None),
            (9, " \n", "a", 1), (10, passage.upper(), "a", 1), (11, long, "a", 1), (12, "start " + long, "a", 1)]
    assert found(spark, rows, 20) == expected(rows, 20)
    rows.append((None, passage, "a", 1))
    assert found(spark, rows, 20) == expected(rows, 20)


def test_texts_that_share_an_id_keep_a_passage_once(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [(1, "one " + passage, "a", 1), (1, "two " + passage, "a", 1)]
    assert sorted(n for _, _, n, _ in found(spark, rows, 20)) == [0, 25]


def test_tables_without_rows_or_repeats(spark):
    assert not found(spark, [], 20)
    rows = [(i, f"only {i} " * 9, "a", 1) for i in range(3)]
    assert found(spark, rows, 20) == expected(rows, 20)


def test_first_minimum():
    values = np.array([5, 3, 3, 9, 1, 1, 7])
    assert repeats.first_minimum(values, 3).tolist() == [1, 1, 4, 4, 4]
    assert repeats.window_lengths(20) == [5, 10, 20] and repeats.window_lengths(3) == [3]
