import random
from collections import Counter

import pytest

from barrelhouse.llm import jaccard
from barrelhouse.llm.components import connected_components
from tests.llm.brute import shingles, smallest_ids

SCHEMA = "doc_id bigint, text string, set_id string, root int"


def expected(rows):
    sets = [shingles(text) for _, text, *_ in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    return Counter(zip([r[0] for r in rows], map(len, sets), smallest_ids([r[0] for r in rows], links)))


def variants(seed, groups, size):
    """Texts made up of random words, and copies with a few words changed."""
    rng = random.Random(seed)
    rows = []
    for _ in range(groups):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([4, 9, 30, 80, 300]))]
        for _ in range(rng.randrange(1, size)):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 12))):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(50)}"
            rows.append((len(rows) + 1, " ".join(copy), "clash", 1))
    rng.shuffle(rows)
    return rows


def test_same_groups_as_comparing_all_pairs(spark):
    rows = variants(1, groups=40, size=9)
    found = jaccard.link_similar_texts(spark.createDataFrame(rows, SCHEMA))
    assert Counter(tuple(r) for r in found.collect()) == expected(rows)


def test_nulls_blanks_short_long_and_repeated_rows(spark):
    long = " ".join(f"n{i}" for i in range(60_000))
    rows = [(1, None, "a", 1), (2, "", "a", 1), (3, " \t\n", "a", 1), (4, "Two Words", "a", 1), (9, "two  words", "a", 1),
            (9, "two  words", "a", 1), (None, "two words", "a", 1), (None, None, "a", 1), (5, long, None, None),
            (6, long + " end", None, None), (7, "one two three four five", "a", 1), (8, "one two three four six", "a", 1)]
    found = jaccard.link_similar_texts(spark.createDataFrame(rows, SCHEMA))
    blank = {1, 2, 3}
    want = Counter()
    for (own, size, first), n in expected(rows).items():
        want[own, size, own if own in blank else first] += n
    assert Counter(tuple(r) for r in found.collect()) == want


def test_empty_table(spark):
    assert jaccard.link_similar_texts(spark.createDataFrame([], SCHEMA)).collect() == []


def test_threshold_is_checked(spark):
    with pytest.raises(ValueError):
        jaccard.link_similar_texts(spark.createDataFrame([], SCHEMA), percent=50)


def test_one_document_of_each_group_stays(spark):
    rows = variants(2, groups=12, size=6)
    rows += [rows[0], (None, None, "x", 2), (None, "alone here", "x", 2)]
    kept = jaccard.one_of_each_group(spark.createDataFrame(rows, SCHEMA)).collect()
    firsts = {first for _, _, first in expected(rows[:-3])}
    assert sorted(r["doc_id"] for r in kept if r["doc_id"] is not None) == sorted(firsts)
    assert {r["text"] for r in kept if r["doc_id"] is None} == {None, "alone here"}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(links, "x bigint, y bigint"), "x", "y").collect()
    assert {tuple(r) for r in found} == {(i, 10) for i in range(10, 61)} | {(i, 100) for i in range(100, 140)}
    assert len(found) == 91
