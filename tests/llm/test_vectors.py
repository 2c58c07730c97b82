from collections import Counter

import numpy as np
import pytest

from barrelhouse.llm import neardup, topk
from tests.llm.brute import smallest_ids

SCHEMA = "vec_id bigint, embedding array<float>, label int, node string, score int"
NAN = float("nan")


def table(spark, rows):
    return spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Random vectors, close copies of some, equal rows, and vectors that cannot be compared."""
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 16))
    found = []
    for i in range(700):
        noise = rng.choice([0.02, 0.15, 0.5, 1.5])
        found.append((i, (centres[i % 12] + noise * rng.normal(size=16)).astype(np.float32).tolist(), i % 3))
    found += [found[5], found[5], (None, found[7][1], found[7][2]), (900, None, 1), (901, [0.0] * 16, 1),
              (902, [NAN] * 16, 1), (903, [1.0, None], 1), (904, [], 1), (905, found[9][1], None), (906, [1.0, 2.0], 1),
              (907, [2.0, 4.0], 1), (908, [float("inf")] * 16, 1)]
    return found


def usable(vector):
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector)


def test_links_equal_comparing_all_pairs(spark, rows):
    unit = [np.array(v, float) / np.linalg.norm(v) if usable(v) and any(v) and label is not None else None
            for _, v, label in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i)
             if unit[i] is not None and unit[j] is not None and len(unit[i]) == len(unit[j])
             and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.93]
    counts = Counter(n for link in links for n in link)
    ids = [r[0] for r in rows]
    firsts = smallest_ids(ids, links)
    want = Counter((own, counts[i], first, own is not None and own == first) for i, (own, first) in enumerate(zip(ids, firsts)))
    found = neardup.link_near_duplicates(table(spark, rows))
    assert Counter(tuple(r) for r in found.collect()) == want


def test_long_lists_in_blocks(spark, rows, monkeypatch):
    whole = Counter(tuple(r) for r in neardup.link_near_duplicates(table(spark, rows)).collect())
    monkeypatch.setattr(neardup, "BLOCK", 50)
    monkeypatch.setattr(neardup, "LIST_SIZE", 100)
    assert Counter(tuple(r) for r in neardup.link_near_duplicates(table(spark, rows)).collect()) == whole


def test_no_vectors(spark):
    assert neardup.link_near_duplicates(table(spark, [])).collect() == []
    assert [tuple(r) for r in neardup.link_near_duplicates(table(spark, [(3, None, 1)])).collect()] == [(3, 0, 3, True)]
    assert topk.top_inner_products(table(spark, []), table(spark, [])).collect() == []


def test_top_scores_equal_scoring_all(spark, rows, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 300)
    whole = [(own, np.floor(1024 * np.array(v, dtype=float)).astype(int)) for own, v, _ in rows if usable(v)]
    queries = [r for r in rows if r[0] is not None and r[0] % 10 == 0]
    want = []
    for own, vector in {own: q for own, q in whole if own is not None and own % 10 == 0}.items():
        scored = [(-int(v @ vector), other is None, other or 0, other) for other, v in whole
                  if other != own and len(v) == len(vector)]
        want += [(own, n + 1, other, -score) for n, (score, _, _, other) in enumerate(sorted(scored, key=lambda s: s[:3])[:10])]
    found = topk.top_inner_products(table(spark, rows), table(spark, queries)).collect()
    assert Counter(tuple(r) for r in found) == Counter(want)


def test_each_vector_of_a_repeated_query_id_is_answered(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 30)
    vectors = table(spark, [(i, [float(i), float(-i)], 0) for i in range(100)])
    queries = table(spark, [(500, [1.0, 0.0], 0), (500, [0.0, 1.0], 0), (500, [0.0, 1.0], 0)])
    found = topk.top_inner_products(vectors, queries, k=3).collect()
    assert sorted((r["rank"], r["vec_id"]) for r in found) == [(1, 0), (1, 99), (2, 1), (2, 98), (3, 2), (3, 97)]


def test_many_ties_go_to_smaller_ids(spark):
    same = [(i, [1.0, -1.0], 0) for i in range(200)]
    found = topk.top_inner_products(table(spark, same), table(spark, same[3:4]), k=4).collect()
    assert sorted(tuple(r) for r in found) == [(3, i + 1, own, 2 * 1024 ** 2) for i, own in enumerate([0, 1, 2, 4])]


def test_bitmaps_rule_out_nearly_all_rows():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(topk.BLOCK_ROWS, 64))
    values = np.floor(1024 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.int64)
    block = topk.BitSlicedBlock(np.arange(len(values)), values)
    left = [len(block.candidates(values[i], i, 10)) for i in range(5)]
    assert 10 <= min(left) and max(left) < 0.01 * len(values)
