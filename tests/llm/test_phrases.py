import random
import re
from collections import Counter

import numpy as np
import pytest

from barrelhouse.llm import phrases
from tests.llm.brute import LOWER

SCHEMA = "text string, lang string, phrase string, a int"


def expected(rows, longest=3, least=10, most=2000):
    """Count every phrase of every text."""
    counts, n = Counter(), Counter()
    for text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                for i in range(len(found) - size + 1):
                    counts[lang or "und", tuple(found[i:i + size])] += 1
    often = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    inside = Counter()
    for (lang, words), a in often.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                inside[lang, words[i:i + size]] = max(inside[lang, words[i:i + size]], a)
    result = set()
    for lang in n:
        ranked = []
        for (own, words), a in often.items():
            if own == lang and not 100 * inside[own, words] >= 50 * a:
                cuts = [(counts[own, words[:k]], counts[own, words[k:]]) for k in range(1, len(words))]
                left, right = min(cuts, key=lambda c: 1_000_000 * a * a // (c[0] * c[1]))
                ranked.append((-(1_000_000 * a * a // (left * right)), -a, " ".join(words).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return result


def found(spark, rows, **options):
    best = phrases.top_collocations(spark.createDataFrame(rows, SCHEMA), **options)
    return {(r["group"], r["rank"], r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"]) for r in best.collect()}


def made_up_texts(seed, n):
    """Random words, some of which follow each other often."""
    rng = random.Random(seed)
    vocabulary = [rng.choice(["Ab", "é", "字", "x-", "Ça", "q\x01"]) + str(i) for i in range(60)]
    rows = []
    for _ in range(n):
        words = []
        while rng.random() > 0.03:
            i = int(60 * rng.random() ** 3)
            words += [vocabulary[i + k] for k in range(min(rng.randrange(1, 5), 60 - i))]
        text = "".join(w + rng.choice([" ", " ", "\t", "  ", ", ", ".", "\n"]) for w in words)
        rows.append((text, rng.choice(["en", "en", "de", None, "und"]), "clash", 1))
    return rows


@pytest.mark.parametrize("options", [{}, {"longest": 4, "least": 3}, {"most": 7}])
def test_same_phrases_as_counting_all(spark, monkeypatch, options):
    monkeypatch.setattr(phrases, "PARTITION_PHRASES", 20_000)
    rows = made_up_texts(5, 500)
    want = expected(rows, **options)
    assert len(want) > 20 and found(spark, rows, **options) == want


def test_nulls_repeated_rows_and_long_texts(spark):
    rows = [(None, "en", "a", 1), ("", "en", "a", 1), (" .,;", None, "a", 1), ("new York city", None, None, None)] * 12
    rows += [("la la la la " * 300_000, "fr", "a", 1), ("one.two " * 20, "fr", "a", 1)]
    assert found(spark, rows) == expected(rows)
    assert found(spark, []) == set()


def test_frequent_items_survive_merges():
    rng = np.random.default_rng(1)
    items = rng.zipf(1.3, 50_000).astype(np.uint64) % np.uint64(20_000)
    for threshold in (5, 40, 1000):
        summary = phrases.FrequentItems(len(items) // threshold + 1)
        for part in np.array_split(items, 37):
            summary.merge(*np.unique(part, return_counts=True))
            assert len(summary.items) <= summary.capacity
        values, counts = np.unique(items, return_counts=True)
        assert set(values[counts >= threshold]) <= set(summary.items)
