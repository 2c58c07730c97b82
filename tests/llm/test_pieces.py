import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from barrelhouse.llm import pieces, wordpieces

ODD = ["", " ", "   a", "▁x ▁", "a  b   c    d", " " * 33 + "x" + " " * 40, "aaaa" * 50, "\x00\n\t x\r\n",
       "漢字かな交じり文 🎉🎉 x", "</s> <s> <0x41>", "word " * 3000, "q" * 5000, " " * 9000]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_same_ids_and_texts_as_the_library(model):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice("abcdeinrst ▁\n0.,éß漢🎉 h") for _ in range(rng.randrange(1, 80))) for _ in range(2000)]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    own = pieces.PieceTokenizer(model)
    ids = own.encode(texts)
    assert [x.tolist() for x in ids] == library.encode(texts, add_bos=True, add_eos=True)
    assert [own.decode(x) for x in ids] == [library.decode(x.tolist()) for x in ids]


def test_decoding_any_ids(model):
    rng = random.Random(4)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    own = pieces.PieceTokenizer(model)
    for _ in range(500):
        ids = [rng.randrange(3, 259) if rng.random() < 0.5 else rng.randrange(32_000) for _ in range(10)]
        assert own.decode(np.array(ids)) == library.decode(ids)


def test_digests_and_ids_of_a_table(spark, model):
    rows = [(1, "Some text", 7), (1, "Some text", 7), (None, None, None), (2, "", 7)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)

    def digests(text):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        return len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), \
            hashlib.sha256(library.decode(ids).encode()).hexdigest()

    found = sorted((tuple(r) for r in pieces.token_digests(table).collect()), key=str)
    assert found == sorted(((own, *digests(text)) for own, text, _ in rows), key=str)
    encoded = {r["doc_id"]: r["token_ids"] for r in pieces.encode_texts(table).collect()}
    assert encoded[None] == encoded[2] == [1, 2]
    assert pieces.token_digests(table.limit(0)).collect() == []


def greedy(word, initial, inner):
    at, count = 0, 0
    while at < len(word):
        known = inner if at else initial
        end = next((e for e in range(len(word), at, -1) if word[at:e] in known), None)
        if end is None:
            return 0
        at, count = end, count + 1
    return count


def test_piece_counts_equal_greedy_splits():
    rng = random.Random(5)
    for _ in range(300):
        initial, inner = ({"".join(rng.choice("ab") for _ in range(rng.randint(1, 4))) for _ in range(6)} for _ in "12")
        counter = wordpieces.PieceCounter(initial, inner)
        for _ in range(40):
            word = "".join(rng.choice("ababc") for _ in range(rng.randint(1, 12)))
            assert counter.count(word) == greedy(word, initial, inner)


def test_words_begin_with_the_bare_start_piece():
    rng = random.Random(6)
    for _ in range(300):
        initial, inner = ({"".join(rng.choice("ab") for _ in range(rng.randint(1, 4))) for _ in range(6)} for _ in "12")
        counter = wordpieces.PieceCounter(initial | {""}, inner)
        for _ in range(40):
            word = "".join(rng.choice("ababc") for _ in range(rng.randint(1, 12)))
            begun = any(word.startswith(piece) for piece in initial)
            rest = greedy(word, initial if begun else inner, inner)
            assert counter.count(word) == (rest and rest + (not begun))


def test_numbers_and_unspaced_scripts_are_counted_by_the_piece(spark):
    texts = {"2024": 5, "100,000": 8, "日本語の文": 6, "in 2024": 6}
    table = spark.createDataFrame([(text, text) for text in texts], "doc_id string, text string")
    found = wordpieces.count_pieces(table).collect()
    assert {r["doc_id"]: (r["n_tokens"], r["n_unknown"]) for r in found} == {text: (n, 0) for text, n in texts.items()}


def test_piece_counts_of_a_table(spark):
    rows = [(1, "ab abb  zz\nab", "x"), (None, None, "x"), (2, " ", "x"), (3, "ab " * 50_000, "x")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, n_words string")
    found = wordpieces.count_pieces(table, pieces=("▁a", "▁ab", "b")).collect()
    assert {tuple(r) for r in found} == {(1, 4, 5, 1), (None, 0, 0, 0), (2, 0, 0, 0), (3, 50_000, 50_000, 0)}
    assert wordpieces.count_pieces(table.limit(0)).collect() == []
