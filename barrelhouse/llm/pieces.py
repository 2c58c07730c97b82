"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

Reads a SentencePiece ``.model`` file of type BPE with identity normalisation
and byte fallback, and gives the same ids and texts as the sentencepiece
library. No piece crosses from text into a following space, so a text splits
into words (a run of spaces and what follows up to the next space) that are
encoded on their own, each distinct word once.

All distinct words of a batch are merged together: their symbols lie in one
flat array, every round finds each word's best pair, merges it, and compacts
the array, until no pair is left anywhere.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barrelhouse.llm.storage import frugal, read_table

SPACE = "▁"
_NONE = np.int64(1 << 40)


class PieceTokenizer:
    """Encoder and decoder for one SentencePiece BPE model."""

    #: Distinct words whose ids are remembered before the memory starts anew.
    REMEMBERED = 50_000

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto()
        spec.ParseFromString(model)
        if spec.trainer_spec.model_type != proto.TrainerSpec.BPE or spec.normalizer_spec.precompiled_charsmap \
                or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only BPE models with identity normalisation are supported")
        kinds = proto.ModelProto.SentencePiece
        pieces = spec.pieces
        self.bos, self.eos = spec.trainer_spec.bos_id, spec.trainer_spec.eos_id
        self.dummy_prefix = spec.normalizer_spec.add_dummy_prefix
        normal = {p.piece: i for i, p in enumerate(pieces) if p.type == kinds.NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in normal):
            raise ValueError("pieces with an inner space are not supported")
        self.unknown = next(i for i, p in enumerate(pieces) if p.type == kinds.UNKNOWN)
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(pieces) if p.type == kinds.BYTE}

        # Symbols are piece ids; characters that occur only inside pieces get numbers above them.
        symbols = dict(normal)
        for piece in normal:
            for char in piece:
                symbols.setdefault(char, len(pieces) + len(symbols))
        # A character without a symbol is numbered below zero; it never merges.
        self.alphabet = -1 - np.arange(0x110000)
        for char, symbol in symbols.items():
            if len(char) == 1:
                self.alphabet[ord(char)] = symbol
        self.only_char = {s: c for c, s in symbols.items() if c not in normal}
        self.width = np.int64(max(symbols.values()) + 1)

        # A pair's rank is the place of its merged piece in the order of falling scores.
        scores = sorted({pieces[i].score for i in normal.values()}, reverse=True)
        place = {score: rank for rank, score in enumerate(scores)}
        rank = {i: place[pieces[i].score] for i in normal.values()}
        table = {}
        several = np.ones(len(pieces), dtype=bool)
        for piece, merged in normal.items():
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    table[left * int(self.width) + right] = (rank[merged], merged)
                    for part in (left, right):
                        if part in rank and rank[merged] <= rank[part]:
                            several[part] = False
        keys = np.array(sorted(table), dtype=np.int64)
        self.keys = keys
        self.ranks = np.array([table[k][0] for k in keys.tolist()], dtype=np.int64)
        self.merged = np.array([table[k][1] for k in keys.tolist()], dtype=np.int64)
        #: Pieces whose every occurrence in a word may merge in one round: no
        #: pair that the merge creates can come before the remaining ones.
        self.several = several

        # Where all runs of spaces score lowest and alike, a long run merges into
        # longest pieces from the left, so all but its end can be split off.
        runs = {len(p): rank[i] for p, i in normal.items() if not p.strip(SPACE) and len(p) > 1}
        longest = max(runs, default=0)
        split_runs = set(runs.values()) == {len(scores) - 1} and normal[SPACE * longest] == self._merge(
            np.full(2 * longest + 1, symbols[SPACE]), np.zeros(2 * longest + 1, dtype=np.int64))[0][0]
        self.word = re.compile((f"{SPACE}{{{longest}}}(?={SPACE}{{{longest + 1}}})|" if split_runs else "")
                               + f"{SPACE}*[^{SPACE}]+|{SPACE}+")

        surfaces = []
        for p in pieces:
            if p.type == kinds.BYTE:
                surfaces.append(bytes([int(p.piece[3:5], 16)]))
            elif p.type == kinds.CONTROL:
                surfaces.append(b"")
            elif p.type == kinds.UNKNOWN:
                surfaces.append(spec.trainer_spec.unk_surface.encode())
            else:
                surfaces.append(p.piece.replace(SPACE, " ").encode())
        self.surface = np.frombuffer(b"".join(surfaces), dtype=np.uint8)
        self.length = np.array([len(s) for s in surfaces], dtype=np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.is_control = np.array([p.type == kinds.CONTROL for p in pieces])
        self.is_byte = np.array([p.type == kinds.BYTE for p in pieces])
        self.opens = np.array([p.type == kinds.NORMAL and p.piece.startswith(SPACE) for p in pieces])
        self.known: dict[str, bytes] = {}

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of symbol pairs; pairs that do not merge have rank ``_NONE``."""
        key = np.where((left >= 0) & (right >= 0), left * self.width + right, -1)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = self.keys[at] == key
        return np.where(found, self.ranks[at], _NONE), np.where(found, self.merged[at], -1)

    def _merge(self, symbol: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of all words to the end; returns symbols and their words, in word order."""
        rank, merged = np.full(len(symbol), _NONE), np.full(len(symbol), -1)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner], merged[inner] = self._look_up(symbol[inner], symbol[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbol):
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            size = np.diff(np.append(first, len(word)))
            best = np.minimum.reduceat(rank, first)
            over = best == _NONE
            if over.any():
                ended = np.repeat(over, size)
                done.append((symbol[ended], word[ended]))
                symbol, word, rank, merged = (x[~ended] for x in (symbol, word, rank, merged))
                best, size = best[~over], size[~over]
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == np.repeat(best, size))
            # Of overlapping pairs (a run of one symbol) every other one merges;
            # where only one merge is certain, a word takes its leftmost.
            run = np.flatnonzero(np.concatenate(([True], np.diff(at) != 1)))
            place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            leftmost = np.concatenate(([True], word[at[1:]] != word[at[:-1]]))
            at = at[np.where(self.several[merged[at]], place % 2 == 0, leftmost)]
            symbol[at] = merged[at]
            stay = np.ones(len(symbol), dtype=bool)
            stay[at + 1] = False
            at = at - np.arange(len(at))
            symbol, word, rank, merged = (x[stay] for x in (symbol, word, rank, merged))
            changed = np.zeros(len(symbol) + 1, dtype=bool)
            changed[at] = changed[at - 1] = True
            fresh = np.flatnonzero(changed[:-1])
            rank[fresh], merged[fresh] = _NONE, -1
            fresh = fresh[fresh + 1 < len(word)]
            fresh = fresh[word[fresh] == word[fresh + 1]]
            rank[fresh], merged[fresh] = self._look_up(symbol[fresh], symbol[fresh + 1])
        if not done:
            return symbol, word
        symbol, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbol[order], word[order]

    def _learn(self, words: list[str]) -> None:
        """Encode distinct words and remember their ids as little-endian 32-bit numbers."""
        text = "".join(words)
        code = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        symbol, word = self._merge(self.alphabet[code], np.repeat(np.arange(len(words)), [len(w) for w in words]))
        loose = np.flatnonzero((symbol < 0) | (symbol >= len(self.several)))
        if len(loose):
            spelled = {}
            for s in np.unique(symbol[loose]).tolist():
                char = self.only_char.get(s) or chr(-1 - s)
                spelled[s] = [self.bytes[b] for b in char.encode()] if self.bytes else [self.unknown]
            counts = np.ones(len(symbol), dtype=np.int64)
            counts[loose] = [len(spelled[s]) for s in symbol[loose].tolist()]
            ids = np.repeat(symbol, counts)
            word = np.repeat(word, counts)
            begin = (np.cumsum(counts) - counts)[loose]
            for at, s in zip(begin.tolist(), symbol[loose].tolist()):
                ids[at:at + len(spelled[s])] = spelled[s]
            symbol = ids
        data = symbol.astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        self.known.update(zip(words, (data[a:b] for a, b in zip([0, *ends], ends))))

    def encode(self, texts: Iterable[str | None], add_bos: bool = True, add_eos: bool = True) -> list[np.ndarray]:
        """The ids of each text as an array of unsigned 32-bit numbers; null counts as empty."""
        split = []
        for text in texts:
            text = (text or "").replace(" ", SPACE)
            split.append(self.word.findall(SPACE + text if text and self.dummy_prefix else text))
        if len(self.known) > self.REMEMBERED:
            self.known.clear()
        fresh = list({w for words in split for w in words if w not in self.known})
        if fresh:
            self._learn(fresh)
        bos = np.array([self.bos], dtype="<u4").tobytes() if add_bos else b""
        eos = np.array([self.eos], dtype="<u4").tobytes() if add_eos else b""
        ids = self.known.__getitem__
        return [np.frombuffer(bos + b"".join(map(ids, words)) + eos, dtype="<u4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of one id sequence. Bytes that form no character become U+FFFD."""
        ids = ids[~self.is_control[ids]]
        if not len(ids):
            return ""
        length = self.length[ids]
        end = np.cumsum(length)
        data = self.surface[np.repeat(self.start[ids] - (end - length), length) + np.arange(end[-1])].tobytes()
        if self.dummy_prefix and self.opens[ids[0]]:
            data = data[1:]
        try:
            return data.decode()
        except UnicodeDecodeError:
            # Each byte that belongs to no whole character is replaced on its own.
            text = data.decode(errors="surrogateescape")
            return re.sub("[\udc80-\udcff]", "�", text)


@lru_cache(maxsize=2)
def _tokenizer(model: bytes) -> PieceTokenizer:
    return PieceTokenizer(model)


def _model_bytes(model_path: str | None) -> bytes:
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 model_path: str | None = None) -> DataFrame:
    """(id, token_ids) for every row: the whole text with begin and end ids; a null text is empty.

    The model file is read where the job is started and sent along with it
    (a vocabulary's size is fixed). Other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(_model_bytes(model_path))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model.value)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = tokenizer.encode(part.column(1).to_pylist())
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(offsets, np.concatenate(ids).view(np.int32))],
                    names=[id_column, "token_ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(frugal(run, every=0), f"`{id_column}` {kind}, token_ids array<int>")


def token_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  model_path: str | None = None) -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256): fingerprints that show a change of any id or character.

    Every text is encoded whole and decoded again from its ids. A null text is
    empty: it has the begin and end ids only.
    """
    model = docs.sparkSession.sparkContext.broadcast(_model_bytes(model_path))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model.value)
        for batch in batches:
            counts, ids_digest, text_digest = [], [], []
            for start in range(0, len(batch), 500):
                for ids in tokenizer.encode(batch.column(1).slice(start, 500).to_pylist()):
                    counts.append(len(ids))
                    ids_digest.append(hashlib.sha256(ids.tobytes()).hexdigest())
                    text_digest.append(hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digest, pa.string()),
                 pa.array(text_digest, pa.string())], names=[id_column, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        frugal(run, every=0), f"`{id_column}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and fingerprints of all documents under the 32,000-piece vocabulary."""
    return token_digests(read_table(spark, data_dir, "documents"))
