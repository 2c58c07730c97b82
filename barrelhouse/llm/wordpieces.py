"""Word-piece token counts without building pieces, by a linear automaton.

The greedy split of a word takes the longest vocabulary piece again and again.
Here the vocabulary is a trie whose nodes have failure links: where a word
leaves the trie, the link leads to the node that stands for what is left after
the longest pieces are taken off, and a count says how many those were. One
pass over a word gives its number of pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barrelhouse.llm.storage import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


class PieceCounter:
    """Counts greedy longest-match pieces.

    ``initial`` pieces begin a word, ``inner`` pieces continue it. An empty
    initial piece stands for the bare start of a word: it counts as a piece, and
    an inner piece follows. A word that cannot be split whole counts as one
    unknown piece.
    """

    #: Distinct words whose counts are remembered before the memory starts anew.
    REMEMBERED = 500_000

    def __init__(self, initial: Iterable[str], inner: Iterable[str]):
        # Node 0 begins a word and node 1 continues one.
        self.next: list[dict[str, int]] = [{}, {}]
        whole = [False, False]
        parents = [(0, ""), (0, "")]
        for root, pieces in ((0, initial), (1, inner)):
            for piece in pieces:
                node = root
                for char in piece:
                    if char not in self.next[node]:
                        self.next[node][char] = len(self.next)
                        self.next.append({})
                        whole.append(False)
                        parents.append((node, char))
                    node = self.next[node][char]
                whole[node] = True
        # link[n] is where matching goes on after popping pops[n] pieces off
        # the path to n; -1 if that path cannot be split.
        self.link, self.pops = [-1] * len(self.next), [0] * len(self.next)
        if whole[0]:
            self.link[0], self.pops[0] = 1, 1
        level = [*self.next[0].values(), *self.next[1].values()]
        while level:
            for node in level:
                if whole[node]:
                    self.link[node], self.pops[node] = 1, 1
                    continue
                parent, char = parents[node]
                at, pops = self.link[parent], self.pops[parent]
                while at >= 0 and char not in self.next[at]:
                    at, pops = self.link[at], pops + self.pops[at]
                if at >= 0:
                    self.link[node], self.pops[node] = self.next[at][char], pops
            level = [child for node in level for child in self.next[node].values()]
        self.known: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Pieces of one word; 0 if it cannot be split."""
        node, pieces = 0, 0
        for char in word:
            while (after := self.next[node].get(char, -1)) < 0:
                pieces += self.pops[node]
                node = self.link[node]
                if node < 0:
                    return 0
            node = after
        while node != 1:  # take pieces off until nothing is left
            pieces += self.pops[node]
            node = self.link[node]
            if node < 0:
                return 0
        return pieces

    def totals(self, text: str | None) -> tuple[int, int, int]:
        """Words, pieces, and words that cannot be split (each one piece) of a text."""
        words = WORD.findall(text or "")
        if len(self.known) > self.REMEMBERED:
            self.known.clear()
        known = self.known
        for word in set(words).difference(known):
            known[word] = self.count(word)
        counts = list(map(known.__getitem__, words))
        unknown = counts.count(0)
        return len(words), sum(counts) + unknown, unknown


@lru_cache(maxsize=2)
def _counter(pieces: tuple[str, ...]) -> PieceCounter:
    return PieceCounter((p[1:] for p in pieces if p[0] == "▁"), (p for p in pieces if p[0] != "▁"))


def piece_list(model_path: str | None = None) -> tuple[str, ...]:
    """The ordinary pieces of a SentencePiece model; those that begin a word start with a low line block."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    return tuple(p.piece for p in model.pieces if p.type == proto.ModelProto.SentencePiece.NORMAL)


def count_pieces(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 pieces: tuple[str, ...] | None = None) -> DataFrame:
    """(id, n_words, n_tokens, n_unknown) for every row of ``docs``.

    Words are parted by white space. ``n_tokens`` counts the greedy longest
    pieces of all words of the whole text, a word that the vocabulary cannot
    spell as one; ``n_unknown`` counts such words. A word that no longer piece
    begins starts with the bare low line block, if that is a piece. Null and blank texts have no
    words. The vocabulary's size is fixed, so it is sent to every task.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(piece_list() if pieces is None else pieces)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            totals = [counter.totals(text.as_py()) for text in batch.column(1)]
            columns = zip(*totals) if totals else [[]] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                                             names=[id_column, "n_words", "n_tokens", "n_unknown"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        run, f"`{id_column}` {kind}, n_words bigint, n_tokens bigint, n_unknown bigint")


def document_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy word-piece counts of all documents."""
    return count_pieces(read_table(spark, data_dir, "documents"))
