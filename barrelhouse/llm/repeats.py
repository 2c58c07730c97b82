"""Removal of passages that occur earlier in the corpus, by window lengths that double.

A passage counts as repeated from ``width`` words on. Comparing all windows of
that length would shuffle every word of the corpus, so short windows are
compared first. Of the short windows inside a long one, that with the smallest
hash stands for it; equal long windows choose equal ones. Where that short window
occurs once in the corpus, the long one cannot repeat either. Only what is left
is looked at again with windows of twice the length, until the full
width is reached or nothing is left.

Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelhouse.llm.shingles import hashed_words, run_hashes, text_blocks
from barrelhouse.llm.storage import read_table, stored

#: Words of the windows that are compared first.
FIRST_WORDS = 5


def window_lengths(width: int) -> list[int]:
    """5, 10, 20 and so on; the last is ``width``."""
    lengths = [min(FIRST_WORDS, width)]
    while lengths[-1] < width:
        lengths.append(min(2 * lengths[-1], width))
    return lengths


def first_minimum(values: np.ndarray, reach: int) -> np.ndarray:
    """For each place, where the smallest of the ``reach`` values from there on stands; the first, if tied."""
    best, covered = np.arange(len(values)), 1
    while covered < reach:
        step = min(covered, reach - covered)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        covered += step
    return best


def _marked(n: int, bounds: np.ndarray) -> np.ndarray:
    """A flag for each of ``n`` places, true within [from, to) of the pairs in ``bounds``."""
    steps = np.zeros(n + 1, dtype=np.int64)
    np.add.at(steps, bounds[0::2], 1)
    np.add.at(steps, bounds[1::2], -1)
    return np.cumsum(steps[:-1]) > 0


def _bounds(flags: np.ndarray) -> np.ndarray:
    """The reverse of ``_marked``: from and to of each run of true flags."""
    edges = np.diff(np.concatenate(([False], flags, [False])).astype(np.int8))
    return np.flatnonzero(edges)


def _lists(column: pa.Array, rows: slice) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column in these rows, and the row of each, counted from the first."""
    part = column.slice(rows.start, rows.stop - rows.start)
    return pc.list_flatten(part).to_numpy(), pc.list_parent_indices(part).to_numpy()


class _Windows:
    """The open windows of a block of texts and the shorter windows that stand for them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, opened: tuple[np.ndarray, np.ndarray] | None,
                 width: int, length: int):
        words, starts, _ = hashed_words(data, offsets, fold=False)
        #: Index of each text's first word.
        self.first = np.searchsorted(starts, offsets)
        self.n = len(words)
        if opened is None:
            ends = np.maximum(self.first[1:] - width + 1, self.first[:-1])
            bounds = np.stack((self.first[:-1], ends), axis=1).ravel()
        else:
            bounds = opened[0] + self.first[opened[1]]
        self.open = np.flatnonzero(_marked(self.n, bounds))
        self.hashes = run_hashes(words, length)
        self.standing = first_minimum(self.hashes, width - length + 1)[self.open] if len(self.open) else self.open


def _compared(docs: DataFrame, width: int, length: int) -> DataFrame:
    """(hash, id, version, start, n): the windows of ``length`` words that stand for open ones.

    Of equal windows in a batch only the earliest is given, with their number.
    A window that very many texts share thus gives few rows.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = pc.sort_indices(pa.Table.from_batches([batch.select(["id", "version"])]),
                                    sort_keys=[("id", "ascending"), ("version", "ascending")], null_placement="at_start")
            rank = np.empty(len(batch), dtype=np.int64)
            rank[order.to_numpy()] = np.arange(len(batch))
            found = []
            for row, data, offsets in text_blocks(batch.column("text")):
                opened = batch.column("opened")
                lists = None if opened.null_count else _lists(opened, slice(row, row + len(offsets) - 1))
                windows = _Windows(data, offsets, lists, width, length)
                places = np.unique(windows.standing)
                rows = np.searchsorted(windows.first, places, side="right") - 1
                found.append((windows.hashes[places], rows + row, places - windows.first[rows]))
            hashes, rows, starts = map(np.concatenate, zip(*found)) if found else [np.zeros(0, dtype=np.int64)] * 3
            order = np.lexsort((starts, rank[rows], hashes))
            fresh = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0)
            counts = np.diff(fresh, append=len(order))
            chosen = order[fresh]
            by_row = np.argsort(chosen)
            chosen, counts = chosen[by_row], counts[by_row]
            picked = pa.array(rows[chosen])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[chosen].view(np.int64)), batch.column("id").take(picked),
                 batch.column("version").take(picked), pa.array(starts[chosen].astype(np.int32)),
                 pa.array(counts.astype(np.int32))], names=["hash", "id", "version", "start", "n"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"hash bigint, id {kind}, version bigint, start int, n int")


def _still_open(docs: DataFrame, width: int, length: int) -> DataFrame:
    """Close the windows whose standing window is in ``closing``; texts without open windows go."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, opened = [], []
            for row, data, offsets in text_blocks(batch.column("text")):
                rows = slice(row, row + len(offsets) - 1)
                column = batch.column("opened")
                windows = _Windows(data, offsets, None if column.null_count else _lists(column, rows), width, length)
                places, owners = _lists(batch.column("closing"), rows)
                closed = np.zeros(windows.n + 1, dtype=bool)
                closed[places + windows.first[owners]] = True
                flags = np.zeros(windows.n, dtype=bool)
                flags[windows.open[~closed[windows.standing]]] = True
                for k in np.flatnonzero(np.add.reduceat(np.append(flags, False), windows.first[:-1])
                                        * (np.diff(windows.first) > 0)).tolist():
                    kept.append(row + k)
                    opened.append(_bounds(flags[windows.first[k]:windows.first[k + 1]]).astype(np.int32))
            rest = batch.select(["id", "version", "text"]).take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(opened, pa.list_(pa.int32()))],
                                             names=["id", "version", "text", "opened"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, version bigint, text string, opened array<int>")


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    return left["id"].eqNullSafe(right["id"]) & (left["version"] == right["version"])


def _identified(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, version, text); the version tells texts apart that share an id."""
    return docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"),
                       F.col(text_column).alias("text"))


def later_windows(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  width: int = 20) -> DataFrame:
    """(id, version, opened): the windows of ``width`` words that start earlier in the corpus too.

    ``opened`` lists from and to of each run of such windows' first words. Earlier
    means in a row with a smaller id (null is smallest), or further ahead in the
    same text. Texts that share an id are ordered by ``version``, a hash of the
    text; equal rows count as one. Texts without such windows are left out, as are
    null ones and those with fewer words than ``width``.
    """
    state = _identified(docs, id_column, text_column).withColumn("opened", F.lit(None).cast("array<int>"))
    for length in window_lengths(width):
        places = _compared(state, width, length).groupBy("hash") \
            .agg(F.min(F.struct("id", "version", "start")).alias("first"), F.sum("n").alias("n"))
        # Short windows that occur once are closed; at full width, the first of equal ones.
        closing = (places if length == width else places.where("n = 1")).select("first.*") \
            .groupBy("id", "version").agg(F.collect_list("start").alias("closing"))
        joined = state.join(closing, _same_row(state, closing), "left") \
            .select(state["id"], state["version"], "text", "opened", "closing")
        state = stored(_still_open(joined, width, length), f"windows-{length}")
        if state.isEmpty():
            break
    return state.select("id", "version", "opened").dropDuplicates(["id", "version"])


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 20) -> DataFrame:
    """(id, n_words, n_removed, text) for every row, without the words of ``later_windows``.

    Words are parted by white space and compared as they are; the kept ones are
    joined by single spaces. Windows are judged on the texts as given, so
    the first place of a passage always stays. A null text counts as empty.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for text, opened in zip(batch.column("text").cast(pa.binary()), batch.column("opened")):
                words = (text.as_py() or b"").split()
                kept, at = [], 0
                bounds = opened.as_py() or []
                for start, end in zip(bounds[0::2], bounds[1::2]):
                    kept += words[at:start]
                    at = max(at, end - 1 + width)
                kept += words[at:]
                made.append((len(words), len(words) - len(kept), b" ".join(kept)))
            n, removed, texts = zip(*made) if made else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "text"])

    rows, later = _identified(docs, id_column, text_column), later_windows(docs, id_column, text_column, width)
    kind = docs.schema[id_column].dataType.simpleString()
    return rows.join(later, _same_row(rows, later), "left").select(rows["id"], "text", "opened") \
        .mapInArrow(run, f"id {kind}, n_words bigint, n_removed bigint, text string").withColumnRenamed("id", id_column)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages of 20 words that occur earlier, and a digest of the rest."""
    return without_repeats(read_table(spark, data_dir, "documents")) \
        .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
