"""Phrases whose words keep company more often than chance, counted exactly.

Most phrases of a corpus are rare, and their counts are never needed. Each text
block gives its own phrase counts, dealt by hash to partitions. A partition
merges them into a Misra-Gries summary: a bounded number of counters, all lowered
together when there are too many. With more counters than the partition's
phrases divided by the threshold, no frequent phrase can drop out. A second pass
over the partition counts the phrases of the summary exactly.

Phrases are told apart by 64-bit hashes; the words of frequent ones are read
from a text that holds them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelhouse.llm.shingles import byte_set, hashed_words, mix, run_hashes, text_blocks
from barrelhouse.llm.storage import read_table, stored

#: No phrase reaches over one of these.
BREAKS = byte_set(b".,;:!?\n\x0b\x0c\r")
APART = BREAKS | byte_set(b" \t")
#: Phrases, repeats counted, that one partition holds on average.
PARTITION_PHRASES = 1 << 21
#: Blocks of about 1 MB whose phrases are counted together.
BLOCKS = 4


class FrequentItems:
    """A Misra-Gries summary of weighted 64-bit items.

    An item is lost only if it weighs at most all items' weight divided by
    ``capacity`` + 1. Summaries merge by merging one's items into the other.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.items, self.weights = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def merge(self, items: np.ndarray, weights: np.ndarray) -> None:
        items, weights = np.concatenate((self.items, items)), np.concatenate((self.weights, weights))
        order = np.argsort(items)
        items, weights = items[order], weights[order]
        firsts = np.flatnonzero(np.diff(items, prepend=~items[:1]))
        items, weights = items[firsts], np.add.reduceat(weights, firsts) if len(firsts) else weights
        if len(items) > self.capacity:
            weights = weights - np.partition(weights, -self.capacity - 1)[-self.capacity - 1]
            items, weights = items[weights > 0], weights[weights > 0]
        self.items, self.weights = items, weights


class _Phrases:
    """All phrases of 1 to ``longest`` words of a block of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, groups: np.ndarray, longest: int):
        words, self.starts, self.ends = hashed_words(data, offsets, APART)
        rows = np.searchsorted(offsets, self.starts, side="right") - 1
        # Two words share a piece of text if neither a break nor the end of a text lies between them.
        piece = np.cumsum(BREAKS[data])[self.starts] + rows if len(data) else rows
        hashes, firsts, sizes = [], [], []
        for size in range(1, longest + 1):
            runs = run_hashes(words, size, 1000 * size)
            whole = np.flatnonzero(piece[:len(runs)] == piece[size - 1:])
            hashes.append(mix(runs[whole] + groups[rows[whole]]))
            firsts.append(whole)
            sizes.append(np.full(len(whole), size))
        #: Hash, first word and number of words of each phrase, and the row of each word.
        self.hashes, self.firsts, self.sizes = map(np.concatenate, (hashes, firsts, sizes))
        self.rows = rows


def _group_hashes(column: pa.Array) -> np.ndarray:
    return mix(column.to_numpy(zero_copy_only=False).view(np.uint64))


def _word_totals(texts: DataFrame) -> DataFrame:
    """(group, n): all words of each group."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.zeros(0, dtype=np.int64)]
            for _, data, offsets in text_blocks(batch.column("text")):
                counts.append(np.diff(np.searchsorted(hashed_words(data, offsets, APART)[1], offsets)))
            table = pa.table({"group": batch.column("group"), "n": np.concatenate(counts)}) \
                .group_by("group").aggregate([("n", "sum")]).select(["group", "n_sum"]).rename_columns(["group", "n"])
            yield from table.combine_chunks().to_batches()

    return texts.select("group", "text").mapInArrow(run, "group string, n bigint").groupBy("group").agg(F.sum("n").alias("n"))


def _dealt(texts: DataFrame, longest: int, parts: int) -> DataFrame:
    """(part, hashes, counts, keys): the distinct phrases of a few blocks, packed by hash partition.

    ``keys`` names for each phrase a text that holds it.
    """
    def packed(blocks: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        hashes, keys = map(np.concatenate, zip(*blocks))
        hashes, firsts, counts = np.unique(hashes, return_index=True, return_counts=True)
        part = (hashes >> np.uint64(32)) % np.uint64(parts)
        order = np.lexsort((firsts, part))
        part, hashes, counts, keys = part[order], hashes[order], counts[order].astype(np.uint32), keys[firsts[order]]
        edges = np.flatnonzero(np.diff(part, prepend=~part[:1]))
        for start, end in zip(edges.tolist(), [*edges[1:].tolist(), len(part)]):
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(part[start])]), *(pa.array([a[start:end].tobytes()], pa.binary()) for a in (hashes, counts, keys))],
                names=["part", "hashes", "counts", "keys"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = []
        for batch in batches:
            groups, keys = _group_hashes(batch.column("group_hash")), batch.column("key").to_numpy()
            for row, data, offsets in text_blocks(batch.column("text")):
                found = _Phrases(data, offsets, groups[row:], longest)
                blocks.append((found.hashes, keys[row:][found.rows[found.firsts]]))
                if len(blocks) == BLOCKS:
                    yield from packed(blocks)
                    blocks = []
        if blocks:
            yield from packed(blocks)

    return texts.select("group_hash", "key", "text").mapInArrow(run, "part bigint, hashes binary, counts binary, keys binary")


def _frequent(dealt: DataFrame, least: int) -> DataFrame:
    """(hash, a, key) of all phrases that occur ``least`` times or more."""
    def run(rows: pa.Table) -> pa.Table:
        blocks = [(np.frombuffer(h.as_buffer(), np.uint64), np.frombuffer(c.as_buffer(), np.uint32).astype(np.int64),
                   np.frombuffer(k.as_buffer(), np.int64))
                  for h, c, k in zip(rows["hashes"], rows["counts"], rows["keys"])]
        summary = FrequentItems(sum(int(counts.sum()) for _, counts, _ in blocks) // least + 1)
        waiting, size = [], 0
        for k, (hashes, counts, _) in enumerate(blocks, 1):
            waiting.append((hashes, counts))
            size += len(hashes)
            if size > summary.capacity or k == len(blocks):
                summary.merge(*map(np.concatenate, zip(*waiting)))
                waiting, size = [], 0
        totals = np.zeros(len(summary.items), dtype=np.int64)
        holders = np.full(len(summary.items), np.iinfo(np.int64).max)
        for hashes, counts, keys in blocks:
            at = np.minimum(np.searchsorted(summary.items, hashes), max(len(totals) - 1, 0))
            known = np.flatnonzero(summary.items[at] == hashes) if len(totals) else at[:0]
            np.add.at(totals, at[known], counts[known])
            np.minimum.at(holders, at[known], keys[known])
        often = totals >= least
        return pa.table({"hash": summary.items[often].view(np.int64), "a": totals[often], "key": holders[often]})

    return dealt.groupBy("part").applyInArrow(run, "hash bigint, a bigint, key bigint")


def _spelled(texts: DataFrame, frequent: DataFrame, longest: int) -> DataFrame:
    """(group, phrase, size, a): the frequent phrases with their words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, names = _group_hashes(batch.column("group_hash")), batch.column("group")
            wanted = batch.column("wanted")
            for row, data, offsets in text_blocks(batch.column("text")):
                rows = wanted.slice(row, len(offsets) - 1).flatten()
                hashes = rows.field("hash").to_numpy().view(np.uint64)
                order = np.argsort(hashes)
                hashes, counts = hashes[order], rows.field("a").to_numpy()[order]
                found = _Phrases(data, offsets, groups[row:], longest)
                at = np.minimum(np.searchsorted(hashes, found.hashes), max(len(hashes) - 1, 0))
                known = np.flatnonzero(hashes[at] == found.hashes)
                at, once = np.unique(at[known], return_index=True)
                known = known[once]
                firsts, sizes = found.firsts[known], found.sizes[known]
                text = data.tobytes().lower()
                starts, ends = found.starts.tolist(), found.ends.tolist()
                phrases = [b" ".join([text[starts[i]:ends[i]] for i in range(first, first + size)])
                           for first, size in zip(firsts.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(found.rows[firsts] + row)), pa.array(phrases, pa.binary()).cast(pa.string()),
                     pa.array(sizes.astype(np.int32)), pa.array(counts[at])], names=["group", "phrase", "size", "a"])

    wanted = frequent.groupBy("key").agg(F.collect_list(F.struct("hash", "a")).alias("wanted"))
    return texts.dropDuplicates(["key"]).join(wanted, "key").select("group", "group_hash", "text", "wanted") \
        .mapInArrow(run, "group string, phrase string, size int, a bigint")


def frequent_phrases(docs: DataFrame, text_column: str = "text", group_column: str = "lang", longest: int = 3,
                     least: int = 10) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times or more, and each group's words.

    The first table holds (group, phrase, size, a) with the words joined by single
    spaces, the second (group, n). A-Z count as a-z. Phrases do not reach over
    ``. , ; : ! ?`` or line ends. Overlapping occurrences and repeated rows all
    count. Rows without a group belong to ``und``, texts without words to none.
    """
    group = F.coalesce(F.col(group_column), F.lit("und"))
    texts = docs.select(group.alias("group"), F.xxhash64(group).alias("group_hash"),
                        F.xxhash64(group, text_column).alias("key"), F.col(text_column).alias("text"))
    totals = stored(_word_totals(texts), "words")
    words = totals.agg(F.sum("n")).first()[0] or 0
    dealt = _dealt(texts, longest, 1 + longest * words // PARTITION_PHRASES)
    return stored(_spelled(texts, _frequent(dealt, least), longest), "phrases"), totals


def collocations(docs: DataFrame, text_column: str = "text", group_column: str = "lang", longest: int = 3,
                 least: int = 10, absorbed_percent: int = 50) -> DataFrame:
    """(group, phrase, a, l, r, score) of the phrases of two words or more from ``frequent_phrases``.

    Cut in two, a phrase that occurs ``a`` times has parts that occur ``l`` and ``r``
    times; its score is a million times a * a / (l * r), rounded down, at the
    cut where that is lowest (the first, if tied). A phrase is left out if a
    longer one holds it and occurs at least ``absorbed_percent`` as often.
    """
    counted, _ = frequent_phrases(docs, text_column, group_column, longest, least)
    return _scored(counted, absorbed_percent)


def _scored(counted: DataFrame, absorbed_percent: int) -> DataFrame:
    phrases = counted.where("size > 1").withColumn("words", F.split("phrase", " "))

    def part(start, size):
        return F.array_join(F.slice("words", start, size), " ")

    cuts = phrases.select("group", "phrase", "a", "size", "words", F.explode(F.expr("sequence(1, size - 1)")).alias("k")) \
        .select("group", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    counts = counted.select("group", F.col("phrase").alias("part"), F.col("a").alias("times"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.withColumnsRenamed({"part": side, "times": name}), ["group", side])
    score = F.expr("cast(1000000 as decimal(38,0)) * a * a div (cast(l as decimal(38,0)) * r)")
    scored = cuts.withColumn("score", score).groupBy("group", "phrase", "a") \
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("group", "phrase", "a", "cut.l", "cut.r", "cut.score")

    inner = F.expr("""flatten(transform(sequence(2, size - 1), n ->
        transform(sequence(1, size - n + 1), i -> array_join(slice(words, i, n), ' '))))""")
    inside = phrases.where("size > 2").select("group", F.explode(inner).alias("phrase"), "a") \
        .groupBy("group", "phrase").agg(F.max("a").alias("longer"))
    return scored.join(inside, ["group", "phrase"], "left") \
        .where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a"))).drop("longer")


def top_collocations(docs: DataFrame, most: int = 2000, **options) -> DataFrame:
    """Each group's first ``most`` collocations by score, then count, then phrase, with rank and the group's words n.

    ``options`` are those of ``collocations``.
    """
    absorbed = options.pop("absorbed_percent", 50)
    counted, totals = frequent_phrases(docs, **options)
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within parts of a group, so that no task ranks a whole large group.
    parts = _scored(counted, absorbed).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    leading = parts.withColumn("rank", F.row_number().over(Window.partitionBy("group", "part").orderBy(*best))) \
        .where(F.col("rank") <= most)
    return leading.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*best))) \
        .where(F.col("rank") <= most).join(totals, "group").drop("part")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return top_collocations(read_table(spark, data_dir, "documents")) \
        .select(F.col("group").alias("lang"), F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")
