"""Mixing sources to target weights with a low-discrepancy schedule.

Every source's documents stand in a shuffled line that is cut into blocks of
equally many words. A schedule of slots decides which source gives the next
block: the golden-ratio sequence is mapped through the cumulative target
shares, so any stretch of the mix is close to the targets, and so is the whole.
A source's k-th slot takes its k-th block; when its line ends, it begins anew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelhouse.llm.shingles import word_counts
from barrelhouse.llm.storage import frugal, read_table, stored, unused_name

GOLDEN = 0.6180339887498949
#: Words of a block, and the number of slots that a mix has at least; a small mix has smaller blocks.
BLOCK_WORDS = 256
LEAST_SLOTS = 65_536
#: Parts of a source's line whose word counts are summed on their own.
LINE_PARTS = 1024
#: Slots that one task row schedules.
CHUNK = 65_536


def balanced_targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Words to take from each source: ``share`` of all words, split by weight.

    No target exceeds ``most`` times its source; what a source cannot give is
    shared among the others by weight.
    """
    total, targets, open_ = share * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        rate = max(total, 0.0) / sum(weights[i] for i in open_)
        full = {i for i in open_ if rate * weights[i] >= most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else rate * weights[i]
        total -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def _sized(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """(id, source, size in words, place in the shuffled order) for every row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(word_counts(batch.column(3)))],
                                             names=["id", "source", "place", "size"])

    kind = docs.schema[id_column].dataType.simpleString()
    place = F.xxhash64(F.col(id_column).cast("string"), text_column)
    return docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), place.alias("place"),
                       F.col(text_column).alias("text")) \
        .mapInArrow(frugal(run), f"id {kind}, source string, place bigint, size bigint")


def _lines(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Each document with its first word's position in its source's shuffled line.

    Running sums are taken within parts of a line, so that a source holding
    most documents is spread over many tasks.
    """
    placed = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["name"])).drop("name", "source") \
        .withColumn("part", F.pmod("place", F.lit(LINE_PARTS)))
    ahead = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("source_no", "part").agg(F.sum("size").alias("words")) \
        .select("source_no", "part", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("offset"))
    order = Window.partitionBy("source_no", "part").orderBy("place", "id", "size")
    return placed.withColumn("row_no", F.row_number().over(order)) \
        .withColumn("before", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")) \
        .join(offsets, ["source_no", "part"]).withColumn("start", F.col("before") + F.col("offset")).drop("before", "offset")


def _schedule(spark: SparkSession, targets: list[float], slots: int, step: float) -> tuple[DataFrame, DataFrame]:
    """Slots dealt to the sources by their targets: (source_no, slots), and (slot, source_no, rank)."""
    edges = np.cumsum(targets) / max(sum(targets), 1)

    def source_of(chunk: int) -> np.ndarray:
        points = np.arange(chunk * CHUNK, min((chunk + 1) * CHUNK, slots), dtype=np.float64)
        return np.minimum(np.searchsorted(edges, (0.5 + points * step) % 1.0, side="right"), len(targets) - 1)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.column(0).to_pylist():
                numbers, counts = np.unique(source_of(chunk), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(numbers), chunk)), pa.array(numbers.astype(np.int32)), pa.array(counts)],
                    names=["chunk", "source_no", "slots"])

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, number, before in zip(*(c.to_pylist() for c in batch.columns)):
                own = np.flatnonzero(source_of(chunk) == number)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own + chunk * CHUNK), pa.array(np.full(len(own), number, dtype=np.int32)),
                     pa.array(np.arange(len(own)) + before)], names=["slot", "source_no", "rank"])

    counts = spark.range(-(-slots // CHUNK)).mapInArrow(count, "chunk bigint, source_no int, slots bigint")
    ahead = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.select("chunk", "source_no", F.coalesce(F.sum("slots").over(ahead), F.lit(0)).alias("before")) \
        .mapInArrow(rank, "slot bigint, source_no int, rank bigint")
    return counts.groupBy("source_no").agg(F.sum("slots").alias("slots")), ranked


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                block_words: int | None = None, step: float = GOLDEN) -> DataFrame:
    """The mix as pieces of documents, and every document that gives none.

    Columns: id, place, row_no, source_no, size (words of the document),
    source_size, target (words its source should give), slot (position in the
    mix), and from_word and to_word of the piece; the last three are null for a
    document the mix does not take. ``source_no``, ``place`` and ``row_no``
    together name a row of ``docs``.

    Sources are ordered by code point, a null source last, and weigh as
    ``weights`` says, repeating. Null and blank texts have no words and are never
    taken. Equal input gives an equal mix. A source gives a block for each of its
    slots, so it meets its target to within a few blocks, but never more than
    ``most`` times its words. ``step`` is how far the schedule moves from slot to
    slot. The targets are worked out where the job is started, from one row per source.
    """
    spark = docs.sparkSession
    sized = stored(_sized(docs, id_column, text_column, source_column), "sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [row["size"] for row in found]
    targets = balanced_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most)
    words = round(sum(targets))
    block_words = block_words or max(1, min(BLOCK_WORDS, words // LEAST_SLOTS))
    dealt, slots = _schedule(spark, targets, -(-words // block_words), step)
    given = {row["source_no"]: row["slots"] for row in dealt.collect()}
    takes = [min(given.get(i, 0) * block_words, int(most * size)) for i, size in enumerate(sizes)]
    sources = spark.createDataFrame(
        [(row["source"], i, row["size"], targets[i], takes[i]) for i, row in enumerate(found)],
        "name string, source_no int, source_size bigint, target double, take bigint")
    line = _lines(sized, sources)

    # A document stands in the line once per pass; each time it falls into one block or more.
    passes = F.sequence(F.lit(0), F.lit(int(np.ceil(most)) - 1))
    stands = F.transform(passes, lambda p: F.struct(
        (F.col("start") + p * F.col("source_size")).alias("first"),
        F.least(F.col("start") + F.col("size") + p * F.col("source_size"), F.col("take")).alias("end")))
    stands = F.filter(stands, lambda s: s["first"] < s["end"])
    blocks = F.flatten(F.transform(stands, lambda s: F.transform(
        F.sequence(F.floor(s["first"] / block_words), F.floor((s["end"] - 1) / block_words)),
        lambda k: F.struct(k.alias("rank"), (F.greatest(s["first"], k * block_words) - s["first"]).alias("from_word"),
                           (F.least(s["end"], (k + 1) * block_words) - s["first"]).alias("to_word")))))
    pieces = line.withColumn("piece", F.explode_outer(blocks)).select("*", "piece.*").drop("piece", "part", "start", "take")
    # Documents that give no piece match no slot; ranks below 0 spread them over tasks. Slots grow with the documents,
    # which Spark cannot tell from the few rows they are made from, so it is told not to send them to every executor.
    none = F.least("place", F.bitwise_not("place"))
    return pieces.withColumn("rank", F.coalesce("rank", none)).join(slots.hint("merge"), ["source_no", "rank"], "left") \
        .drop("rank").withColumnRenamed("id", id_column)


def words_taken(mix: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """(id, place, size, source_size, target, taken) with the words the mix takes of each document, repeats counted."""
    taken = F.sum(F.when(F.col("slot").isNotNull(), F.col("to_word") - F.col("from_word")).otherwise(0))
    return mix.groupBy("source_no", "place", "row_no", id_column, "size", "source_size", "target") \
        .agg(taken.alias("taken")).select(id_column, "place", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, block_words: int | None = None) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their columns, in the order of the mix's slots.

    Documents stay whole. The one at the end of what a source gives is taken if
    at least half of it belongs to the mix, so a source may miss its target by
    half a document.
    """
    place = F.xxhash64(F.col("doc_id").cast("string"), "text")
    # A document begins once in each pass; the slot of its first word is its place in the mix.
    begins = F.sort_array(F.collect_list(F.when(F.col("from_word") == 0, F.col("slot"))))
    copies = F.round(F.sum(F.col("to_word") - F.col("from_word")) / F.first("size")).cast("int")
    own, slots, slot = (unused_name(docs, name) for name in ("mix_place", "mix_slots", "mix_slot"))
    taken = mix_sources(docs, block_words=block_words).where("slot is not null").groupBy(F.col("place").alias(own)) \
        .agg(F.slice(begins, F.lit(1), copies).alias(slots))
    return docs.withColumn(own, place).dropDuplicates([own]).join(taken, own) \
        .withColumn(slot, F.explode(slots)).orderBy(slot, own).select(*docs.columns)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, weighing them 3 : 1 : 2 in turn."""
    return words_taken(mix_sources(read_table(spark, data_dir, "documents"))).drop("place")
