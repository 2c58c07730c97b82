"""Exact top-k inner products with a bit-sliced index.

The index holds, for a block of vectors, one bitmap per component and bit. A
query's scores for all vectors of a block are sums of such bitmaps, added with
bitmap arithmetic. Only the leading bits are added, which leaves each score
uncertain by a known amount. Walking the sum's bitmaps from the most
significant one down gives the k-th best sum; whatever could still reach the
top k is scored exactly from the stored components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelhouse.llm.storage import read_table, stored
from barrelhouse.llm.vectors import as_matrix, is_finite_vector

BLOCK_ROWS = 32_768
QUERY_BLOCK = 1024
#: Leading bits of stored components and of query components that are added.
SLICES, QUERY_BITS = 8, 8
_NO_ID = np.iinfo(np.int64).max


class BitSlicedBlock:
    """Integer vectors as bitmaps: bit b of component d, for all rows at once."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.low = values.min(axis=0)
        raised = values - self.low
        self.bits = max(int(raised.max()).bit_length(), 1)
        self.dropped = max(self.bits - SLICES, 0)
        words = -(-len(ids) // 64)
        padded = np.zeros((values.shape[1], words * 64), dtype=np.int64)
        padded[:, :len(ids)] = raised.T
        self.slices = np.stack([np.packbits((padded >> b & 1).astype(bool), axis=1, bitorder="little").view(np.uint64)
                                for b in range(self.dropped, self.bits)], axis=1)
        self.all = np.packbits(np.arange(words * 64) < len(ids), bitorder="little").view(np.uint64)

    def _sums(self, query: np.ndarray) -> tuple[list[np.ndarray], int, int]:
        """Bitmaps of the approximate scores, their unit, and how much a score may exceed its sum.

        Negative query components add the complement of a component, so all
        terms are positive; the constant this leaves out is the same for all rows.
        """
        size = np.abs(query)
        cut = max(int(size.max()).bit_length() - QUERY_BITS, 0)
        kept = size >> cut
        total: list[np.ndarray] = []
        for place in range(QUERY_BITS):
            for d in np.flatnonzero(kept >> place & 1):
                carry, at = None, place
                for b in range(self.slices.shape[1]):
                    term = self.slices[d, b] if query[d] > 0 else ~self.slices[d, b]
                    carry, at = self._add(total, at, term, carry), at + 1
                while carry is not None and at < len(total):
                    total[at], carry = total[at] ^ carry, total[at] & carry
                    at += 1
                if carry is not None and carry.any():
                    total.append(carry)
        top = (1 << self.bits) - (1 << self.dropped)
        slack = int(size.sum()) * ((1 << self.dropped) - 1) + int((size - (kept << cut)).sum()) * top
        return total, 1 << (cut + self.dropped), slack

    @staticmethod
    def _add(total: list[np.ndarray], at: int, term: np.ndarray, carry: np.ndarray | None) -> np.ndarray:
        while len(total) <= at:
            total.append(np.zeros_like(term))
        one = total[at]
        half = one ^ term
        if carry is None:
            total[at] = half
            return one & term
        total[at] = half ^ carry
        return one & term | half & carry

    def candidates(self, query: np.ndarray, own: int, k: int) -> np.ndarray:
        """Rows other than ``own`` that the bitmaps leave in the race for the k best."""
        sums, unit, slack = self._sums(query)
        open_ = self.all.copy()
        for row in np.flatnonzero(self.ids == own):
            open_[row >> 6] &= ~(np.uint64(1) << np.uint64(row & 63))
        allowed = open_
        # The k-th largest sum, bit by bit from the top.
        wanted, threshold = k, 0
        if int(np.bitwise_count(open_).sum()) > k:
            for place in range(len(sums) - 1, -1, -1):
                ones = open_ & sums[place]
                count = int(np.bitwise_count(ones).sum())
                if count >= wanted:
                    open_, threshold = ones, threshold | 1 << place
                else:
                    open_, wanted = open_ & ~sums[place], wanted - count
        # Rows whose sum could hide a score as good as that.
        least = max(threshold - -(-slack // unit), 0)
        above, equal = np.zeros_like(allowed), allowed
        for place in range(len(sums) - 1, -1, -1):
            if least >> place & 1:
                equal = equal & sums[place]
            else:
                above, equal = above | equal & sums[place], equal & ~sums[place]
        return np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the k best rows other than ``own``, best first, ties to smaller ids."""
        rows = self.candidates(query, own, k)
        scores = self.values[rows] @ query
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[best]], scores[best]


def _packed(vectors: DataFrame, rows: int, tasks: int, *others: str) -> DataFrame:
    """Blocks of at most ``rows`` quantised vectors of one length: (dims, ids, components, and ``others``, bigint columns)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[pa.RecordBatch]] = {}

        def flush(dims: int) -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting.pop(dims))
            ids = table["id"].combine_chunks().fill_null(_NO_ID).to_numpy()
            values = as_matrix(table["vector"], dims).astype(np.int64)
            packed = [ids, values, *(table[name].combine_chunks().to_numpy() for name in others)]
            return pa.RecordBatch.from_arrays([pa.array([dims], pa.int32()), *(pa.array([p.tobytes()]) for p in packed)],
                                              names=["dims", "ids", "components", *others])

        for batch in batches:
            lengths = batch.column(2).to_numpy()
            for dims in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == dims))
                while len(part):
                    held = sum(map(len, waiting.get(dims, [])))
                    waiting.setdefault(dims, []).append(part.slice(0, rows - held))
                    part = part.slice(rows - held)
                    if held + len(waiting[dims][-1]) == rows:
                        yield flush(dims)
        for dims in list(waiting):
            yield flush(dims)

    return vectors.select("id", "vector", F.size("vector").alias("dims"), *others).repartition(tasks) \
        .mapInArrow(run, ", ".join(["dims int, ids binary, components binary", *(f"{name} binary" for name in others)]))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the k best rows of ``vectors`` for every row of ``queries``.

    Components are quantised to ``floor(scale * x)``; a score is the integer inner
    product. Rows with the query's own id are not its candidates; equal scores
    go to the smaller id, null last. Vectors that are null, empty or hold null
    or non-finite components take no part, and vectors of different lengths do
    not meet. With fewer than k candidates all are returned. A query id that
    occurs several times is answered once for each distinct vector.
    """
    def quantised(table: DataFrame) -> DataFrame:
        return table.where(is_finite_vector(vector_column)).select(
            F.col(id_column).cast("bigint").alias("id"),
            F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))

    rows = stored(quantised(vectors), "vectors")
    index = _packed(rows, BLOCK_ROWS, max(1, -(-rows.count() // BLOCK_ROWS)))
    index = stored(index.withColumn("block_no", F.monotonically_increasing_id()), "index")
    # The number tells different vectors of one query id apart in all blocks of the index.
    asked = quantised(queries).where("id is not null").distinct().withColumn("query_no", F.monotonically_increasing_id())
    asked = stored(asked, "queries")
    asked = _packed(asked, QUERY_BLOCK, max(1, -(-asked.count() // QUERY_BLOCK)), "query_no") \
        .select("dims", F.col("ids").alias("query_ids"), F.col("components").alias("query_components"), "query_no")
    # Every block of queries is sent to every block of the index.
    blocks = index.groupBy("dims").agg(F.collect_list("block_no").alias("blocks"))
    asked = asked.join(F.broadcast(blocks), "dims").withColumn("block_no", F.explode("blocks")).drop("blocks", "dims")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block = None, None
        for batch in batches:
            for row in range(len(batch)):
                dims = batch.column(1)[row].as_py()
                ids, values, query_ids, queries, numbers = (
                    np.frombuffer(batch.column(c)[row].as_buffer(), dtype=np.int64) for c in range(2, 7))
                if batch.column(0)[row].as_py() != number:
                    number = batch.column(0)[row].as_py()
                    block = BitSlicedBlock(ids.copy(), values.reshape(-1, dims).copy())
                found = [block.top(q, own, k) for own, q in zip(query_ids, queries.reshape(-1, dims))]
                counts = [len(near) for near, _ in found]
                near = np.concatenate([near for near, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, counts)), pa.array(np.repeat(numbers, counts)),
                     pa.array(near, mask=near == _NO_ID), pa.array(np.concatenate([s for _, s in found]))],
                    names=["query_id", "query_no", "id", "score"])

    near = index.join(asked, "block_no").select("block_no", "dims", "ids", "components", "query_ids", "query_components", "query_no") \
        .mapInArrow(search, "query_id bigint, query_no bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id", "query_no").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(id_column), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))
