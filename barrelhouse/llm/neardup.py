"""Near-duplicate embeddings by product quantisation with inverted lists.

Vectors are scaled to length one and assigned to the nearest of several coarse
centres; what is left after subtracting the centre is coded in a few bytes, one
per subspace. A vector is compared with the members of every list that can hold
a vector within reach, first by distances looked up in small tables, then
exactly by cosine.

Nothing is missed: a member lies on its own centre's side of the plane half way
to any other centre, so a list is probed unless that plane is out of reach; and
a coded distance is off by at most the length of the member's coding error,
which is stored with the code.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelhouse.llm.components import connected_components
from barrelhouse.llm.storage import read_table, stored
from barrelhouse.llm.vectors import as_matrix, is_finite_vector

#: Vectors, chosen by hash, that the centres and codes are learned from.
SAMPLE = 16_384
SUBSPACES, CODES = 8, 256
#: Members and visitors of a list that one comparison holds.
BLOCK = 4096
#: Vectors that share a list on average, up to so many lists.
LIST_SIZE, MOST_LISTS = 8192, 1024


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0)


def _cluster(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres by Lloyd's method, started from evenly spaced points."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


class Quantiser:
    """Coarse centres and, for each subspace of what remains, up to 256 code vectors."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.centres = _cluster(sample, lists)
        rest = sample - self.centres[_distances(sample, self.centres).argmin(1)]
        self.books = [_cluster(part, CODES) for part in np.split(rest, SUBSPACES, axis=1)]

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A code byte per subspace, and the length of the error they leave."""
        parts = np.split(rest, SUBSPACES, axis=1)
        codes = np.stack([_distances(part, book).argmin(1) for part, book in zip(parts, self.books)], axis=1)
        error = rest - np.concatenate([book[codes[:, m]] for m, book in enumerate(self.books)], axis=1)
        return codes.astype(np.uint8), np.sqrt((error * error).sum(1))

    def coded_distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distances of each coded vector to each row of ``rest``, summed from one table per subspace."""
        total = np.zeros((len(codes), len(rest)), dtype=np.float32)
        for m, (part, book) in enumerate(zip(np.split(rest, SUBSPACES, axis=1), self.books)):
            total += _distances(book, part).astype(np.float32)[codes[:, m]]
        return total

    def probes(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's own list, and (vector, list) for all lists with a possible neighbour within ``reach``."""
        to_centres = _distances(vectors, self.centres)
        own = to_centres.argmin(1)
        between = np.sqrt(_distances(self.centres, self.centres))[own]
        excess = to_centres - to_centres[np.arange(len(vectors)), own][:, None]
        rows, lists = np.nonzero(excess <= 2 * between * reach + 1e-9)
        return own, rows, lists


def _unit(column: pa.Array, dims: int, width: int) -> np.ndarray:
    """Vectors scaled to length one and padded with zeros to ``width``."""
    matrix = as_matrix(column, dims)
    matrix = matrix / np.abs(matrix).max(1, keepdims=True)
    matrix /= np.sqrt((matrix * matrix).sum(1, keepdims=True))
    return np.pad(matrix, ((0, 0), (0, width - dims)))


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that each of n nodes reaches over the links (a, b)."""
    label = np.arange(n)
    while True:
        lower = label.copy()
        np.minimum.at(lower, a, label[b])
        np.minimum.at(lower, b, label[a])
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def link_near_duplicates(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                         label_column: str = "label", cosine: float = 0.93) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors of one label link when their cosine is ``cosine`` or more. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id
    that links reach (the row's own included), and ``kept`` says whether that is
    the row's own id. A null label, and a vector that is null, empty, zero or
    holds null or non-finite components, link with nothing; vectors of different
    lengths do not link. Rows equal in label and vector link with each other
    and are compared with the rest only once. Rows without an id take part; their
    ``kept`` is false.
    """
    usable = is_finite_vector(vector_column) & F.col(label_column).isNotNull() & F.exists(vector_column, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("string").alias("label"),
        F.when(usable, F.col(vector_column)).alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector")))
    distinct = stored(rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies")), "vectors")

    count, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    linked, components = None, None
    if count:
        width = -(-width // SUBSPACES) * SUBSPACES
        chosen = distinct.orderBy("node").limit(SAMPLE).select("vector").toArrow()["vector"].to_pylist()
        sample = np.concatenate([_unit(pa.array([v]), len(v), width) for v in chosen])
        quantiser = Quantiser(sample, min(MOST_LISTS, max(1, count // LIST_SIZE)))
        linked = stored(_links(distinct, quantiser, width, cosine), "links")
        components = connected_components(linked.where("node != root"), "node", "root")
        linked = linked.groupBy("node").agg(F.sum("links").alias("links"))

        rows = rows.drop("vector", "label").join(linked, "node", "left") \
            .join(components.withColumnsRenamed({"root": "group"}), "node", "left") \
            .withColumn("group", F.coalesce("group", "node"))
    else:
        rows = rows.select("id", "node", F.lit(0).cast("bigint").alias("links"), F.col("node").alias("group"))
    rows = stored(rows.select("id", "node", "links", "group"), "rows")
    lowest = rows.where("node is not null").groupBy("group").agg(F.min("id").alias("lowest"))
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("lowest"))
    return rows.join(lowest, "group", "left").select(
        F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def _links(distinct: DataFrame, quantiser: Quantiser, width: int, cosine: float) -> DataFrame:
    """(node, links, root): links that a vector has within one block of one list, and a node it connects to."""
    shared = distinct.sparkSession.sparkContext.broadcast(quantiser)
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-6
    placed_schema = "node bigint, label string, dims int, vector array<float>, copies bigint, list int, member boolean"
    kind = distinct.schema["vector"].dataType.simpleString()
    placed_schema = placed_schema.replace("array<float>", kind)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).to_numpy()
            for dims in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == dims))
                own, at, lists = shared.value.probes(_unit(part.column(3), dims, width), reach)
                yield pa.RecordBatch.from_arrays(
                    [*part.take(pa.array(at)).columns, pa.array(lists.astype(np.int32)), pa.array(own[at] == lists)],
                    names=[c.split()[0] for c in placed_schema.split(", ")])

    def compare(group: pa.Table) -> pa.Table:
        q = shared.value
        dims, number = group["dims"][0].as_py(), group["list"][0].as_py()
        unit = _unit(group["vector"], dims, width)
        node, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        is_member, visits = group["as_member"].to_numpy(), group["as_visitor"].to_numpy()
        members, visitors = np.flatnonzero(is_member), np.flatnonzero(visits)
        rest = unit - q.centres[number]
        codes, error = q.encode(rest[members])
        within = ((reach + error + 1e-4) ** 2).astype(np.float32)
        links = np.zeros(len(node), dtype=np.int64)
        starts, ends = [], []
        for first in range(0, len(visitors), 512):
            some = visitors[first:first + 512]
            b, a = np.nonzero(q.coded_distances(rest[some], codes) <= within[:, None])
            a, b = some[a], members[b]
            for at in range(0, len(a), 100_000):
                x, y = a[at:at + 100_000], b[at:at + 100_000]
                near = np.einsum("ij,ij->i", unit[x], unit[y]) >= cosine
                x, y = x[near], y[near]
                np.add.at(links, x, np.where(node[x] == node[y], copies[y] - 1, copies[y]))
                other = node[x] != node[y]
                starts.append(x[other])
                ends.append(y[other])
        root = _forest(np.concatenate(starts or [visitors[:0]]), np.concatenate(ends or [visitors[:0]]), len(node))
        return pa.table({"node": node, "links": links, "root": node[root]})

    placed = stored(distinct.select("node", "label", F.size("vector").alias("dims"), "vector", "copies")
                    .mapInArrow(place, placed_schema), "lists")
    # Long lists are cut into blocks, and every block of visitors meets every block of members.
    keys = ["label", "dims", "list"]
    sizes = placed.groupBy(*keys).agg(
        F.ceil(F.count_if("member") / BLOCK).alias("members"), F.ceil(F.count("*") / BLOCK).alias("visitors")) \
        .where("members > 0")
    dealt = placed.join(sizes, keys) \
        .withColumn("m", F.pmod(F.xxhash64("node"), F.col("members"))) \
        .withColumn("v", F.pmod(F.xxhash64("node", F.lit(1)), F.col("visitors")))
    as_visitor = F.transform(F.sequence(F.lit(0), F.col("members") - 1), lambda m: F.struct(m.alias("mb"), F.col("v").alias("vb")))
    as_member = F.when(F.col("member"), F.transform(
        F.sequence(F.lit(0), F.col("visitors") - 1), lambda v: F.struct(F.col("m").alias("mb"), v.alias("vb")))) \
        .otherwise(F.array().cast("array<struct<mb:bigint,vb:bigint>>"))
    cells = dealt.withColumn("cell", F.explode(F.array_union(as_visitor, as_member))) \
        .withColumn("as_visitor", F.col("cell.vb") == F.col("v")) \
        .withColumn("as_member", F.col("member") & (F.col("cell.mb") == F.col("m")))
    return cells.select(*keys, F.col("cell.mb").alias("mb"), F.col("cell.vb").alias("vb"), "node", "vector", "copies",
                        "as_member", "as_visitor") \
        .groupBy(*keys, "mb", "vb").applyInArrow(compare, "node bigint, links bigint, root bigint")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.93 or more."""
    return link_near_duplicates(read_table(spark, data_dir, "embeddings"))
