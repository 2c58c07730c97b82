"""Similarity join of texts on word n-grams by partition-and-enumerate signatures.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold. The join is exact and works on distinct sets, so copies of a text
are compared once.

How candidates are found: sets of size a and b that link differ in at most
``k = (100 - t) / (100 + t) * (a + b)`` shingles. The hash range of shingles is
cut into more than k partitions, as many for all sets of one band of sizes, so
some partition that is not empty must hold the same shingles in both sets. Each
partition's content is a signature. With k + 1 partitions needed to be certain,
each enumerated subset is a single partition, which takes the fewest
signatures. Every set keeps the first k + 1 of its signatures in an order all
sets share: frequent signatures last, those of several shingles first. Two sets
that link still share one, while passages that many texts repeat stay out of the
comparison unless a text consists of little else.

How hot groups stay harmless: frequent signatures are salted in the shuffle;
sets sharing a signature are first compared with one of them only (a star), then
with two of a small crowd, and just those still in different components are
compared in pairs, behind a filter on parity bits that never rejects a true link.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelhouse.llm.components import connected_components
from barrelhouse.llm.shingles import mix, shingle_sets
from barrelhouse.llm.storage import frugal, read_table, stored, unused_name

#: Sets below this size use every single shingle as its own partition.
SMALL_SET = 64
#: The most frequent signatures come last in the shared order: those found in
#: this many sets or more, as far as the list holds them (8 MB). The order only
#: saves comparisons; results do not depend on it.
FREQUENT_LEAST = 8
FREQUENT_LIST = 500_000
#: Sets that share a signature meet in crowds of about this size.
CROWD = 8
#: Bits of the fixed-size filter that spares unneeded sets a shuffle (8 MB).
FILTER_BITS = 1 << 26
_PARITY = ["p0", "p1", "p2", "p3"]


def _set_id(shingles: np.ndarray) -> int:
    """One 64-bit number for a set; equal sets have equal numbers."""
    return int(mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64).view(np.int64))


def _parity(shingles: np.ndarray) -> np.ndarray:
    """A bit for each shingle at least (256 or more): whether an odd number of shingles falls on it.

    Two sets' bits differ in no more places than the sets do. Folding the
    halves of a longer row of bits onto each other gives the shorter one.
    """
    bits = max(256, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else 256
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _folded(parity: np.ndarray, words: int) -> np.ndarray:
    return np.bitwise_xor.reduce(parity.reshape(-1, words), axis=0)


def _bands(size: int, percent: int) -> range:
    """The size bands (powers of two) in which a set can meet a partner at least as large."""
    return range(size.bit_length() - 1, (100 * size // percent).bit_length())


def _signatures(shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the contents of all partitions that are not empty, and how many shingles each holds."""
    seed = np.uint64(0x51ED270B35AE4CCB + band)
    if 2 << band <= SMALL_SET:
        return mix(shingles ^ seed), np.ones(len(shingles), dtype=np.int64)
    # Enough partitions for more than k to hold something, by a wide margin.
    bits = band + 1 if band < 8 else band
    part = shingles >> np.uint64(64 - bits)
    starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
    return mix(np.add.reduceat(mix(shingles ^ seed), starts) + part[starts]), np.diff(np.append(starts, len(part)))


def _prefix(signatures: np.ndarray, held: np.ndarray, size: int, percent: int,
            frequent: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The first k + 1 signatures in the shared order, and which of them are frequent."""
    needed = (100 - percent) * (size + 100 * size // percent) // (100 + percent) + 1
    known, counts = frequent
    often = np.zeros(len(signatures), dtype=np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, signatures), len(known) - 1)
        often = np.where(known[at] == signatures, counts[at], 0)
    order = np.lexsort((signatures, -held, often))[:needed]
    return signatures[order], often[order] > 0


def _smaller(batches: Iterable[pa.RecordBatch], rows: int = 1500) -> Iterator[pa.RecordBatch]:
    """Cut batches, as a text's signatures can take more memory than the text."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def _profiles(docs: DataFrame, text: str, width: int, percent: int) -> DataFrame:
    """A row per text (set id, size, parity bits), and rows with the counts of signatures frequent in a batch."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _smaller(batches):
            ids, sizes, parity, signatures = [], [], [], {}
            for shingles in shingle_sets(batch.column(1), width):
                key = _set_id(shingles)
                ids.append(key)
                sizes.append(len(shingles))
                parity.append(_parity(shingles))
                if key not in signatures and len(shingles):
                    signatures[key] = np.concatenate([_signatures(shingles, b)[0] for b in _bands(len(shingles), percent)])
            n = len(ids)
            if not n:
                continue
            bits = np.array([_folded(p, 4) for p in parity])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                 *(pa.array(bits[:, i]) for i in range(4)), pa.array([p.tobytes() for p in parity], pa.binary()),
                 pa.nulls(n, pa.int64())], names=names)
            if signatures:
                values, counts = np.unique(np.concatenate(list(signatures.values())), return_counts=True)
                often = counts > 1
                m = int(often.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(m, batch.column(0).type), pa.array(values[often].view(np.int64)),
                     pa.array(counts[often], pa.int64()), *(pa.nulls(m, pa.int64()) for _ in range(4)),
                     pa.nulls(m, pa.binary()), pa.array(np.ones(m, dtype=np.int64))], names=names)

    names = ["row_id", "set_id", "n_shingles", *_PARITY, "parity", "is_count"]
    kind = docs.schema["row_id"].dataType.simpleString()
    return docs.select("row_id", text).mapInArrow(
        frugal(run), f"row_id {kind}, " + ", ".join(f"{c} {'binary' if c == 'parity' else 'bigint'}" for c in names[1:]))


def _frequent_signatures(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent signatures and their counts, taken where a batch of texts holds them more than once."""
    rows = profiles.where("is_count = 1").groupBy("set_id").agg(F.sum("n_shingles").alias("n")) \
        .where(F.col("n") >= FREQUENT_LEAST).orderBy(F.col("n").desc(), "set_id").limit(FREQUENT_LIST).toArrow()
    signatures, counts = rows["set_id"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(signatures)
    return signatures[order], counts[order]


def _shared_signatures(docs: DataFrame, text: str, width: int, percent: int,
                       frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(signature, set_id) for all signatures that at least two distinct sets hold."""
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast(frequent)

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in _smaller(batches):
            values, hot, ids, counts = [], [], [], []
            for shingles in shingle_sets(batch.column(0), width):
                if not len(shingles) or (key := _set_id(shingles)) in seen:
                    continue
                seen.add(key)
                for band in _bands(len(shingles), percent):
                    kept, often = _prefix(*_signatures(shingles, band), len(shingles), percent, known.value)
                    values.append(kept)
                    hot.append(often)
                    ids.append(key)
                    counts.append(len(kept))
            if values:
                owner = np.repeat(np.array(ids, dtype=np.int64), counts)
                often = np.concatenate(hot)
                salt = np.where(often, owner & 63, -1).astype(np.int8)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(values).view(np.int64)), pa.array(owner), pa.array(salt)],
                    names=["signature", "set_id", "salt"])

    def repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive sorted, so a signature is shared when a neighbour has it
        # too. The last row waits for the next batch.
        waiting = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)]
        for batch in batches:
            own = [batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy() >= 0]
            signature, owner, keep = (np.concatenate(pair) for pair in zip(waiting, own))
            if not len(signature):
                continue
            new = np.concatenate(([True], (signature[1:] != signature[:-1]) | (owner[1:] != owner[:-1])))
            signature, owner, keep = signature[new], owner[new], keep[new]
            same = signature[1:] == signature[:-1]
            keep[1:] |= same
            keep[:-1] |= same
            waiting = [signature[-1:], owner[-1:], keep[-1:]]
            out = keep[:-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(signature[:-1][out]), pa.array(owner[:-1][out])], names=["signature", "set_id"])
        if waiting[2].any():
            yield pa.RecordBatch.from_arrays([pa.array(waiting[0]), pa.array(waiting[1])], names=["signature", "set_id"])

    rows = docs.select(text).mapInArrow(frugal(emit), "signature bigint, set_id bigint, salt tinyint")
    return rows.repartition("signature", "salt").sortWithinPartitions("signature", "set_id") \
        .mapInArrow(frugal(repeated), "signature bigint, set_id bigint")


def _could_link(percent: int) -> F.Column:
    """Necessary conditions on two sets' sizes and parity bits (columns of ``a`` and ``b``)."""
    differing = sum((F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in _PARITY), F.lit(0))
    sizes = F.col("a.n_shingles") + F.col("b.n_shingles")
    return (F.least("a.n_shingles", "b.n_shingles") * 100 >= F.greatest("a.n_shingles", "b.n_shingles") * percent) \
        & (differing * (100 + percent) <= sizes * (100 - percent))


def _sets_of(docs: DataFrame, text: str, width: int, pairs: DataFrame) -> DataFrame:
    """(set_id, shingles) for at least the sets in ``pairs``.

    A fixed-size bit filter of the wanted ids lets each task drop most other
    sets before they are written or shuffled. When very many are wanted the
    filter lets more through, and the join that follows drops the rest.
    """
    spot = F.pmod(F.col("set_id"), F.lit(FILTER_BITS)) + 1  # bitmap functions count from 1
    wanted = pairs.select(F.explode(F.array("u", "v")).alias("set_id"))
    pieces = wanted.groupBy(F.bitmap_bucket_number(spot).alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits")).toArrow().to_pylist()
    bits = np.zeros(FILTER_BITS, dtype=bool)
    for row in pieces:
        one = np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8), bitorder="little")
        start = (row["piece"] - 1) * len(one)
        bits[start:start + len(one)] = one[:FILTER_BITS - start]
    packed = docs.sparkSession.sparkContext.broadcast(np.packbits(bits, bitorder="little"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = packed.value, set()
        for batch in batches:
            ids, sets = [], []
            for shingles in shingle_sets(batch.column(0), width):
                key = _set_id(shingles)
                at = key % FILTER_BITS
                if key not in seen and table[at >> 3] >> (at & 7) & 1:
                    seen.add(key)
                    ids.append(key)
                    sets.append(shingles.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())],
                                             names=["set_id", "shingles"])

    return docs.select(text).mapInArrow(frugal(run), "set_id bigint, shingles binary").dropDuplicates(["set_id"])


def _promising(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose sizes and full parity bits allow a link."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            differing = np.zeros(len(batch), dtype=np.int64)
            for i, pair in enumerate(zip(batch.column(4), batch.column(5))):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in pair)
                words = min(len(a), len(b))
                differing[i] = np.bitwise_count(_folded(a, words) ^ _folded(b, words)).sum()
            keep = differing * (100 + percent) <= sizes * (100 - percent)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["u", "v"]).filter(pa.array(keep))

    return pairs.join(profiles.alias("a"), F.col("u") == F.col("a.set_id")) \
        .join(profiles.alias("b"), F.col("v") == F.col("b.set_id")).where(_could_link(percent)) \
        .select("u", "v", "a.n_shingles", F.col("b.n_shingles").alias("m"), "a.parity", F.col("b.parity").alias("q")) \
        .mapInArrow(frugal(run), "u bigint, v bigint")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose shingle sets reach the threshold exactly."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for pair in zip(batch.column(2), batch.column(3)):
                merged = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in pair]),
                                 kind="stable")
                both = int((merged[1:] == merged[:-1]).sum())
                keep.append(100 * both >= percent * (len(merged) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["u", "v"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(sets.select(F.col("set_id").alias("v"), F.col("shingles").alias("right")), "v") \
        .join(sets.select(F.col("set_id").alias("u"), F.col("shingles").alias("left")), "u") \
        .select("u", "v", "left", "right").mapInArrow(frugal(run), "u bigint, v bigint")


def _with_roots(table: DataFrame, column: str, components: DataFrame, root: str) -> DataFrame:
    """Add the component of ``column``; a set without links is its own."""
    return table.join(components.select(F.col("node").alias(column), F.col("root").alias(root)), column, "left") \
        .withColumn(root, F.coalesce(root, column))


def _apart(shared: DataFrame, components: DataFrame) -> DataFrame:
    """The rows of signatures that sets of different components share, with their component as ``root``."""
    placed = _with_roots(shared, "set_id", components, "root")
    mixed = placed.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")) \
        .where("low < high").select("signature", "n")
    return placed.join(mixed, "signature")


def _components_could_link(percent: int) -> F.Column:
    """Necessary conditions for any set of component ``a`` to link with any of ``b``.

    A parity bit that all sets of one component have and none of the other has
    differs in every pair.
    """
    apart = " + ".join(f"bit_count((a.all_{p} & ~b.any_{p}) | (b.all_{p} & ~a.any_{p}))" for p in _PARITY)
    return F.expr(f"""100 * a.most >= {percent} * b.least and 100 * b.most >= {percent} * a.least
                      and ({apart}) * {100 + percent} <= (a.most + b.most) * {100 - percent}""")


def _neighbours(apart: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs of components (small, large, by their number of sets) that share a signature and could link, each once."""
    groups = apart.select("signature", "root").distinct()
    # Many signatures connect the same components; one of them is enough.
    alike = groups.groupBy("signature").agg(F.bit_xor(F.xxhash64("root")).alias("mark"), F.min("root").alias("low"),
                                            F.max("root").alias("high"), F.count("*").alias("n"))
    groups = groups.join(alike.groupBy("mark", "low", "high", "n").agg(F.min("signature").alias("signature")), "signature")
    bits = [f(p).alias(f"{name}_{p}") for p in _PARITY for name, f in (("all", F.bit_and), ("any", F.bit_or))]
    profile = members.groupBy("root").agg(F.count("*").alias("sets"), F.min("n_shingles").alias("least"),
                                          F.max("n_shingles").alias("most"), *bits)
    sized = groups.select("signature", "root").join(profile, "root")
    return sized.alias("a").join(sized.alias("b"), F.col("a.signature") == F.col("b.signature")) \
        .where("(a.sets, a.root) < (b.sets, b.root)").where(_components_could_link(percent)) \
        .select(F.col("a.root").alias("small"), F.col("b.root").alias("large")).distinct()


def _joined(components: DataFrame, links: DataFrame) -> DataFrame:
    """Components after adding links."""
    stars = components.select(F.col("node").alias("u"), F.col("root").alias("v"))
    return connected_components(stars.unionByName(links), "u", "v")


def _components(docs: DataFrame, profiles: DataFrame, shared: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, root) for all sets with links, given the signatures that sets share.

    First every set meets one other set of each signature. Where a signature's
    sets are still apart, they are dealt into small crowds, differently for each
    signature, and meet the first and last of their crowd. Of components that
    are apart even then but share a signature, all sets meet in pairs.
    """
    def linked(pairs: DataFrame) -> DataFrame:
        pairs = stored(_promising(pairs.distinct(), profiles, percent), "pairs")
        return _linked(pairs, _sets_of(docs, "text", width, pairs), percent)

    centres = shared.groupBy("signature").agg(F.min("set_id").alias("u"))
    stars = shared.join(centres, "signature").where("u < set_id").select("u", F.col("set_id").alias("v"))
    components = connected_components(linked(stars), "u", "v")

    crowd = F.pmod(F.xxhash64("set_id", "signature"), F.ceil(F.col("n") / CROWD))
    rows = stored(_apart(shared, components).withColumn("crowd", crowd), "signatures")
    ends = rows.groupBy("signature", "crowd").agg(
        F.min_by(F.struct("set_id", "root"), "root").alias("a"), F.max_by(F.struct("set_id", "root"), "root").alias("b"))
    met = rows.join(ends, ["signature", "crowd"]).select("set_id", "root", F.explode(F.array("a", "b")).alias("end")) \
        .where("root != end.root").select(F.least("set_id", "end.set_id").alias("u"), F.greatest("set_id", "end.set_id").alias("v"))
    components = _joined(components, linked(met))

    members = stored(_with_roots(profiles.drop("parity"), "set_id", components, "root"), "members")
    near = _neighbours(_apart(shared, components), members, percent)
    pairs = near.join(members.select(F.struct("*").alias("a"), F.col("root").alias("small")), "small") \
        .join(members.select(F.struct("*").alias("b"), F.col("root").alias("large")), "large").where(_could_link(percent)) \
        .select(F.least("a.set_id", "b.set_id").alias("u"), F.greatest("a.set_id", "b.set_id").alias("v"))
    return _joined(components, linked(pairs))


def link_similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       width: int = 5, percent: int = 75) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Two texts link when ``100 * |intersection| >= percent * |union|`` of their
    shingle sets; ``component_id`` is the smallest id among all texts that
    links can reach, the row's own included. A null, empty or blank text has no
    shingles and links with nothing. Repeated rows are returned as often as
    they occur. A row without an id takes part; its component's id is the
    smallest that is not null, if there is one. Other columns are ignored.
    ``percent`` must be at least 70, below which too few signatures would be
    certain to agree.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must lie between 70 and 100")
    docs = docs.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("text"))
    found = stored(_profiles(docs, "text", width, percent), "profiles")
    rows = found.where("is_count is null")
    profiles = rows.where("n_shingles > 0").dropDuplicates(["set_id"]).select("set_id", "n_shingles", *_PARITY, "parity")
    profiles = stored(profiles, "profiles")
    shared = stored(_shared_signatures(docs, "text", width, percent, _frequent_signatures(found)), "signatures")

    joined = _components(docs, profiles, shared, width, percent)

    rows = rows.select("row_id", "set_id", "n_shingles") \
        .join(joined.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("root", F.coalesce("root", "set_id"))
    rows = stored(rows, "rows")
    lowest = rows.where("n_shingles > 0").groupBy("root").agg(F.min("row_id").alias("component_id"))
    named = rows.join(lowest, "root", "left")
    return named.select(F.col("row_id").alias(id_column), "n_shingles",
                        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("row_id"))
                        .alias("component_id"))


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      width: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``docs``, with all their columns, without near copies.

    Of texts that links connect, the one with the smallest id stays. Rows equal
    in id and text are one document. Blank texts are copies of nothing else.
    """
    key = unused_name(docs, "document")
    keyed = docs.withColumn(key, F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("hash")))
    groups = stored(link_similar_texts(keyed, key, text_column, width, percent), "groups")
    rows = groups.groupBy(F.col(key).alias("own")).agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
    touched = rows.where("own != first or n > 1").select(F.col("own").alias(key))
    repeated = rows.where("own = first and n > 1").select(F.col("own").alias(key))
    return keyed.join(touched, key, "left_anti").unionByName(
        keyed.join(repeated, key, "left_semi").dropDuplicates([key])).select(*docs.columns)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by three quarters or more."""
    return link_similar_texts(read_table(spark, data_dir, "documents"))
