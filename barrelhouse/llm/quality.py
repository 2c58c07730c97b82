"""Text quality from compression: which dictionary, good or bad, shrinks a text more.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. Every text is compressed with both, in short pieces so
that the dictionaries matter from beginning to end. The difference of the two
sizes for its length, together with how far the text shrinks at all, becomes a
probability through a logistic calibration on other labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelhouse.llm.storage import read_table

PIECE_BYTES = 512
DICTIONARY_BYTES = 65_536
LEVEL = 3
#: Share of a probability above which a text counts as good.
GOOD_FROM = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text and the calibration of their sizes; small enough to send to every task."""

    good: bytes
    bad: bytes
    mean: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]

    def scores(self, sizes: np.ndarray) -> np.ndarray:
        values = (_features(sizes) - np.array(self.mean)) / np.array(self.scale)
        return _probability(np.column_stack((np.ones(len(values)), values)) @ np.array(self.weights))


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _compressors(good: bytes, bad: bytes) -> list[zstandard.ZstdCompressor]:
    made = []
    for data in (good, bad):
        dictionary = zstandard.ZstdCompressionDict(data)
        dictionary.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False,
                                             write_checksum=False, write_dict_id=False))
    return made


def _sizes(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> tuple[int, int, int]:
    """Compressed size of the whole text with each dictionary, and its own size, in bytes."""
    data = (text or "").encode()
    frame = 7  # bytes every compressed piece has besides its content
    pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    good, bad = (sum(len(c.compress(p)) - frame for p in pieces) for c in compressors)
    return good, bad, len(data)


def _features(sizes: np.ndarray) -> np.ndarray:
    good, bad, length = sizes.T
    length = length + 20.0  # steadies very short texts
    difference, rate, log = (bad - good) / length, good / length, np.log(length)
    return np.column_stack((difference, rate, difference ** 2, rate ** 2, difference * rate, log, difference * log))


def _dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little text to choose from: take it as it is
        return b" ".join(samples)[-DICTIONARY_BYTES:]


def _calibrate(sizes: np.ndarray, labels: np.ndarray, shares: np.ndarray, good: bytes, bad: bytes) -> QualityModel:
    """Logistic regression by Newton's method with a slight pull towards zero.

    ``shares`` weighs the rows so that both labels count as often as they
    occur among all labelled texts, not just in the sample.
    """
    features = _features(sizes)
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack((np.ones(len(features)), (features - mean) / scale))
    weights, pull = np.zeros(x.shape[1]), 1e-3 * len(x) + 0.5
    for _ in range(30):
        p = _probability(x @ weights)
        curve = (x * (shares * p * (1 - p))[:, None]).T @ x + pull * np.eye(len(weights))
        weights += np.linalg.solve(curve, x.T @ (shares * (labels - p)) - pull * weights)
    return QualityModel(good, bad, tuple(mean), tuple(scale), tuple(weights))


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      label_column: str = "quality", per_class: int = 3000) -> QualityModel | float:
    """Learn from at most ``2 * per_class`` texts of each label, chosen by a hash of their ids.

    Half of them give up to six pieces each to the dictionaries; the other half
    is compressed whole to calibrate. ``labels`` holds 1 for good and 0 for
    bad; null labels, and labels without a text, are ignored. Without labelled
    texts of both kinds the result is a constant score: the share of good ones
    (0.5 if there are none).
    """
    order = F.xxhash64(F.col(id_column).cast("string"), F.lit("sample"))
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()) \
        .select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).dropDuplicates(["id"])
    chosen = [known.where(F.col("label") == label).orderBy(F.xxhash64(F.col("id").cast("string"), F.lit("sample")), "id")
              .limit(2 * per_class) for label in (0, 1)]
    sample = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), (order % 2 == 0).alias("builds")) \
        .where("text is not null").join(F.broadcast(chosen[0].unionByName(chosen[1])), "id")

    step = F.greatest(F.length("text") / 6, F.lit(PIECE_BYTES))
    rows = sample.where("builds").select("id", "label", F.transform(
        F.sequence(F.lit(0), F.lit(5)), lambda i: F.substring("text", (i * step).cast("int") + 1, F.lit(PIECE_BYTES)))
        .alias("pieces")).toArrow().sort_by([("id", "ascending"), ("label", "ascending")]).to_pylist()
    samples = {label: [p.encode() for r in rows if r["label"] == label for p in r["pieces"] if p] for label in (0, 1)}
    if not (samples[0] and samples[1]):
        shares = sample.agg(F.avg("label")).first()[0]
        return 0.5 if shares is None else float(shares)
    good, bad = _dictionary(samples[1]), _dictionary(samples[0])

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(good, bad)
        for batch in batches:
            sizes = np.array([_sizes(t.as_py(), compressors) for t in batch.column(2)]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array(c) for c in sizes.T)],
                                             names=["id", "label", "good", "bad", "length"])

    kind = sample.schema["id"].dataType.simpleString()
    measured = sample.where("not builds").select("id", F.col("label").cast("int"), "text").mapInArrow(
        measure, f"id {kind}, label int, good bigint, bad bigint, length bigint") \
        .toArrow().sort_by([(c, "ascending") for c in ("id", "length", "good")])
    answers = measured["label"].to_numpy()
    if not len(answers):
        return len(samples[1]) / (len(samples[0]) + len(samples[1]))
    sizes = np.column_stack([measured[c].to_numpy() for c in ("good", "bad", "length")]).astype(float)
    counts = dict(known.groupBy("label").count().collect())
    rates = np.array([counts[label] / max((answers == label).sum(), 1) for label in (0, 1)])
    return _calibrate(sizes, answers, (rates * len(answers) / sum(counts.values()))[answers], good, bad)


def score_quality(docs: DataFrame, model: QualityModel | float, id_column: str = "doc_id",
                  text_column: str = "text", score_column: str = "score") -> DataFrame:
    """(id, score) for every row: the probability that the whole text is good; null counts as empty."""
    if not isinstance(model, QualityModel):
        return docs.select(id_column, F.lit(model).alias(score_column))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(model.good, model.bad)
        for batch in batches:
            sizes = np.array([_sizes(t.as_py(), compressors) for t in batch.column(batch.num_columns - 1)], dtype=float)
            scores = model.scores(sizes.reshape(-1, 3))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names[:-1], score_column])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, `{score_column}` double")


def good_documents(docs: DataFrame, model: QualityModel | float, text_column: str = "text",
                   least: float = GOOD_FROM) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more."""
    if not isinstance(model, QualityModel):
        return docs if model >= least else docs.limit(0)
    position = docs.columns.index(text_column)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(model.good, model.bad)
        for batch in batches:
            sizes = np.array([_sizes(t.as_py(), compressors) for t in batch.column(position)], dtype=float)
            yield batch.filter(pa.array(model.scores(sizes.reshape(-1, 3)) >= least))

    return docs.mapInArrow(run, docs.schema)


def is_held_out() -> F.Column:
    """A fifth of all ids, never learned from, for measuring accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_quality_model(spark: SparkSession, data_dir: str) -> QualityModel | float:
    """The model learned from the labelled documents that are not held out."""
    return fit_quality_model(read_table(spark, data_dir, "documents"),
                             read_table(spark, data_dir, "labels").where(~is_held_out()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of them is held out from learning.

    A document without an id is scored and counts as not held out.
    """
    scored = score_quality(read_table(spark, data_dir, "documents"), document_quality_model(spark, data_dir))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         F.when(F.col("score") >= GOOD_FROM, 1).otherwise(0).alias("predicted"))
