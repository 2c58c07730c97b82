"""Fill-in-the-middle training texts, cut at code points.

A text is cut in three and put together again with its middle last, marked by
sentinels, so that a model learns to fill gaps. Cuts are drawn in code points
but made in bytes. Only characters of several bytes are recorded, with their
position and the bytes they have beyond the first; a binary search in that
sparse index turns code points into bytes and back. Where a text is ASCII the
two are the same number.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelhouse.llm.shingles import text_blocks
from barrelhouse.llm.storage import read_table

#: Marks before the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")


class WideCharacters:
    """The characters of more than one byte in a block of UTF-8 text."""

    def __init__(self, data: np.ndarray):
        #: First byte of each such character.
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        excess = np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), dtype=np.int64)
        #: Bytes beyond the first of all such characters before the k-th.
        self.excess = np.concatenate((np.zeros(1, dtype=np.int64), excess))
        #: Code points before each such character.
        self.points = self.bytes - self.excess[:-1]

    def points_at(self, places: np.ndarray) -> np.ndarray:
        """Code points before the given bytes, each the first of a character or the end."""
        return places - self.excess[np.searchsorted(self.bytes, places)]

    def bytes_at(self, points: np.ndarray) -> np.ndarray:
        """Bytes before the given code points."""
        return points + self.excess[np.searchsorted(self.points, points)]


def _check_sentinels(sentinels: tuple[str, str, str]) -> None:
    """Refuse marks that could be misread where they meet a text."""
    if len(set(sentinels)) != 3 or any(not s or any(s[0] in t[1:] for t in sentinels) for s in sentinels):
        raise ValueError("sentinels must differ, and none may hold the first character of one further on")


def _rearranged(texts: pa.Array, draws: list[np.ndarray], plain_percent: int, spm_percent: int,
                sentinels: tuple[str, str, str]) -> pa.RecordBatch:
    """n_chars, form, prefix_chars, middle_chars and output of each text."""
    texts = pc.fill_null(texts, "")
    marked = reduce(pc.or_, (pc.match_substring(texts, mark) for mark in sentinels))
    plain = marked.to_numpy(zero_copy_only=False) | (draws[2] % 100 >= 100 - plain_percent)
    spm = draws[3] % 100 < spm_percent
    before, after, between = (mark.encode() for mark in sentinels)
    outputs, counts = [], [np.zeros((3, 0), dtype=np.int64)]
    for row, data, offsets in text_blocks(texts):
        rows = slice(row, row + len(offsets) - 1)
        wide = WideCharacters(data)
        starts = wide.points_at(offsets)
        n = np.diff(starts)
        one, other = draws[0][rows] % (n + 1), draws[1][rows] % (n + 1)
        first, second = np.minimum(one, other), np.maximum(one, other)
        plain[rows] |= n == 0
        cuts = wide.bytes_at(starts[:-1] + np.stack((first, second)))
        counts.append(np.stack((n, first, second - first)))
        whole = data.tobytes()
        for k, (start, a, b, end) in enumerate(zip(offsets[:-1].tolist(), *cuts.tolist(), offsets[1:].tolist()), row):
            if plain[k]:
                outputs.append(whole[start:end])
            elif spm[k]:
                outputs.append(b"".join((after, whole[b:end], before, whole[start:a], between, whole[a:b])))
            else:
                outputs.append(b"".join((before, whole[start:a], after, whole[b:end], between, whole[a:b])))
    n, prefix, middle = np.concatenate(counts, axis=1)
    return pa.RecordBatch.from_arrays(
        [pa.array(n), pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm")).tolist(), pa.string()),
         pa.array(prefix, mask=plain), pa.array(middle, mask=plain), pa.array(outputs, pa.binary()).cast(pa.string())],
        names=["n_chars", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: str = "1",
                   plain_percent: int = 10, spm_percent: int = 20,
                   sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """(id, n_chars, form, prefix_chars, middle_chars, output) for every row of ``docs``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle)
    or ``plain`` for texts that stay as they are: ``plain_percent`` of them, and
    all that are empty, null or hold a sentinel. Cuts and forms are drawn from
    a hash of ``seed`` and the id, so reruns agree, and rows that share an id
    share their draws; a null id draws like an empty one. Texts of any length
    are used whole.
    """
    _check_sentinels(sentinels)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = [batch.column(k).to_numpy() for k in range(2, 6)]
            made = _rearranged(batch.column(1), draws, plain_percent, spm_percent, sentinels)
            yield pa.RecordBatch.from_arrays([batch.column(0), *made.columns], names=["id", *made.schema.names])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint").alias(f"draw{k}") for k in range(4)]
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *drawn).mapInArrow(
        run, f"id {kind}, n_chars bigint, form string, prefix_chars bigint, middle_chars bigint, output string") \
        .withColumnRenamed("id", id_column)


def original_text(output: Column, form: Column, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form alone."""
    parts = F.split(output, "|".join(re.sub(r"(\W)", r"\\\1", mark) for mark in sentinels), -1)
    return F.when(form == "plain", output) \
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2])) \
        .otherwise(F.concat(parts[2], parts[3], parts[1]))


def document_infills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the new text and of the text restored from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    restored = original_text(F.col("output"), F.col("form"))
    return made.select("doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
