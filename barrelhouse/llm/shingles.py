"""Word shingles of Arrow text columns as 64-bit hashes, computed with numpy.

Words are runs of bytes other than space and ``\\t\\n\\v\\f\\r``; A-Z compare as
a-z. A text's shingles are its distinct runs of ``width`` words; a shorter
text has its whole word sequence as its only shingle; a text without words
has none. Hashes are 64 bits wide, so two different shingles of one pair of
texts collide with a probability below 1e-12 even for texts of 4,000 words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
_BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over all output bits."""
    x = np.asarray(x, dtype=np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _seeds(n: int, start: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mix(np.arange(start, start + n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


_CASED = _seeds(256, 1)
_BYTE = _CASED.copy()
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(SPACES)] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, _BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of rows of about 1 MB; null counts as empty."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    first = 0
    for chunk in chunks:
        chunk = pc.fill_null(chunk.cast(pa.large_string()), "")
        _, offset_buffer, data_buffer = chunk.buffers()
        offsets = np.frombuffer(offset_buffer, dtype=np.int64)[chunk.offset:chunk.offset + len(chunk) + 1] \
            if len(chunk) else np.zeros(1, dtype=np.int64)
        data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
        row = 0
        while row < len(chunk):
            end = int(np.searchsorted(offsets, offsets[row] + _BLOCK_BYTES, side="right")) - 1
            end = min(max(end, row + 1), len(chunk))
            yield first + row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
            row = end
        first += len(chunk)


def byte_set(chars: bytes) -> np.ndarray:
    """A table over all 256 bytes that is true for ``chars``."""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


def _word_starts(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = _SPACE) -> np.ndarray:
    """Positions where a word begins; no word reaches from one row into the next."""
    inside = ~apart[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    return np.flatnonzero(begins)


def hashed_words(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = _SPACE, fold: bool = True,
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word of a block.

    ``apart`` marks the bytes between words; ``fold`` makes A-Z compare as a-z.
    """
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    starts = _word_starts(data, offsets, apart)
    inside = ~apart[data]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    lasts = offsets[1:][offsets[1:] > 0] - 1
    stops[lasts] = inside[lasts]
    ends = np.flatnonzero(stops) + 1
    up, down = _power_table(len(data) + 1)
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum((_BYTE if fold else _CASED)[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and for each row the index of its first word (one more at the end)."""
    words, starts, _ = hashed_words(data, offsets)
    return words, np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, width: int, seed: int = 1000) -> np.ndarray:
    """Hashes of all runs of ``width`` consecutive words, across rows too."""
    factors = _seeds(width, seed) | np.uint64(1)
    n = max(len(words) - width + 1, 0)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        runs += words[k:k + n] * factors[k]
    return mix(runs)


def shingle_sets(column: pa.Array | pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row, in row order."""
    factors = _seeds(width, 1000) | np.uint64(1)
    for _, data, offsets in text_blocks(column):
        words, first = word_hashes(data, offsets)
        runs = run_hashes(words, width)
        for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
            if end - start >= width:
                own = np.sort(runs[start:end - width + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif end > start:
                short = (words[start:end] * factors[:end - start]).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(end - start)], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)


def word_counts(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The number of words of each row."""
    counts = [np.zeros(0, dtype=np.int64)]
    for _, data, offsets in text_blocks(column):
        counts.append(np.diff(np.searchsorted(_word_starts(data, offsets), offsets)))
    return np.concatenate(counts)
