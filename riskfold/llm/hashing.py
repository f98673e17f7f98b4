"""Vectorized hashing of the words of many texts at once.

A word's hash is a polynomial over its bytes, read off prefix sums over the
whole buffer of an Arrow string column, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The ASCII white space between words: tab to carriage return, and space.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Everything in ASCII that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_BLOCK = 1 << 18
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, grown on demand."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 2 * _BLOCK), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 4 * _BLOCK:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """64-bit hashes of the words of a string column; ``lower`` folds A-Z into a-z."""

    def __init__(self, lower: bool = False, separators: np.ndarray = WHITE_SPACE):
        self.separators = separators
        self.table = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64 - 1, 256, np.uint64)
        if lower:
            self.table[65:91] = self.table[97:123]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(first, hashes): the words of text i are ``hashes[first[i]:first[i + 1]]``; a null text has none."""
        first, starts, ends, data = self.spans(texts)
        out = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            base = starts[at]
            upto = max(at + 1, int(np.searchsorted(starts, base + _BLOCK)))
            part = self.table[data[base:ends[upto - 1]]]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * _power_table(_BASE, len(part)), out=sums[1:])
            lo, hi = starts[at:upto] - base, ends[at:upto] - base
            out[at:upto] = (sums[hi] - sums[lo]) * _power_table(_BASE_INVERSE, len(part))[lo] + (hi - lo).astype(np.uint64)
            at = upto
        return first, mix(out)

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(first, starts, ends, data): byte spans of all words in the column's UTF-8 ``data``."""
        if texts.null_count:
            texts = texts.fill_null("")
        _, offsets, data = texts.buffers()
        kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None and bounds[-1] else np.zeros(0, np.uint8)
        bounds = bounds - bounds[0]
        gap = np.ones(len(data) + 1, bool)
        gap[:-1] = self.separators[data]
        word = ~gap[:-1]
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        before, after = np.roll(gap, 1)[:-1], gap[1:].copy()
        before[inner] = True
        after[inner - 1] = True
        starts, ends = np.flatnonzero(word & before), np.flatnonzero(word & after) + 1
        return np.searchsorted(starts, bounds), starts, ends, data


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive word hashes (order matters); empty when there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total *= np.uint64(_BASE)
        total += hashes[k:k + count]
    return mix(total)


#: The five primes of XXH64.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of many byte spans of one buffer at once, as ``xxhash.xxh64_intdigest`` gives for each."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each place on
    stir = lambda lane: _turn(lane * _P2, 31) * _P1
    out = np.full(len(starts), seed + int(_P5), np.uint64)
    at = starts.copy()
    if len(long := np.flatnonzero(ends - starts >= 32)):
        first = [np.uint64(x % 2**64) for x in (seed + int(_P1) + int(_P2), seed + int(_P2), seed, seed - int(_P1))]
        sums = np.repeat(np.array(first)[:, None], len(long), axis=1)
        while len(open_ := np.flatnonzero(ends[long] - at[long] >= 32)):
            for k in range(4):
                sums[k, open_] = _turn(sums[k, open_] + lanes[at[long[open_]] + 8 * k] * _P2, 31) * _P1
            at[long[open_]] += 32
        total = _turn(sums[0], 1) + _turn(sums[1], 7) + _turn(sums[2], 12) + _turn(sums[3], 18)
        for part in sums:
            total = (total ^ stir(part)) * _P1 + _P4
        out[long] = total
    out += (ends - starts).astype(np.uint64)
    while len(own := np.flatnonzero(ends - at >= 8)):
        out[own] = _turn(out[own] ^ stir(lanes[at[own]]), 27) * _P1 + _P4
        at[own] += 8
    own = np.flatnonzero(ends - at >= 4)
    out[own] = _turn(out[own] ^ (lanes[at[own]] & np.uint64(2**32 - 1)) * _P1, 23) * _P2 + _P3
    at[own] += 4
    while len(own := np.flatnonzero(ends > at)):
        out[own] = _turn(out[own] ^ padded[at[own]] * _P5, 11) * _P1
        at[own] += 1
    out = (out ^ (out >> np.uint64(33))) * _P2
    out = (out ^ (out >> np.uint64(29))) * _P3
    return out ^ (out >> np.uint64(32))


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = 3 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column)
        sizes = np.cumsum(np.nan_to_num(np.asarray(pc.binary_length(texts).to_numpy(zero_copy_only=False), np.float64)))
        at, done = 0, 0.0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(sizes, done + limit, side="right")))
            yield batch.slice(at, upto - at)
            at, done = upto, float(sizes[upto - 1])
