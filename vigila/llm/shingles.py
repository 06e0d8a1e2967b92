"""Word shingles and circulant MinHash signatures of Arrow text columns.

Everything works on the UTF-8 bytes of a whole batch at once: words are hashed from
prefix sums, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)

_random = np.random.default_rng(20240229)
_byte_value = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_byte_value[65:91] = _byte_value[97:123]
_is_space = np.zeros(256, dtype=bool)
_is_space[[0x20, *range(0x09, 0x0E)]] = True
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        n = 1 << int(n).bit_length()
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(n, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(hashes, bounds)`` for runs of rows, in order; row i of a run has ``hashes[bounds[i]:bounds[i + 1]]``.

    Words are separated by ASCII white space and compared with A-Z in lower case.
    A null is a text without words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + _SLICE_BYTES, side="left"))
        end = min(max(end, row + 1), len(texts))
        cuts = offsets[row:end + 1] - offsets[row]
        part = data[offsets[row]:offsets[end]]
        row = end
        if not len(part):
            yield np.empty(0, dtype=np.uint64), np.zeros(len(cuts), dtype=np.int64)
            continue
        inside = ~_is_space[part]
        opens, closes = inside.copy(), inside.copy()
        edges = cuts[(cuts > 0) & (cuts < len(part))]
        opens[1:] &= ~inside[:-1]
        opens[edges] = inside[edges]
        closes[:-1] &= ~inside[1:]
        closes[edges - 1] = inside[edges - 1]
        first, last = np.flatnonzero(opens), np.flatnonzero(closes)
        up, down = _power_tables(len(part))
        sums = np.cumsum(_byte_value[part] * up[:len(part)], dtype=np.uint64)
        before = np.where(first > 0, sums[first - 1], np.uint64(0))
        yield mix64((sums[last] - before) * down[first]), np.searchsorted(first, cuts)


def _rolled(hashes: np.ndarray, steps: np.ndarray) -> np.ndarray:
    rolled = np.zeros(max(len(hashes) - len(steps) + 1, 0), dtype=np.uint64)
    for k, step in enumerate(steps):
        rolled += hashes[k:k + len(rolled)] * step
    return mix64(rolled)


def _steps(width: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(width, _STEP, dtype=np.uint64))


def word_shingles(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(shingles, bounds)`` for runs of rows: the hash of the ``width`` words from every word on.

    ``bounds`` are those of ``word_hashes``; the last ``width - 1`` shingles of a row reach into the next.
    """
    for hashes, bounds in word_hashes(texts):
        yield _rolled(hashes, _steps(width)), bounds


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row's number of words and its sorted distinct shingle hashes.

    A row with fewer than ``width`` words has its whole word sequence as its one shingle;
    a row without words has none.
    """
    steps = _steps(width)
    for hashes, bounds in word_hashes(texts):
        rolled = _rolled(hashes, steps)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            n = b - a
            if n >= width:
                yield n, np.unique(rolled[a:b - width + 1])
            elif n:
                yield n, mix64((hashes[a:b] * steps[:n]).sum(dtype=np.uint64, keepdims=True) + np.uint64(n))
            else:
                yield 0, np.empty(0, dtype=np.uint64)


def set_identity(shingles: np.ndarray) -> int:
    """A signed 64-bit identity of a set of shingle hashes."""
    return int(mix64(mix64(shingles ^ _STEP).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def circulant_bands(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One signed 64-bit key per band of a circulant MinHash signature.

    The shingle hash is the first permutation.  The second, a one-to-one scramble of 32-bit
    integers, is applied to the first one's positions shifted round by k for coordinate k, so
    two permutations serve all ``bands * rows`` coordinates.
    """
    position = (shingles >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(bands * rows, dtype=np.uint32)[:, None]
    lowest = np.full(bands * rows, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(position), 128):
        x = position[None, start:start + 128] + shifts
        np.minimum(lowest, _permute(x).min(axis=1), out=lowest)
    return _band_keys(lowest.reshape(bands, rows))


def circulant_bands_of_rows(sets: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """The keys of ``circulant_bands`` for many sets of one size, a row of ``sets`` each."""
    position = (sets >> np.uint64(32)).astype(np.uint32)
    lowest = [_permute(position + np.uint32(k)).min(axis=1) for k in range(bands * rows)]
    return _band_keys(np.stack(lowest, axis=1).reshape(len(sets), bands, rows))


def _permute(x: np.ndarray) -> np.ndarray:
    """Scramble 32-bit integers one to one, in place."""
    spare = np.empty_like(x)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, None)):
        np.right_shift(x, np.uint32(shift), out=spare)
        np.bitwise_xor(x, spare, out=x)
        if factor:
            np.multiply(x, np.uint32(factor), out=x)
    return x


def _band_keys(lowest: np.ndarray) -> np.ndarray:
    """One key per band from the signature coordinates in the last axis."""
    keys = np.broadcast_to(np.arange(1, lowest.shape[-2] + 1, dtype=np.uint64), lowest.shape[:-1])
    for k in range(lowest.shape[-1]):
        keys = mix64(keys * _STEP + lowest[..., k])
    return keys.view(np.int64)
