"""Hashes of the words of many texts at once, in numpy.

Texts are read as UTF-8 bytes. Words are runs of bytes that a table marks as
letters; since only ASCII characters separate words, no character is ever cut.
A word's hash is a polynomial of its bytes' random numbers, taken from a running
sum, so the cost is a few array operations per byte and none per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes that are hashed together; intermediate arrays take some 50 times as much.
SLICE_BYTES = 1 << 18


def letter_table(separators: bytes) -> np.ndarray:
    """A random odd number for each byte, 0 for separators; A-Z count as a-z."""
    table = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    table[list(separators)] = 0
    return table


#: Words between space, tab and line breaks.
BLANK_SEPARATED = letter_table(b" \t\n\v\f\r")
#: Words of ASCII letters, digits and anything beyond ASCII.
ALPHANUMERIC = letter_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


STEP = 0x9E3779B97F4A7C15


def hash_words(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words end among them."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
    first, last = int(offsets[0]), int(offsets[-1])
    if first == last:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8, last - first, first)
    offsets -= first
    n = len(data)
    up = powers(min(n, 2 * SLICE_BYTES) + 1, STEP)
    down = powers(len(up), pow(STEP, -1, 1 << 64))
    hashes, begins = [], []
    low = 0
    while low < n:
        high = min(n, low + SLICE_BYTES)
        while high < n and table[data[high]]:  # a word that goes on belongs to this slice
            step = data[high : high + 4096]
            blank = np.flatnonzero(table[step] == 0)
            high += int(blank[0]) if len(blank) else len(step)
        if high - low >= len(up):
            up, down = powers(high - low + 1, STEP), powers(high - low + 1, pow(STEP, -1, 1 << 64))
        numbers = table[data[low:high]]
        inside = numbers != 0
        start = inside.copy()
        start[1:] &= ~inside[:-1]
        edges = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high)] - low
        start[edges] |= inside[edges]
        end = inside.copy()
        end[:-1] &= ~inside[1:] | start[1:]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(numbers * up[: high - low], out=sums[1:])
        s, e = np.flatnonzero(start), np.flatnonzero(end) + 1
        hashes.append(mixed((sums[e] - sums[s]) * down[s]))
        begins.append(s + low)
        low = high
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets[1:])


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each word on, for all but the last ``width - 1``."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * np.uint64(STEP) + words[i : i + n]
    return mixed(out)
