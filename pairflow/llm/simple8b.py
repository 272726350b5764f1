"""Simple-8b coding of unsigned integers: as many as fit in each 64-bit word.

The top four bits of a word select how many values it holds and how wide they are; the
other 60 bits hold the values, the first in the lowest bits.  Values of 2^60 and more are
escaped: selector 0 points to a list of literals after the block's words.  Blocks of
``BLOCK`` values are coded independently, so numpy codes many blocks side by side and a
reader starts at any of them.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Values per word and their width in bits, by selector; 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPED = len(WIDTHS)
#: Selectors from here on hold up to eight values; the others are tried where eight small ones meet.
NARROW = 7


def _selectors(need: np.ndarray) -> np.ndarray:
    """For every position, the selector of a word that starts there and holds the most values."""
    widest, selector = need[:, :BLOCK].copy(), np.full((len(need), BLOCK), ESCAPED - 1, np.int8)
    for s in range(ESCAPED - 2, NARROW - 1, -1):
        np.maximum(widest, need[:, COUNTS[s] - 1:COUNTS[s] - 1 + BLOCK], out=widest)
        selector[widest <= s] = s
    row, at = np.nonzero(widest < NARROW)
    if len(row):
        wide = np.maximum.accumulate(need[row[:, None], at[:, None] + np.arange(60)], axis=1)
        for s in range(NARROW - 1, 0, -1):
            fits = wide[:, COUNTS[s] - 1] <= s
            selector[row[fits], at[fits]] = s
    selector[need[:, :BLOCK] == ESCAPED] = 0
    return selector


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all blocks in order, with the number of words and of literals of each block."""
    n = len(values)
    blocks = -(-n // BLOCK)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = np.zeros(blocks * BLOCK, np.uint64)
    data[:n] = values
    # The first selector wide enough for each value; what lies past a block's end fits nowhere.
    need = np.full((blocks, BLOCK + 60), ESCAPED + 1, np.int8)
    flat = np.ones(blocks * BLOCK, np.int8)
    for s, width in enumerate(WIDTHS[1:], 2):
        flat[data >= np.uint64(1) << np.uint64(width)] = s
    flat[n:] = ESCAPED + 1
    need[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    selector = _selectors(need).reshape(-1)
    count = COUNTS[selector]
    # Follow the words of all blocks side by side.
    at, ends = np.arange(blocks) * BLOCK, np.minimum(np.arange(1, blocks + 1) * BLOCK, n)
    starts = np.zeros(n, bool)
    while len(at):
        starts[at] = True
        at = at + count[at]
        open_ = at < ends
        at, ends = at[open_], ends[open_]
    at = np.flatnonzero(starts)
    selector = selector[at]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in np.flatnonzero(np.bincount(selector)).tolist():
        rows = np.flatnonzero(selector == s)
        if s:
            for j in range(COUNTS[s]):
                words[rows] |= data[at[rows] + j] << np.uint64(j * WIDTHS[s])
    literal = flat[:n] == ESCAPED
    first = np.arange(blocks) * BLOCK
    if literal.any():
        rank = np.cumsum(literal) - literal
        rows = selector == 0
        words[rows] |= (rank[at[rows]] - rank[first][at[rows] // BLOCK]).astype(np.uint64)
    return words, np.add.reduceat(starts, first, dtype=np.int64), np.add.reduceat(literal, first, dtype=np.int64)


def literals_of(values: np.ndarray) -> np.ndarray:
    """The values that ``encode`` escapes, in order."""
    return values[values >= np.uint64(1) << np.uint64(60)]


def decode(words: np.ndarray, literals: np.ndarray, word_counts: np.ndarray, literal_counts: np.ndarray) -> np.ndarray:
    """The values of whole blocks from what ``encode`` and ``literals_of`` returned for them."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    start = np.append(0, np.cumsum(COUNTS[selector]))
    values = np.empty(start[-1], np.uint64)
    for s in np.flatnonzero(np.bincount(selector, minlength=1)).tolist():
        rows = np.flatnonzero(selector == s)
        if s == 0:
            block = np.repeat(np.arange(len(word_counts)), word_counts)[rows]
            first = np.append(0, np.cumsum(literal_counts))[block]
            values[start[rows]] = literals[first + (words[rows] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        span, width = np.arange(COUNTS[s]), int(WIDTHS[s])
        parts = words[rows, None] >> (span * width).astype(np.uint64)
        values[start[rows, None] + span] = parts & np.uint64((1 << width) - 1)
    return values
