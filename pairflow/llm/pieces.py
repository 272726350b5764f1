"""Texts cut into short pieces that repeat often, so that a tokenizer sees each piece once.

A byte-pair tokenizer never merges across the borders its split pattern draws.  Cutting
texts at some of those borders leaves the ids unchanged, and most pieces then recur
within a few megabytes of text.  The cutting, the search for distinct pieces and the
assembly of ids run on Arrow and numpy buffers, without a Python step per piece.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer single text is handled alone.
SLICE_BYTES = 8 << 20
#: About so many distinct pieces are remembered by one task; those not seen lately go first.
MEMORY_PIECES = 400_000

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
LETTERS = UPPER.copy()
LETTERS[97:123] = True
CAPITAL_IN_SPECIAL = re.compile(rb"<\|[^|\s]*[A-Z]")
#: ASCII characters that end a word.  Special tokens such as <|endoftext|> stay whole.
STOPS = np.zeros(256, bool)
STOPS[33:127] = True
STOPS &= ~LETTERS
STOPS[[ord("|"), ord(">")]] = False


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, text borders in them) for runs of rows; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(borders, borders[row] + limit, "right")) - 1)
        yield row, data[borders[row]:borders[end]], borders[row:end + 1] - borders[row]
        row = end


def _strings(data: np.ndarray, borders: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(data))


def _within(data: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """``marked[data]``, without an index of eight bytes for every byte of text."""
    return np.frombuffer(bytearray(data).translate(marked.tobytes()), bool)


def _after_letter(data: np.ndarray) -> np.ndarray:
    """For every byte but the first, whether an ASCII or Latin-1 letter ends before it."""
    found = _within(data[:-1], LETTERS)
    found[1:] |= (data[:-2] == 0xC3) & (data[1:-1] != 0x97) & (data[1:-1] != 0xB7)
    return found


def words(data: np.ndarray, borders: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Pieces for a tokenizer that lower-cases and drops white space, and each text's first piece.

    Cuts at ASCII white space and between a Latin letter and a digit or sign.  An
    ASCII capital is lower-cased here only if the next byte is ASCII too: no combining
    mark follows, so normalising first or last gives the same.  Where lower-casing could
    spell a special token, which is matched before it, the capitals stay.
    """
    if not len(data):
        return pa.array([], pa.large_string()), np.zeros(len(borders), np.int64)
    space = _within(data, SPACES)
    begins = np.ones(len(data), bool)
    begins[1:] = space[:-1] | (_after_letter(data) & _within(data[1:], STOPS))
    begins[borders[:-1][borders[:-1] < len(data)]] = True
    begins &= ~space
    starts, kept = np.flatnonzero(begins), ~space
    if not CAPITAL_IN_SPECIAL.search(data):
        capital = _within(data, UPPER)
        capital[:-1] &= data[1:] < 128
        data = np.where(capital, data | 32, data)
    data = data[kept]
    pieces = _strings(data, np.append(np.flatnonzero(begins[kept]), len(data)))
    return pieces, np.searchsorted(starts, borders)


def spaced_words(data: np.ndarray, borders: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Pieces for a byte-level tokenizer, which keeps white space, and each text's first piece.

    Cuts before an ASCII space that follows a character other than white space, where the
    split pattern always starts anew, and between a Latin letter and a digit or sign.
    """
    if not len(data):
        return pa.array([], pa.large_string()), np.zeros(len(borders), np.int64)
    after_space = _within(data, SPACES)
    # Wider white space ends in these bytes; leaving a border out is always right.
    after_space[1:] |= data[:-1] == 0xC2
    after_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    begins = np.zeros(len(data), bool)
    begins[1:] = ((data[1:] == 32) & ~after_space[:-1]) | (_after_letter(data) & _within(data[1:], STOPS))
    begins[borders[:-1][borders[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    return _strings(data, np.append(starts, len(data))), np.searchsorted(starts, borders)


class PieceIds:
    """Token ids of whole texts from a function that encodes distinct pieces.

    ``encode`` takes a list of pieces and returns the ids of each as little-endian
    unsigned 32-bit bytes.
    """

    def __init__(self, cut: Callable, encode: Callable[[list[str]], list[bytes]]):
        self.cut, self.encode, self.known, self.older = cut, encode, {}, {}

    def __call__(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids, text borders in them) for runs of rows."""
        for row, data, borders in text_slices(texts):
            pieces, first = self.cut(data, borders)
            distinct = pieces.dictionary_encode()
            names = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist()
            if len(self.known) > MEMORY_PIECES // 2:
                self.known, self.older = {}, self.known
            for x in names:
                if x not in self.known and x in self.older:
                    self.known[x] = self.older[x]
            new = [x for x in names if x not in self.known]
            self.known.update(zip(new, self.encode(new)))
            coded = pa.array([self.known[x] for x in names], pa.large_binary()).take(distinct.indices)
            ends = np.frombuffer(coded.buffers()[1], np.int64)[:len(coded) + 1] // 4 if len(coded) else np.zeros(1, np.int64)
            ids = np.frombuffer(coded.buffers()[2] or b"", np.uint32)[:ends[-1]] if len(coded) else np.zeros(0, np.uint32)
            yield row, ids, ends[first]


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def library_ids(path: str) -> PieceIds:
    """Ids by the tokenizers library for a file whose tokenizer lower-cases and drops white space."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    tokenize, plain = tokenizer.model.tokenize, re.compile("[a-zß-öø-ÿ]+").fullmatch
    # Byte-level models spell bytes that aren't printable Latin-1 characters from 256 on.
    spelled = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}

    def encode(pieces: list[str]) -> list[bytes]:
        # Normalising and splitting leave a word of small Latin letters as it is.
        simple = [(x if x.isascii() else x.encode().decode("latin-1").translate(spelled)) if plain(x) else None
                  for x in pieces]
        others = iter(_encode_others(tokenizer, [x for x, y in zip(pieces, simple) if y is None]))
        return [pack_ids([t.id for t in tokenize(y)]) if y else next(others) for y in simple]

    return PieceIds(words, encode)


def _encode_others(tokenizer, pieces: list[str]) -> list[bytes]:
    found: list[bytes] = []
    for at in range(0, len(pieces), 5000):
        part = pieces[at:at + 5000]
        encoding = tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
        ids, of = np.array(encoding.ids, np.uint32), np.array(encoding.word_ids, np.int64)
        ends = np.searchsorted(of, np.arange(len(part) + 1)) if len(of) else np.zeros(len(part) + 1, np.int64)
        found += [ids[a:b].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
    return found
