"""Byte-pair encoding and decoding of whole texts with a published byte-level vocabulary."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pairflow.llm.pieces import PieceIds, spaced_words
from pairflow.session import read_table

#: The split pattern of the byte-level vocabulary: no merge crosses its borders.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_MERGE = 1 << 62
#: Words of up to so many bytes are merged together, longer ones alone.
WIDTHS = (4, 8, 16, 32, 64)


def merge(ids: list[int], ranks: Ranks) -> list[int]:
    """Merge adjacent ids, lowest rank first and leftmost among equals, until none is left.

    A segment tree holds ``rank * n + position`` of every adjacent pair, so its root is the
    next merge.  A merge changes three leaves, each updated in logarithmic time.
    """
    n, pairs, merged = len(ids), ranks.single, ranks.merged_list
    if n < 2:
        return ids
    leaves = 1 << (n - 1).bit_length()
    tree = [NO_MERGE] * (2 * leaves)
    for i in range(n - 1):
        rank = pairs.get((ids[i], ids[i + 1]))
        if rank is not None:
            tree[leaves + i] = rank * n + i
    for node in range(leaves - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b
    if tree[1] == NO_MERGE:
        return ids
    ids = ids.copy()
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def put(leaf: int, value: int) -> None:
        node = leaves + leaf
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            if other < value:
                value = other
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value

    while (least := tree[1]) != NO_MERGE:
        rank, i = divmod(least, n)
        j = after[i]
        ids[i], ids[j] = merged[rank], -1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            put(j, NO_MERGE)
            rank = pairs.get((ids[i], ids[k]))
            put(i, NO_MERGE if rank is None else rank * n + i)
        else:
            put(i, NO_MERGE)
        if (h := before[i]) >= 0:
            rank = pairs.get((ids[h], ids[i]))
            put(h, NO_MERGE if rank is None else rank * n + h)
    return [x for x in ids if x >= 0]


def merge_words(ids: np.ndarray, lengths: np.ndarray, ranks: Ranks) -> None:
    """The same merges for many short words at once, one word per row of ``ids``, in place.

    Every word has its own segment tree, a row of one array, and each step makes the next
    merge of every word that still has one.  Merged-away positions become -1.
    """
    n, width = ids.shape
    leaves = width - 1  # a power of two; the last column is never filled
    shift = leaves.bit_length() - 1
    tree = np.full((n, 2 * leaves), NO_MERGE)
    tree[:, leaves:-1] = ranks.keyed(ids[:, :-2], ids[:, 1:-1], np.arange(leaves - 1), shift)
    for level in range(shift - 1, -1, -1):
        a, b = 1 << level, 2 << level
        tree[:, a:b] = np.minimum(tree[:, b:2 * b:2], tree[:, b + 1:2 * b:2])
    after = np.minimum(np.arange(1, width + 1), lengths[:, None])
    after[after == lengths[:, None]] = leaves
    before = np.tile(np.arange(-1, width - 1), (n, 1))
    flat_tree, flat, flat_after, flat_before = tree.reshape(-1), ids.reshape(-1), after.reshape(-1), before.reshape(-1)
    row = np.arange(n)
    while True:
        least = flat_tree[row * (2 * leaves) + 1]
        open_ = least != NO_MERGE
        row, least = row[open_], least[open_]
        if not len(row):
            return
        at, root = row * width, row * (2 * leaves)
        i = least & (leaves - 1)
        j = flat_after[at + i]
        k = flat_after[at + j]
        flat[at + i], flat[at + j] = ranks.merged[least >> shift], -1
        flat_after[at + i], flat_before[at + k] = k, i
        h = flat_before[at + i]
        first = h < 0
        h = np.where(first, leaves - 1, h)  # the last leaf never holds a pair
        flat_tree[root + leaves + j] = NO_MERGE
        flat_tree[root + leaves + i] = ranks.keyed(flat[at + i], flat[at + k], i, shift)
        left = ranks.keyed(flat[at + h], flat[at + i], h, shift)
        left[first] = NO_MERGE
        flat_tree[root + leaves + h] = left
        nodes = [leaves + h, leaves + i, leaves + j]
        for _ in range(shift):
            for x, node in enumerate(nodes):
                nodes[x] = node = node >> 1
                child = root + 2 * node
                flat_tree[root + node] = np.minimum(flat_tree[child], flat_tree[child + 1])


class Ranks:
    """Merge ranks of id pairs, for arrays of pairs and for single ones."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self.merged = np.array([c for _, _, c in merges])
        self.merged_list = self.merged.tolist()
        self.single = {(a, b): rank for rank, (a, b, _) in enumerate(merges)}
        pairs = np.array([(a << 32) | b for a, b, _ in merges])
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]

    def keyed(self, a: np.ndarray, b: np.ndarray, position: np.ndarray, shift: int) -> np.ndarray:
        """``rank << shift | position`` where the pair can merge, else NO_MERGE."""
        pair = (a << 32) | b
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (b >= 0), (self.order[at] << shift) | position, NO_MERGE)


class Vocabulary:
    """A byte-level byte-pair vocabulary read from a tokenizer's JSON file."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        names = spec["model"]["vocab"]
        # Printable Latin-1 characters stand for their own byte; the rest follow from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        self.bytes = [b""] * (1 + max([*names.values(), *(x["id"] for x in spec["added_tokens"])]))
        for name, i in names.items():
            self.bytes[i] = bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode()
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        for name, i in self.special.items():
            self.bytes[i] = name.encode()
        self.byte_ids = np.array([names[c] for c in sorted(byte_of, key=byte_of.get)])
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = Ranks([(names[a], names[b], names[a + b]) for a, b in merges])
        self.split = regex.compile(SPLIT).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self.table = pa.array(self.bytes, pa.large_binary())

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of the split pattern, joined, and the borders between them."""
        texts = pa.array(words, pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[:len(words) + 1]
        ids = np.append(self.byte_ids[np.frombuffer(texts.buffers()[2], np.uint8)[:ends[-1]]], -1)
        lengths, done = np.diff(ends), 1
        for width in WIDTHS:
            rows = np.flatnonzero((lengths > done) & (lengths <= width))
            done = width
            for rows in np.array_split(rows, len(rows) // 20_000 + 1):
                inside = np.arange(width + 1) < lengths[rows, None]
                at = np.where(inside, ends[rows, None] + np.arange(width + 1), len(ids) - 1)
                block = ids[at]
                merge_words(block, lengths[rows], self.ranks)
                ids[at[inside]] = block[inside]
        for row in np.flatnonzero(lengths > done).tolist():
            found = merge(ids[ends[row]:ends[row + 1]].tolist(), self.ranks)
            ids[ends[row]:ends[row + 1]] = found + [-1] * (int(lengths[row]) - len(found))
        left = ids[:-1] >= 0
        return ids[:-1][left].astype(np.uint32), np.append(0, np.cumsum(left))[ends]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as unsigned 32-bit bytes; the strings of special tokens become those tokens."""
        words: list[str] = []
        ends = [0]
        special: list[tuple[int, int]] = []
        for text in texts:
            for part in self.specials(text) if self.specials and "<" in text else (text,):
                if part in self.special:
                    special.append((len(words), self.special[part]))
                    words.append("a")  # holds the place of one id
                else:
                    words += self.split(part)
            ends.append(len(words))
        if not words:
            return [b""] * len(texts)
        ids, borders = self.encode_words(words)
        for at, i in special:
            ids[borders[at]] = i
        ends = borders[ends].tolist()
        return [ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]

    def piece_ids(self) -> PieceIds:
        return PieceIds(spaced_words, self.encode)

    def decode(self, ids: np.ndarray, borders: np.ndarray) -> Iterator[bytes]:
        """The text of each run of ids, as UTF-8; broken sequences become U+FFFD."""
        joined = self.table.take(pa.array(ids))
        ends = np.frombuffer(joined.buffers()[1], np.int64)[:len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
        data = memoryview(joined.buffers()[2] or b"") if len(ids) else memoryview(b"")
        for a, b in zip(ends[borders[:-1]].tolist(), ends[borders[1:]].tolist()):
            yield str(data[a:b], "utf-8", "replace").encode()


def encode_decode(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text, and the text decoded from them again.

    Returns the id column, ``ids array<int>`` and ``decoded string``, one row per input row
    (repeated rows stay repeated).  A null text gives no ids and an empty text; other
    columns of ``docs`` are not read.  No shuffle: every task encodes its own rows.
    """
    def run(batches):
        vocabulary = Vocabulary(path)
        encode = vocabulary.piece_ids()
        for batch in batches:
            for row, ids, borders in encode(batch.column(1)):
                lists = pa.ListArray.from_arrays(borders.astype(np.int32), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(lists)), lists, pa.array([x.decode() for x in vocabulary.decode(ids, borders)], pa.string())],
                    names=[id_column, "ids", "decoded"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, ids array<int>, decoded string")


def digests(docs: DataFrame, path: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    The digests are taken where the ids are made, so no ids leave the Python task.
    ``ids_sha256`` is over the decimal ids joined by commas.
    """
    def run(batches):
        vocabulary = Vocabulary(path)
        encode = vocabulary.piece_ids()
        decimal = pa.array([f"{i}," for i in range(len(vocabulary.bytes))], pa.large_binary())
        sha = lambda x: hashlib.sha256(x).hexdigest()
        for batch in batches:
            for row, ids, borders in encode(batch.column(1)):
                digits = decimal.take(pa.array(ids))
                ends = np.frombuffer(digits.buffers()[1], np.int64)[borders].tolist() if len(ids) else [0] * len(borders)
                data = memoryview(digits.buffers()[2] or b"") if len(ids) else memoryview(b"")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(borders) - 1), pa.array(np.diff(borders)),
                     pa.array([sha(data[a:max(a, b - 1)]) for a, b in zip(ends[:-1], ends[1:])], pa.string()),
                     pa.array([sha(x) for x in vocabulary.decode(ids, borders)], pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests that show both are exact."""
    return digests(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
