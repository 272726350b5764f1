"""Token ids of a corpus in compact binary files, in ascending document order.

A file holds Simple-8b blocks and a footer with, for every block, its words, literals and
bytes, and for every document its id and token count, so that a reader decodes any run of
documents without the rest of the file::

    magic | blocks (words, then literals) | block words, block literals (u32 each)
          | document ids (i64) | document tokens (i64) | documents, blocks, footer start (i64) | magic
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairflow.llm import simple8b
from pairflow.llm.pieces import library_ids
from pairflow.session import fresh_path, read_table
from pairflow.sources.files import filesystem

MAGIC = b"TOKENS8B"
#: Ids coded at once, a whole number of blocks.
GROUP = 1024 * simple8b.BLOCK
#: The id in the files of a document that has none; it sorts first.
NO_ID = -(1 << 63)


class TokenFileWriter:
    """Writes documents to an open stream; holds one group of ids and the document table."""

    def __init__(self, stream):
        self.stream, self.at = stream, len(MAGIC)
        self.waiting, self.n_waiting = [], 0
        self.ids, self.tokens, self.words, self.literals = [], [], [], []
        stream.write(MAGIC)

    def add(self, doc_ids: np.ndarray, tokens: np.ndarray, ids: np.ndarray) -> None:
        self.ids.append(np.asarray(doc_ids, np.int64))
        self.tokens.append(np.asarray(tokens, np.int64))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= GROUP:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // GROUP * GROUP
            for a in range(0, whole, GROUP):
                self._code(ids[a:a + GROUP])
            self.waiting, self.n_waiting = [ids[whole:].copy()], len(ids) - whole

    def _code(self, ids: np.ndarray) -> None:
        ids = ids.astype(np.uint64)
        words, word_counts, literal_counts = simple8b.encode(ids)
        literals = simple8b.literals_of(ids)
        if len(literals):
            words = np.insert(words, np.repeat(np.cumsum(word_counts), literal_counts), literals)
        self.stream.write(words.astype("<u8").tobytes())
        self.at += 8 * len(words)
        self.words.append(word_counts)
        self.literals.append(literal_counts)

    def close(self) -> tuple[int, int]:
        """Write the rest and the footer; returns documents and ids."""
        if self.n_waiting:
            self._code(np.concatenate(self.waiting))
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        words, literals, ids, tokens = map(join, (self.words, self.literals, self.ids, self.tokens))
        for part, kind in ((words, "<u4"), (literals, "<u4"), (ids, "<i8"), (tokens, "<i8")):
            self.stream.write(part.astype(kind).tobytes())
        self.stream.write(struct.pack("<3q", len(ids), len(words), self.at) + MAGIC)
        return len(ids), int(tokens.sum())


def read_token_file(file) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, tokens before each in the file with the end last, ids) for runs of documents."""
    size = file.size()
    file.seek(size - 32)
    n_docs, n_blocks, at = struct.unpack("<3q", file.read(32)[:24])
    file.seek(at)
    footer = file.read(size - 32 - at)
    words, literals = np.frombuffer(footer, "<u4", 2 * n_blocks).reshape(2, n_blocks).astype(np.int64)
    ids, tokens = np.frombuffer(footer, "<i8", 2 * n_docs, 8 * n_blocks).reshape(2, n_docs)
    start = np.append(0, np.cumsum(tokens))
    offset = len(MAGIC) + 8 * np.append(0, np.cumsum(words + literals))
    doc = 0
    while doc < n_docs:
        end = max(doc + 1, int(np.searchsorted(start, start[doc] + GROUP, "right")) - 1)
        a, b = start[doc] // simple8b.BLOCK, -(-start[end] // simple8b.BLOCK)
        file.seek(int(offset[a]))
        data = np.frombuffer(file.read(int(offset[b] - offset[a])), "<u8")
        extra = np.zeros(0, np.uint64)
        if literals[a:b].any():
            kinds = np.repeat(np.tile([False, True], b - a), np.stack([words[a:b], literals[a:b]], 1).reshape(-1))
            data, extra = data[~kinds], data[kinds]
        values = simple8b.decode(data, extra, words[a:b], literals[a:b]) if b > a else extra
        first = start[doc] - a * simple8b.BLOCK
        yield ids[doc:end], start[doc:end + 1], values[first:first + start[end] - start[doc]]
        doc = end


def write_token_files(docs: DataFrame, root: str, tokenizer: str, end_id: int) -> DataFrame:
    """Tokenise ``doc_id, text`` and write one file per range of document ids below ``root``.

    A null text has only the end id; repeated rows are all kept.  Rows without an id come
    first, in an order that their texts give.  Files appear under their
    final name when complete, so a task that runs again replaces its own file by the same
    bytes.  Returns the written manifest: ``part, path, docs, tokens``, in document order of
    ``part``.
    """
    def run(batches):
        encode = library_ids(tokenizer)
        part = TaskContext.get().partitionId()
        fs, base = filesystem(root)
        fs.create_dir(base, recursive=True)
        path, hidden = f"{base}/{part:06d}.tok", f"{base}/.{part:06d}-{uuid.uuid4().hex}"
        with fs.open_output_stream(hidden) as stream:
            file = TokenFileWriter(stream)
            for batch in batches:
                for row, ids, borders in encode(batch.column(1)):
                    doc_ids = batch.column(0).slice(row, len(borders) - 1).to_numpy(zero_copy_only=False)
                    file.add(doc_ids, np.diff(borders) + 1, np.insert(ids, borders[1:], end_id))
            docs_, tokens = file.close()
        fs.move(hidden, path)
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [f"{part:06d}.tok"], "docs": [docs_], "tokens": [tokens]})

    number = F.col("doc_id").cast("long")
    # Rows without an id may be many: their texts spread them over the files.
    spread = F.when(number.isNull(), F.xxhash64("text")).alias("spread")
    ordered = (docs.select(F.coalesce(number, F.lit(NO_ID)).alias("doc_id"), "text", spread)
               .repartitionByRange("doc_id", "spread").sortWithinPartitions("doc_id", "spread").select("doc_id", "text"))
    ordered.mapInArrow(run, "part int, path string, docs long, tokens long").write.parquet(f"{root}/manifest")
    return docs.sparkSession.read.parquet(f"{root}/manifest")


def read_token_files(manifest: DataFrame, root: str) -> DataFrame:
    """``doc_id, start, ids`` of every document: its ids as little-endian unsigned 32-bit
    binary, and how many ids all documents before it have."""
    def run(batches):
        fs, base = filesystem(root)
        for batch in batches:
            for name, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with fs.open_input_file(f"{base}/{name}") as file:
                    for doc_ids, start, ids in read_token_file(file):
                        data = pa.py_buffer(ids.astype("<u4"))
                        ends = pa.py_buffer(((start - start[0]) * 4).astype(np.int32))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(start[:-1] + before), pa.BinaryArray.from_buffers(pa.binary(), len(doc_ids), [None, ends, data])],
                            names=["doc_id", "start", "ids"])

    # One row per file, so the running total is over a small table.
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = manifest.select("path", before.alias("before"))
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks).mapInArrow(run, "doc_id long, start long, ids binary")


def token_file_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus written as token files and read back, with position, size and checksum of every document."""
    root = fresh_path(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = write_token_files(read_table(spark, base_dir, "documents"), root, tokenizer, end_id=2)
    return read_token_files(manifest, root).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
