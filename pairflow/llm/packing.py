"""Documents packed into training sequences that are all filled in the sources' target proportions.

Every source is a queue of tokens, its documents one after the other.  A window hands each
queue a quantum, its share of the window's tokens; documents are cut where a quantum ends.
A queue whose quantum would be a shred waits: its deficit grows until it covers a piece of
LEAST tokens, so it is served every few windows.  Which window serves a piece follows from
the piece's number in its queue alone, so the schedule of a deficit round-robin needs only
running totals, which Spark takes in parallel, and no deficit is lost between windows or
partitions.  The pieces in schedule order form one stream, cut every ``length`` tokens: only
the last sequence of the corpus needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairflow.llm.pieces import library_ids
from pairflow.session import fresh_path, read_table


def tokenized(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write and read back the ids of every ``doc_id, source, text``, a null text being empty.

    Besides the ids (unsigned 16-bit where the vocabulary allows), every row has its place:
    ``task``, ``row`` and ``before``, the tokens of its source earlier in the same task.
    """
    from tokenizers import Tokenizer

    kind = "<u2" if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"

    def run(batches):
        encode, task, seen, done = library_ids(tokenizer), TaskContext.get().partitionId(), {}, 0
        for batch in batches:
            for row, ids, borders in encode(batch.column(2)):
                n = len(borders) - 1
                sizes = np.diff(borders) + 1
                sources = batch.column(1).slice(row, n).fill_null("")
                before = []
                for source, size in zip(sources.to_pylist(), sizes.tolist()):
                    before.append(seen.get(source, 0))
                    seen[source] = before[-1] + size
                data = np.insert(ids, borders[1:], end_id).astype(kind)
                ends = (np.append(0, np.cumsum(sizes)) * data.itemsize).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), sources, pa.array(np.full(n, task, np.int32)), pa.array(np.arange(done, done + n)), pa.array(sizes), pa.array(before, pa.int64()),
                     pa.BinaryArray.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(data)])],
                    names=["doc_id", "source", "task", "row", "tokens", "before", "ids"])
                done += n

    (docs.select(F.col("doc_id").cast("long"), "source", "text")
     .mapInArrow(run, "doc_id long, source string, task int, row long, tokens long, before long, ids binary")
     .write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.parquet(path)


#: A queue isn't served fewer tokens at once, unless it ends.
LEAST = 64


def schedule(rows: DataFrame, window: int, targets: Mapping[str, float] | None = None) -> DataFrame:
    """``task, row, pieces``: how each document is cut, and where the pieces lie in the mixed stream.

    ``pieces`` are ``start, size, at`` by start.  ``targets`` gives sources' shares of a
    window; a source without one gets its share of the corpus.  When a queue is empty, the
    others go on in their own proportions; a source with a target of 0 comes after them all.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One row per task and source: its running total is what earlier tasks queued.
    totals = rows.groupBy("source", "task").agg(F.sum("tokens").alias("queued"))
    queue = Window.partitionBy("source")
    totals = totals.select(
        "source", "task", F.sum("queued").over(queue).alias("all_of_source"),
        (F.sum("queued").over(queue.orderBy("task")) - F.col("queued")).alias("earlier"))
    corpus = rows.agg(F.sum("tokens")).first()[0] or 1
    share = F.col("all_of_source") / F.lit(corpus)
    if targets:
        if min(targets.values()) < 0:
            raise ValueError("a target can't be negative")
        given = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair])
        share = F.coalesce(given[F.col("source")].cast("double"), share)
    quantum = F.greatest(F.lit(LEAST), F.round(F.col("share") * window)).cast("long")
    totals = totals.withColumn("share", share).withColumn("quantum", quantum).withColumn("every", F.when(F.col("share") > 0, F.col("quantum") / (F.col("share") * window)))
    last = totals.agg(F.max(F.ceil((F.col("all_of_source") / F.col("quantum") + 1) * F.col("every")))).first()[0] or 0
    # Sources that are served every few windows begin at different ones.
    begin = F.pmod(F.xxhash64("source"), F.lit(1000)) / 1000
    served = F.floor(F.coalesce((F.col("nth") + begin) * F.col("every"), F.col("nth") + last)).alias("window")
    first = F.col("earlier") + F.col("before")
    nth = F.explode(F.sequence(F.floor(first / F.col("quantum")), F.floor((first + F.col("tokens") - 1) / F.col("quantum"))))
    from_, to = F.greatest(F.col("nth") * F.col("quantum"), "first"), F.least((F.col("nth") + 1) * F.col("quantum"), F.col("first") + F.col("tokens"))
    pieces = (rows.select("source", "task", "row", "tokens", "before").join(totals, ["source", "task"])
              .select("source", "task", "row", "tokens", "quantum", "every", first.alias("first"), nth.alias("nth"))
              .select("source", "task", "row", served, (from_ - F.col("first")).alias("start"), (to - from_).alias("size")))
    # Windows hold about as many tokens each; ranges of them are laid out in parallel.
    per_range = max(1, -(-corpus // window) // (4 * parts))
    pieces = pieces.withColumn("range", F.floor(F.col("window") / per_range))
    ranges = pieces.groupBy("range").agg(F.sum("size").alias("held"))
    ranges = ranges.select("range", (F.sum("held").over(Window.orderBy("range")) - F.col("held")).alias("base"))
    # A window may serve a queue twice, and so two pieces of one document.
    inside = Window.partitionBy("range").orderBy("window", "source", "task", "row", "start")
    placed = pieces.withColumn("at", F.sum("size").over(inside) - F.col("size")).join(ranges, "range")
    piece = F.struct("start", F.col("size").cast("long").alias("size"), (F.col("base") + F.col("at")).alias("at"))
    return placed.groupBy("task", "row").agg(F.array_sort(F.collect_list(piece)).alias("pieces"))


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, targets: Mapping[str, float] | None = None) -> DataFrame:
    """Sequences of ``length`` tokens from all ``doc_id, source, text``, one row per piece.

    Returns ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``: which ids of
    which document lie where, and the ids as little-endian unsigned 32-bit binary.  A null
    text has only the end id, a null source counts as the empty one, repeated rows are
    packed each; without documents there are no pieces.
    """
    path = fresh_path(docs.sparkSession, "token-ids")
    rows = tokenized(docs, path, tokenizer, end_id)
    placed = rows.select("task", "row", "doc_id", "tokens", "ids").join(schedule(rows, length, targets), ["task", "row"])

    def cut(batches):
        for batch in batches:
            tokens, column, pieces = batch.column(1).to_numpy(), batch.column(2), batch.column(3)
            ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
            data = np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]]
            ids = data.view("<u2" if len(data) == 2 * tokens.sum() else "<u4").astype("<u4")
            own = np.repeat(np.arange(len(tokens)), pieces.value_lengths().to_numpy())
            begin, held, at = (pieces.flatten().field(i).to_numpy() for i in range(3))
            # Where a sequence ends inside a piece, the piece is cut once more.
            times = (at + held - 1) // length - at // length + 1
            piece = np.repeat(np.arange(len(own)), times)
            nth = np.arange(len(piece)) - np.repeat(np.cumsum(times) - times, times)
            sequence = at[piece] // length + nth
            skipped = np.maximum(sequence * length - at[piece], 0)
            size = np.minimum((sequence + 1) * length - at[piece], held[piece]) - skipped
            doc, borders = own[piece], (np.append(0, np.cumsum(size)) * 4).astype(np.int32)
            binary = pa.BinaryArray.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(borders), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), *map(pa.array, (begin[piece] + skipped, size, tokens[doc], sequence, at[piece] + skipped - sequence * length)), binary],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return placed.select("doc_id", "tokens", "ids", "pieces").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of 4,096-token sequences with a checksum in place of the ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, tokenizer, end_id=2).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences in the proportions their sources have in the corpus."""
    return packed_pieces(read_table(spark, base_dir, "documents"))
