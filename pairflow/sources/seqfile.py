"""Typed-bytes SequenceFiles: a split-parallel reader and a part-file writer.

File layout (Hadoop SequenceFile, version 6): ``SEQ``, the version byte, the
key and value class names, a compressed flag, a block-compressed flag, the
codec class name when compressed, a metadata count with text pairs, and a
16-byte sync marker.  Each record is a 4-byte record length, a 4-byte key
length, the key and the value; key and value are each serialised as a 4-byte
length and a typed-bytes payload.  A record length of -1 introduces a sync
marker; writers put one about every 2,000 bytes.  With record compression the
serialised value is compressed on its own; with block compression each block
(after its sync marker) holds a record count and four compressed buffers.

Reading is split by byte ranges: a split owns the blocks whose leading sync
marker starts inside its range (the first split also owns the block right
after the header), so every record is read by exactly one split whatever the
split size.
"""

from __future__ import annotations

import gzip
import json
import os
import struct
import uuid
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairflow.functions.columnar import decode_array, encode_array
from pairflow.functions.payloads import summaries
from pairflow.sources.files import filesystem

TYPED_BYTES_CLASS = "org.apache.hadoop.typedbytes.TypedBytesWritable"
#: The usual classes of key and value.
TYPED_BYTES = (TYPED_BYTES_CLASS, TYPED_BYTES_CLASS)
CODECS = {
    "zlib": "org.apache.hadoop.io.compress.DefaultCodec",
    "gzip": "org.apache.hadoop.io.compress.GzipCodec",
}
SYNC_ESCAPE = -1
SYNC_SIZE = 16
SYNC_INTERVAL = 2000
PAIR_SCHEMA = "path string, offset bigint, item bigint, key binary, value binary"
DEFAULT_SPLIT = 64 << 20
#: Payload bytes of one Arrow batch.
BATCH_BYTES = 32 << 20


# ------------------------------------------------------------------ varints

def write_vlong(out: bytearray, i: int) -> None:
    """Append an integer in the variable-length form of SequenceFiles."""
    if i in range(-112, 128):
        out.append(i % 256)
        return
    # A first byte from -113 or -121 downwards gives the sign and the number of bytes.
    marker, magnitude = (-112, i) if i > 0 else (-120, -i - 1)
    body = magnitude.to_bytes((magnitude.bit_length() + 7) // 8, "big")
    out.append((marker - len(body)) % 256)
    out += body


def read_vlong(buf: bytes, pos: int) -> tuple[int, int]:
    first = struct.unpack_from(">b", buf, pos)[0]
    pos += 1
    if first >= -112:
        return first, pos
    negative = first < -120
    n = -(first + 120) if negative else -(first + 112)
    value = 0
    for _ in range(n):
        value = (value << 8) | buf[pos]
        pos += 1
    return (~value if negative else value), pos


def _write_text(out: bytearray, s: str) -> None:
    raw = s.encode("utf-8")
    write_vlong(out, len(raw))
    out += raw


def _read_text(buf: bytes, pos: int) -> tuple[str, int]:
    n, pos = read_vlong(buf, pos)
    return buf[pos:pos + n].decode("utf-8"), pos + n


# ------------------------------------------------------------------ header

def _counted_bytes(data: bytes) -> bytes:
    return data[4:4 + struct.unpack(">i", data[:4])[0]]


def _text_payload(data: bytes) -> bytes:
    n, at = read_vlong(data, 0)
    return b"\x07" + struct.pack(">i", n) + data[at:at + n]


#: How the records of each key or value class become typed-bytes payloads.
PAYLOADS = {
    TYPED_BYTES_CLASS: _counted_bytes,
    "org.apache.hadoop.io.Text": _text_payload,
    "org.apache.hadoop.io.BytesWritable": lambda data: b"\x00" + data,
    "org.apache.hadoop.io.ByteWritable": lambda data: b"\x01" + data,
    "org.apache.hadoop.io.BooleanWritable": lambda data: b"\x02" + data,
    "org.apache.hadoop.io.IntWritable": lambda data: b"\x03" + data,
    "org.apache.hadoop.io.LongWritable": lambda data: b"\x04" + data,
    "org.apache.hadoop.io.FloatWritable": lambda data: b"\x05" + data,
    "org.apache.hadoop.io.DoubleWritable": lambda data: b"\x06" + data,
    "org.apache.hadoop.io.VIntWritable": lambda data: b"\x04" + struct.pack(">q", read_vlong(data, 0)[0]),
    "org.apache.hadoop.io.VLongWritable": lambda data: b"\x04" + struct.pack(">q", read_vlong(data, 0)[0]),
    "org.apache.hadoop.io.NullWritable": lambda data: b"\x09\xff",
}


def _text_record(payload: bytes) -> bytes:
    out = bytearray()
    write_vlong(out, len(payload) - 5)
    return bytes(out + payload[5:])


def _counted_record(payload: bytes) -> bytes:
    return struct.pack(">i", len(payload)) + payload


def _whole_record(size: int) -> Callable[[bytes], bytes]:
    return lambda payload: int.from_bytes(payload[1:], "big", signed=True).to_bytes(size, "big", signed=True)


#: How typed-bytes payloads become the records of a class, and the type codes that they may have
#: (None: any payload, malformed and empty ones too).
RECORDS = {
    TYPED_BYTES_CLASS: (None, _counted_record),
    "org.apache.hadoop.io.Text": ([7], _text_record),
    "org.apache.hadoop.io.BytesWritable": ([0], lambda payload: payload[1:]),
    "org.apache.hadoop.io.ByteWritable": ([1, 3], _whole_record(1)),
    "org.apache.hadoop.io.BooleanWritable": ([2], lambda payload: payload[1:]),
    "org.apache.hadoop.io.IntWritable": ([1, 3], _whole_record(4)),
    "org.apache.hadoop.io.LongWritable": ([1, 3, 4], _whole_record(8)),
    "org.apache.hadoop.io.FloatWritable": ([6], lambda payload: struct.pack(">f", *struct.unpack(">d", payload[1:]))),
    "org.apache.hadoop.io.DoubleWritable": ([6], lambda payload: payload[1:]),
}


def record_writer(name: str) -> Callable[[bytes], bytes]:
    """The function that turns payloads into records of the class ``name``."""
    if name not in RECORDS:
        raise TypeError(f"records of class {name} can't be written")
    codes, form = RECORDS[name]
    if codes is None:
        return form

    def write(payload: bytes) -> bytes:
        if payload[0] not in codes:
            raise TypeError(f"a value of type code {payload[0]} isn't a {name}")
        return form(payload)

    return write


class Header:
    __slots__ = ("key_class", "value_class", "key_payload", "value_payload", "compressed", "block",
                 "codec", "metadata", "sync", "end")

    def decompress(self, data: bytes) -> bytes:
        if not self.compressed:
            return data
        if self.codec == CODECS["gzip"]:
            return gzip.decompress(data)
        if self.codec == CODECS["zlib"]:
            return zlib.decompress(data)
        raise ValueError(f"unsupported codec {self.codec}")


def encode_header(sync: bytes, compression: str | None = None,
                  metadata: dict[str, str] | None = None, block: bool = False,
                  classes: tuple[str, str] = TYPED_BYTES) -> bytes:
    if block and not compression:
        raise ValueError("block compression needs a codec")
    out = bytearray(b"SEQ\x06")
    for name in classes:
        _write_text(out, name)
    out.append(1 if compression else 0)
    out.append(1 if block else 0)
    if compression:
        _write_text(out, CODECS[compression])
    meta = metadata or {}
    out += struct.pack(">i", len(meta))
    for k, v in sorted(meta.items()):
        _write_text(out, k)
        _write_text(out, v)
    out += sync
    return bytes(out)


def parse_header(buf: bytes, path: str = "") -> Header:
    if buf[:3] != b"SEQ":
        raise ValueError(f"not a SequenceFile: {path}")
    if buf[3] != 6:
        raise ValueError(f"unsupported SequenceFile version {buf[3]}: {path}")
    h = Header()
    try:
        h.key_class, pos = _read_text(buf, 4)
        h.value_class, pos = _read_text(buf, pos)
        h.compressed = buf[pos] != 0
        h.block = buf[pos + 1] != 0
        pos += 2
        h.codec = None
        if h.compressed:
            h.codec, pos = _read_text(buf, pos)
        n = struct.unpack_from(">i", buf, pos)[0]
        pos += 4
        h.metadata = {}
        for _ in range(n):
            k, pos = _read_text(buf, pos)
            v, pos = _read_text(buf, pos)
            h.metadata[k] = v
        h.sync = bytes(buf[pos:pos + SYNC_SIZE])
        h.end = pos + SYNC_SIZE
    except (IndexError, struct.error):
        raise ValueError(f"truncated SequenceFile header: {path}") from None
    if len(h.sync) != SYNC_SIZE:
        raise ValueError(f"truncated SequenceFile header: {path}")
    unknown = {h.key_class, h.value_class} - set(PAYLOADS)
    if unknown:
        raise TypeError(f"records of class {', '.join(sorted(unknown))} can't be read: {path}")
    h.key_payload, h.value_payload = PAYLOADS[h.key_class], PAYLOADS[h.value_class]
    return h


# ------------------------------------------------------------------ records

def encode_records(pairs, sync: bytes, start: int, compression: str | None = None,
                   classes: tuple[str, str] = TYPED_BYTES):
    """Yield (offset, bytes) per record, with sync markers interleaved; the
    offset is where the record (not its preceding sync) starts."""
    pos = start
    last_sync = start
    escape = struct.pack(">i", SYNC_ESCAPE) + sync
    key_record, value_record = map(record_writer, classes)
    for key, value in pairs:
        chunk = b""
        if pos - last_sync >= SYNC_INTERVAL:
            chunk = escape
            last_sync = pos
            pos += len(escape)
        k, v = key_record(key), value_record(value)
        if compression == "zlib":  # a short value wouldn't shrink and is stored
            v = zlib.compress(v, 1 if len(v) > 32 else 0)
        elif compression == "gzip":
            v = gzip.compress(v)
        rec = struct.pack(">ii", len(k) + len(v), len(k)) + k + v
        yield pos, chunk + rec
        pos += len(rec)


def _compress(data: bytes, compression: str) -> bytes:
    return zlib.compress(data) if compression == "zlib" else gzip.compress(data)


def encode_blocks(pairs, sync: bytes, start: int, compression: str, block_bytes: int = 1 << 20,
                  classes: tuple[str, str] = TYPED_BYTES):
    """Yield (places, bytes) per block: a sync marker, the record count and
    the compressed key-length, key, value-length and value buffers."""
    pos = start
    escape = struct.pack(">i", SYNC_ESCAPE) + sync
    bufs = [bytearray(), bytearray(), bytearray(), bytearray()]
    count = 0
    key_record, value_record = map(record_writer, classes)

    def flush():
        nonlocal pos
        out = bytearray(escape)
        write_vlong(out, count)
        for b in bufs:
            c = _compress(bytes(b), compression)
            write_vlong(out, len(c))
            out += c
        places = [(pos, i) for i in range(count)]
        pos += len(out)
        return places, bytes(out)

    for key, value in pairs:
        k, v = key_record(key), value_record(value)
        write_vlong(bufs[0], len(k))
        bufs[1] += k
        write_vlong(bufs[2], len(v))
        bufs[3] += v
        count += 1
        if len(bufs[1]) + len(bufs[3]) >= block_bytes:
            yield flush()
            bufs = [bytearray(), bytearray(), bytearray(), bytearray()]
            count = 0
    if count:
        yield flush()


def write_records(fs: pafs.FileSystem, path: str, pairs, compression: str | None = None,
                  metadata: dict[str, str] | None = None, block: bool = False,
                  block_bytes: int = 1 << 20, classes: tuple[str, str] = TYPED_BYTES) -> Iterator[tuple[int, int]]:
    """Write one SequenceFile while ``pairs`` is read, and yield the place of
    every record once it is written: its offset and 0, or its block's offset and
    its number in the block.  With ``block`` (and a codec), records are
    compressed together in blocks of about ``block_bytes`` uncompressed bytes."""
    sync = uuid.uuid4().bytes
    header = encode_header(sync, compression, metadata, block, classes)
    with fs.open_output_stream(path) as f:
        f.write(header)
        if block:
            for places, data in encode_blocks(pairs, sync, len(header), compression, block_bytes, classes):
                f.write(data)
                yield from places
        else:
            for offset, data in encode_records(pairs, sync, len(header), compression, classes):
                f.write(data)
                yield offset, 0


def write_file(fs: pafs.FileSystem, path: str, pairs, compression: str | None = None,
               metadata: dict[str, str] | None = None, block: bool = False,
               block_bytes: int = 1 << 20) -> list[tuple[int, int]]:
    """Write one SequenceFile whole (see :func:`write_records`); returns all places."""
    return list(write_records(fs, path, pairs, compression, metadata, block, block_bytes))


class _Cursor:
    """Sequential reads over a random-access file with a read-ahead buffer."""

    def __init__(self, f, pos: int, size: int, chunk: int = 1 << 20):
        self.f, self.size, self.chunk = f, size, chunk
        self.buf, self.base = b"", pos

    def read(self, pos: int, n: int) -> bytes:
        off = pos - self.base
        if off < 0 or off + n > len(self.buf):
            self.f.seek(pos)
            self.buf = self.f.read(max(n, self.chunk))
            self.base, off = pos, 0
        out = self.buf[off:off + n]
        if len(out) < n:
            raise EOFError
        return out


def _find_sync(cur: _Cursor, start: int, sync: bytes) -> int | None:
    """Position of the first sync escape at or after ``start``."""
    marker = struct.pack(">i", SYNC_ESCAPE) + sync
    pos = start
    while pos < cur.size:
        n = min(cur.chunk, cur.size - pos)
        data = cur.read(pos, n) if n >= len(marker) else b""
        if len(data) < len(marker):
            return None
        i = data.find(marker)
        if i >= 0:
            return pos + i
        pos += n - len(marker) + 1
    return None


def _cursor_vlong(cur: _Cursor, pos: int) -> tuple[int, int]:
    first = struct.unpack(">b", cur.read(pos, 1))[0]
    n = 0 if first >= -112 else (-(first + 120) if first < -120 else -(first + 112))
    return read_vlong(cur.read(pos, 1 + n), 0)[0], pos + 1 + n


def _read_blocks(cur: _Cursor, header: Header, start: int, end: int, size: int, label: str):
    """Records of a block-compressed file.  Every block starts with a sync
    marker, then a record count and four compressed buffers: key lengths,
    keys, value lengths, values."""
    if start <= 0:
        pos = header.end
    else:
        found = _find_sync(cur, max(start, header.end), header.sync)
        if found is None:
            return
        pos = found
    while pos < size and pos < end:
        if struct.unpack(">i", cur.read(pos, 4))[0] != SYNC_ESCAPE or \
                cur.read(pos + 4, SYNC_SIZE) != header.sync:
            raise ValueError(f"bad block start at {pos}: {label}")
        block = pos
        n, p = _cursor_vlong(cur, pos + 4 + SYNC_SIZE)
        buffers = []
        for _ in range(4):
            length, p = _cursor_vlong(cur, p)
            buffers.append(header.decompress(cur.read(p, length)))
            p += length
        key_lens, keys, value_lens, values = buffers
        ko = vo = kp = vp = 0
        for i in range(n):
            kl, kp = read_vlong(key_lens, kp)
            vl, vp = read_vlong(value_lens, vp)
            k, v = keys[ko:ko + kl], values[vo:vo + vl]
            ko += kl
            vo += vl
            yield label, block, i, header.key_payload(k), header.value_payload(v)
        pos = p


def _read_header(f, size: int, label: str):
    """The header, however long its metadata is."""
    n = 1 << 16
    while True:
        f.seek(0)
        head = f.read(min(size, n))
        try:
            return parse_header(head, label)
        except (ValueError, IndexError, struct.error):
            if n >= size:
                raise
            n *= 8


def read_split(fs: pafs.FileSystem, path: str, start: int, end: int,
               label: str | None = None) -> Iterator[tuple[str, int, int, bytes, bytes]]:
    """Yield (path, offset, item, key payload, value payload) of the records this
    byte range owns."""
    label = label or path
    with fs.open_input_file(path) as f:
        size = f.size()
        header = _read_header(f, size, label)
        cur = _Cursor(f, 0, size)
        if header.block:
            try:
                yield from _read_blocks(cur, header, start, end, size, label)
            except (EOFError, struct.error, zlib.error):
                raise ValueError(f"truncated or corrupt SequenceFile: {label}") from None
            return
        if start <= 0:
            pos = header.end
        else:
            found = _find_sync(cur, max(start, header.end), header.sync)
            if found is None or found >= end:
                return
            pos = found
        first = True
        try:
            while pos < size:
                n = struct.unpack(">i", cur.read(pos, 4))[0]
                if n == SYNC_ESCAPE:
                    if cur.read(pos + 4, SYNC_SIZE) != header.sync:
                        raise ValueError(f"bad sync marker at {pos}: {label}")
                    if pos >= end and not first:
                        return
                    pos += 4 + SYNC_SIZE
                    first = False
                    continue
                first = False
                klen = struct.unpack(">i", cur.read(pos + 4, 4))[0]
                if not 0 <= klen <= n:
                    raise ValueError(f"corrupt record at {pos}: {label}")
                kbytes = cur.read(pos + 8, klen)
                vbytes = header.decompress(cur.read(pos + 8 + klen, n - klen))
                yield label, pos, 0, header.key_payload(kbytes), header.value_payload(vbytes)
                pos += 8 + n
        except EOFError:
            raise ValueError(f"truncated SequenceFile: {label}") from None


# ------------------------------------------------------------------ data source

def expand_inputs(inputs: list[str]) -> list[tuple[str, int]]:
    """Files (with sizes) named by each input: a file, a directory's files
    (``_`` and ``.`` names skipped), or a glob.  Every input must match."""
    with ThreadPoolExecutor(16) as pool:
        return [file for files in pool.map(_expand_input, inputs) for file in files]


def _expand_input(uri: str) -> list[tuple[str, int]]:
    out: list[tuple[str, int]] = []
    fs, p = filesystem(uri)
    prefix = uri[: len(uri) - len(p)] if uri.endswith(p) else ""
    for m in _glob(fs, p) if any(c in p for c in "*?[") else [p]:
        info = fs.get_file_info(m)
        if info.type == pafs.FileType.File:
            out.append((prefix + m, info.size))
        elif info.type == pafs.FileType.Directory:
            for child in fs.get_file_info(pafs.FileSelector(m, recursive=False)):
                if child.type == pafs.FileType.File and not child.base_name.startswith(("_", ".")):
                    out.append((prefix + child.path, child.size))
    if not out:
        raise FileNotFoundError(f"input matches nothing: {uri}")
    return out


def _glob(fs: pafs.FileSystem, pattern: str) -> list[str]:
    import fnmatch

    parts = pattern.strip("/").split("/")
    current = ["/" if pattern.startswith("/") else ""]
    for seg in parts:
        nxt = []
        for base in current:
            if any(c in seg for c in "*?["):
                sel = pafs.FileSelector(base or ".", allow_not_found=True, recursive=False)
                for info in fs.get_file_info(sel):
                    if fnmatch.fnmatchcase(info.base_name, seg):
                        nxt.append(info.path)
            else:
                cand = (base.rstrip("/") + "/" + seg) if base else seg
                if fs.get_file_info(cand).type != pafs.FileType.NotFound:
                    nxt.append(cand)
        current = nxt
    return current


OPEN_COST = 4 << 20
PACK_SIZE = 128 << 20


class SplitPartition(InputPartition):
    """One task's work: byte ranges ``(path, start, end)`` of one or more files."""

    def __init__(self, ranges: list[tuple[str, int, int]]):
        super().__init__(ranges)
        self.ranges = ranges


def plan_splits(files: list[tuple[str, int]], split: int, pack: int = PACK_SIZE,
                open_cost: int = OPEN_COST) -> list[list[tuple[str, int, int]]]:
    """Cut files into byte ranges of at most ``split`` bytes and pack ranges
    together, each counted with ``open_cost``, up to ``pack`` bytes per task
    (the rules of Spark's own file sources)."""
    ranges = []
    for path, size in files:
        start = 0
        while True:
            end = min(start + split, size)
            ranges.append((path, start, end if end < size else size + 1, end - start))
            if end >= size:
                break
            start = end
    total = sum(n + open_cost for *_, n in ranges)
    target = max(min(pack, total // 8 or 1), open_cost)
    packs, current, load = [], [], 0
    for path, start, end, n in ranges:
        cost = n + open_cost
        if current and load + cost > target:
            packs.append(current)
            current, load = [], 0
        current.append((path, start, end))
        load += cost
    if current:
        packs.append(current)
    return packs


#: Columns that describe a key or value of any type: its type code, kind and canonical text.
SUMMARIES = {f"{part}_{what}": (part, what) for part in ("key", "value") for what in ("code", "kind", "text")}


class SeqFileReader(DataSourceReader):
    """Reads the declared columns; a key or value that isn't declared is not decoded."""

    def __init__(self, options: dict, schema: StructType):
        self.split = int(options.get("splitSize", DEFAULT_SPLIT))
        self.pack = int(options.get("packSize", PACK_SIZE))
        self.open_cost = int(options.get("openCost", OPEN_COST))
        self.schema = to_arrow_schema(schema)
        unknown = set(schema.names) - {"path", "offset", "item", "key", "value", *SUMMARIES}
        if unknown:
            raise ValueError(f"SequenceFiles have no column {', '.join(sorted(unknown))}")
        if "files" in options:
            self.files = [(p, int(n)) for p, n in json.loads(options["files"])]
        else:
            self.files = expand_inputs([p for p in options["paths"].split("\n") if p])

    def __getstate__(self):
        """What tasks need: their ranges come with the partition, not the list of all files."""
        return {k: v for k, v in self.__dict__.items() if k != "files"}

    def partitions(self):
        return [SplitPartition(p)
                for p in plan_splits(self.files, self.split, self.pack, self.open_cost)]

    def batch(self, rows: list[tuple]) -> pa.RecordBatch:
        columns = dict(zip(("path", "offset", "item", "key", "value"), zip(*rows)))
        described = {part: summaries(columns[part]) for part in {SUMMARIES[n][0] for n in self.schema.names if n in SUMMARIES}}
        out = []
        for field in self.schema:
            if field.name in SUMMARIES:
                part, what = SUMMARIES[field.name]
                out.append(described[part][what].cast(field.type))
                continue
            if field.name not in ("key", "value") or pa.types.is_binary(field.type):
                out.append(pa.array(columns[field.name], field.type))
                continue
            values, faulty = decode_array(pa.array(columns[field.name], pa.binary()), field.type)
            if faulty.any():
                path, offset, item, *_ = rows[int(faulty.argmax())]
                raise ValueError(f"the {field.name} of record {offset}, {item} isn't {field.type}: {path}")
            out.append(values)
        return pa.RecordBatch.from_arrays(out, schema=self.schema)

    def read(self, partition: SplitPartition):
        rows, held = [], 0
        for path, start, end in partition.ranges:
            fs, p = filesystem(path)
            for row in read_split(fs, p, start, end, path):
                rows.append(row)
                held += len(row[3]) + len(row[4])
                if len(rows) >= 10_000 or held >= BATCH_BYTES:
                    yield self.batch(rows)
                    rows, held = [], 0
        if rows:
            yield self.batch(rows)


@dataclass
class WrittenPart(WriterCommitMessage):
    """The file that one task finished, before it has its final name."""

    staged: str


class SeqFileWriter(DataSourceArrowWriter):
    """Tasks write to a staging folder; the files of tasks that Spark accepts are then renamed."""

    def __init__(self, options: dict):
        self.root, self.run = options["path"], uuid.uuid4().hex
        self.compression = options.get("compression") or None
        self.block = options.get("block", "false") == "true"
        self.classes = tuple(options.get(f"{part}Class", TYPED_BYTES_CLASS) for part in ("key", "value"))

    def staging(self) -> tuple[pafs.FileSystem, str, str]:
        fs, base = filesystem(self.root)
        return fs, base.rstrip("/"), f"{base.rstrip('/')}/_temporary/{self.run}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenPart:
        fs, _, staging = self.staging()
        context = TaskContext.get()
        path = f"{staging}/{context.partitionId():05d}-{uuid.uuid4().hex}"

        def pairs():
            for batch in iterator:
                for at in range(0, batch.num_rows, 1000):
                    part = batch.slice(at, 1000)
                    yield from zip(*(encode_array(part.column(c)).to_pylist() for c in ("key", "value")))

        fs.create_dir(staging, recursive=True)
        for _ in write_records(fs, path, pairs(), self.compression, block=self.block, classes=self.classes):
            pass
        return WrittenPart(path)

    def commit(self, messages: list[WrittenPart | None]) -> None:
        fs, base, staging = self.staging()
        fs.create_dir(base, recursive=True)
        parts = sorted(m.staged for m in messages if m)
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(lambda part: fs.move(part[1], f"{base}/part-r-{part[0]:05d}"), enumerate(parts)))
        self.clear(fs, base, staging)
        with fs.open_output_stream(f"{base}/_SUCCESS"):
            pass

    def abort(self, messages: list[WrittenPart | None]) -> None:
        self.clear(*self.staging())

    def clear(self, fs: pafs.FileSystem, base: str, staging: str) -> None:
        """Remove the staging folder of this run, and its parent if no other run uses it."""
        for folder in (staging, f"{base}/_temporary"):
            there = fs.get_file_info(folder).type == pafs.FileType.Directory
            if there and (folder == staging or not fs.get_file_info(pafs.FileSelector(folder))):
                fs.delete_dir(folder)


class SeqFileDataSource(DataSource):
    """``spark.read.format("typedbytes_seq").schema(...).option("paths", ...)``: one row per record.

    ``path``, ``offset`` and ``item`` tell where it lies; ``key`` and ``value`` have the
    declared types, binary meaning the raw payload.  ``key_code``, ``key_kind`` and ``key_text``
    (and the same of ``value``) are type code, kind and canonical text of any payload, the
    last two null when it is malformed.  Leave out what isn't needed.
    """

    @classmethod
    def name(cls) -> str:
        return "typedbytes_seq"

    def schema(self) -> str:
        return PAIR_SCHEMA

    def reader(self, schema):
        return SeqFileReader(self.options, schema)

    def writer(self, schema, overwrite):
        return SeqFileWriter(self.options)


def read_pairs(spark: SparkSession, paths: list[str] | str, split_size: int = DEFAULT_SPLIT,
               schema: StructType | str = PAIR_SCHEMA) -> DataFrame:
    """Read SequenceFiles named by files, directories or globs.

    With a ``schema`` such as ``key string, value array<int>`` the records become typed
    columns; one that doesn't fit fails the query.  Files of typed bytes and of the
    standard writable classes are read; a field of the latter is one value.
    """
    if isinstance(paths, str):
        paths = [paths]
    files = expand_inputs(paths)  # on the driver, once; fails when an input matches nothing
    spark.dataSource.register(SeqFileDataSource)
    conf = spark.conf
    pack = _bytes(conf.get("spark.sql.files.maxPartitionBytes", str(PACK_SIZE)))
    cost = _bytes(conf.get("spark.sql.files.openCostInBytes", str(OPEN_COST)))
    return (spark.read.format("typedbytes_seq").schema(schema).option("files", json.dumps(files))
            .option("splitSize", str(split_size)).option("packSize", str(pack))
            .option("openCost", str(cost)).load())


def _bytes(v: str) -> int:
    """A Spark size setting ("134217728", "128m", "4MB") in bytes."""
    v = v.strip().lower().rstrip("b")
    mult = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30}.get(v[-1:], 1)
    return int(float(v[:-1] if mult > 1 else v) * mult)


# ------------------------------------------------------------------ writer

def write_columns(df: DataFrame, path: str, *, compression: str | None = "zlib", block: bool = False,
                  classes: tuple[str, str] = TYPED_BYTES) -> str:
    """Write the columns ``key`` and ``value``, of any type made of booleans, numbers, strings,
    bytes, lists, maps and structs, as SequenceFiles in a new directory, one part file per task.

    An existing path is refused.  Files get their names, and the directory its ``_SUCCESS``,
    when all tasks are done; a job that fails leaves no part file.  Other tools can read the
    files if ``classes`` names standard classes of key and value, such as
    ``org.apache.hadoop.io.Text``; the columns must have the types of these.
    """
    for name in classes:
        record_writer(name)  # an unknown class fails here, not in a task
    fs, base = filesystem(path)
    if fs.get_file_info(base).type != pafs.FileType.NotFound:
        raise FileExistsError(f"target exists: {path}")
    pairs = df.select("key", "value")
    for field in to_arrow_schema(pairs.schema):
        encode_array(pa.array([], field.type))  # a type without a form fails here, not in a task
    df.sparkSession.dataSource.register(SeqFileDataSource)
    (pairs.write.format("typedbytes_seq").mode("append").option("compression", compression or "")
     .option("block", str(block).lower()).option("keyClass", classes[0]).option("valueClass", classes[1]).save(path))
    return path


MANIFEST = pa.schema([("file", pa.string()), ("tmp", pa.string()), ("offset", pa.int64()), ("item", pa.int64()),
                      ("src_file", pa.string()), ("src_pos", pa.int64())])


def _write_parts(root: str, compression: str | None, block: bool = False):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = TaskContext.get()
        tag = f"{ctx.partitionId():05d}-{ctx.attemptNumber()}-{uuid.uuid4().hex[:8]}" if ctx else uuid.uuid4().hex
        fs, base = filesystem(root)
        staging = f"{base}/_temporary/{tag}"
        out: list[tuple] = []

        def rows():
            for b in batches:
                for at in range(0, b.num_rows, 256):
                    part = b.slice(at, 256)
                    yield from zip(*(part.column(c).to_pylist() for c in ("file", "key", "value", "src_file", "src_pos")))

        def manifest() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * len(MANIFEST)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, MANIFEST)], schema=MANIFEST)

        closed = set()
        for rel, group in groupby(rows(), key=itemgetter(0)):
            if rel in closed:
                raise ValueError(f"rows of one file must follow each other: {rel}")
            closed.add(rel)
            tmp = f"{staging}/{rel.strip('/')}"
            fs.create_dir(os.path.dirname(tmp), recursive=True)
            sources = deque()  # of the records read but not yet written

            def pairs(group=group, sources=sources):
                for _, key, value, src_file, src_pos in group:
                    sources.append((src_file, src_pos))
                    yield key, value

            for place in write_records(fs, tmp, pairs(), compression, block=block):
                out.append((rel, tmp, *place, *sources.popleft()))
                if len(out) >= 10_000:
                    yield manifest()
                    out.clear()
        yield manifest()
    return run


def _move_parts(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        for batch in batches:
            for rel, tmp in zip(*(batch.column(c).to_pylist() for c in ("file", "tmp"))):
                target = f"{base}/{rel.strip('/')}"
                fs.create_dir(os.path.dirname(target), recursive=True)
                try:
                    fs.move(tmp, target)
                except OSError:  # an earlier try of this task may have moved it
                    if fs.get_file_info(target).type != pafs.FileType.File or fs.get_file_info(tmp).type == pafs.FileType.File:
                        raise
            yield batch.select(["file"])
    return run


def write_pairs(df: DataFrame, root: str, manifest_path: str, *, file_col: str = "file",
                key_col: str = "key", value_col: str = "value", src_file_col: str = "src_file",
                src_pos_col: str = "src_pos", compression: str | None = "zlib",
                block: bool = False) -> DataFrame:
    """Write raw key/value payloads as SequenceFiles under a new ``root``.

    Each row names its target file (relative to root) in ``file_col``; rows must
    be partitioned and sorted by it, so that one task writes each file, in the order
    given.  A task holds one record or block at a time.
    ``compression`` is None, "zlib" or "gzip", per record or, with ``block``,
    per block of records.
    Tasks write under ``root/_temporary``; once all of them succeeded, other tasks
    move the files into place and the driver writes ``_SUCCESS``.  The returned
    manifest (one row per record: file, offset and the source columns) is
    written to ``manifest_path``.
    """
    fs, base = filesystem(root)
    if fs.get_file_info(base).type != pafs.FileType.NotFound:
        raise FileExistsError(f"target exists: {root}")
    fs.create_dir(base, recursive=True)
    spark = df.sparkSession
    rows = df.select(F.col(file_col).alias("file"), F.col(key_col).alias("key"),
                     F.col(value_col).alias("value"), F.col(src_file_col).alias("src_file"),
                     F.col(src_pos_col).cast("bigint").alias("src_pos"))
    man = rows.mapInArrow(_write_parts(root, compression, block),
                          "file string, tmp string, offset bigint, item bigint, src_file string, src_pos bigint")
    man.write.mode("errorifexists").parquet(manifest_path)
    manifest = spark.read.parquet(manifest_path)
    # Commit: every task succeeded; move each winning attempt's files into place.
    # The tasks share the files; noop runs them all and keeps nothing.
    files = manifest.select("file", "tmp").distinct().repartition(spark.sparkContext.defaultParallelism)
    moved = files.mapInArrow(_move_parts(root), "file string")
    moved.write.format("noop").mode("overwrite").save()
    if fs.get_file_info(f"{base}/_temporary").type == pafs.FileType.Directory:  # absent without rows
        fs.delete_dir(f"{base}/_temporary")
    fs.create_dir(base, recursive=True)
    with fs.open_output_stream(f"{base}/_SUCCESS"):
        pass
    return manifest.select("file", "offset", "item", "src_file", "src_pos")
