"""Typed-bytes payloads of whole columns, coded and decoded by their schema.

Values of one column are handled together: a decoder for a type reads that type at one
place in every payload and returns an Arrow array with the places where it ended, so lists,
maps and structs are built from offsets and no value becomes a Python object.  The encoder
joins the payloads of the parts.

* Whole numbers are written in 32 bits where they fit and read into whatever width is
  declared; a number too large for it is a fault.  Whole numbers can be read as floating ones.
* A struct is a list of its fields in order.
* A null is written as an open list without items, ``09 ff``, which other readers take for
  an empty list.
* An empty map is read as an empty list where a list is declared, and the other way round.
* Of a map's repeated keys the last entry stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, VariantType, _parse_datatype_string

from pairflow.functions.payloads import decode

NULL = b"\x09\xff"
BYTES, BYTE, BOOLEAN, INT, LONG, FLOAT, DOUBLE, STRING, LIST, OPEN_LIST, MAP = range(11)
#: Bytes after the code byte of each fixed-size value.
WIDTHS = {BYTE: 1, BOOLEAN: 1, INT: 4, LONG: 8, FLOAT: 4, DOUBLE: 8}


# ------------------------------------------------------------------ encode

def _fixed(code: int, values: np.ndarray) -> pa.Array:
    """A payload of one size for each value: the code and the big-endian bytes."""
    width = values.dtype.itemsize
    out = np.empty((len(values), 1 + width), np.uint8)
    out[:, 0] = code
    out[:, 1:] = values.astype(values.dtype.newbyteorder(">")).view(np.uint8).reshape(len(values), width)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(1 + width), len(values), [None, pa.py_buffer(out)]).cast(pa.large_binary())


def _joined(*parts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary()))


def _counted(code: int, counts: np.ndarray, offsets: np.ndarray, items: pa.Array) -> pa.Array:
    lists = pa.LargeListArray.from_arrays(pa.array(offsets - offsets[0], pa.int64()), items.slice(offsets[0], offsets[-1] - offsets[0]))
    return _joined(_fixed(code, counts.astype(np.int32)), pc.binary_join(lists, pa.scalar(b"", pa.large_binary())))


def encode_array(values: pa.Array) -> pa.Array:
    """The payload of every value of an Arrow array; raises TypeError for a type without a form."""
    kind, n = values.type, len(values)
    if pa.types.is_null(kind):
        return pa.array([NULL] * n, pa.large_binary())
    valid = values.is_valid()
    if pa.types.is_boolean(kind):
        found = _fixed(BOOLEAN, values.fill_null(False).cast(pa.uint8()).to_numpy(zero_copy_only=False))
    elif pa.types.is_integer(kind):
        numbers = values.fill_null(0).cast(pa.int64()).to_numpy(zero_copy_only=False)
        narrow = numbers.astype(np.int32)
        fits = pa.array(narrow == numbers)
        found = pc.if_else(fits, _fixed(INT, narrow), _fixed(LONG, numbers))
    elif pa.types.is_floating(kind):
        found = _fixed(DOUBLE, values.cast(pa.float64()).fill_null(0.0).to_numpy(zero_copy_only=False))
    elif pa.types.is_string(kind) or pa.types.is_large_string(kind) or pa.types.is_binary(kind) or pa.types.is_large_binary(kind):
        code = STRING if "string" in str(kind) else BYTES
        raw = values.fill_null(b"" if code == BYTES else "").cast(pa.large_binary())
        found = _joined(_fixed(code, pc.binary_length(raw).to_numpy(zero_copy_only=False).astype(np.int32)), raw)
    elif pa.types.is_struct(kind):
        fields = [encode_array(values.field(i)) for i in range(kind.num_fields)]
        found = _joined(_fixed(LIST, np.full(n, kind.num_fields, np.int32)), *fields)
    elif pa.types.is_list(kind) or pa.types.is_large_list(kind) or pa.types.is_map(kind):
        offsets = values.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
        counts = np.where(valid.to_numpy(zero_copy_only=False), np.diff(offsets), 0)
        items = _joined(encode_array(values.keys), encode_array(values.items)) if pa.types.is_map(kind) else encode_array(values.values)
        found = _counted(MAP if pa.types.is_map(kind) else LIST, counts, offsets, items) if n else pa.array([], pa.large_binary())
    else:
        raise TypeError(f"no typed-bytes form for {kind}")
    return pc.if_else(valid, found, pa.scalar(NULL, pa.large_binary()))


# ------------------------------------------------------------------ decode

class Payloads:
    """The bytes of a column of payloads, and which of them have turned out faulty."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        self.borders = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        self.data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        self.padded = np.append(self.data[:self.borders[-1]], np.zeros(9, np.uint8))  # a read at the end stays inside
        self.good = np.ones(len(column), bool)

    def check(self, rows: np.ndarray, fine: np.ndarray) -> None:
        self.good[rows[~fine]] = False

    def number(self, at: np.ndarray, kind: str) -> np.ndarray:
        """The big-endian number at each place."""
        at = np.minimum(at, len(self.padded) - np.dtype(kind).itemsize)
        return self.padded[at[:, None] + np.arange(np.dtype(kind).itemsize)].reshape(-1).view(kind).astype(np.dtype(kind).newbyteorder("="))

    def counts(self, rows: np.ndarray, at: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The length at each place, checked against the bytes that are left."""
        n = self.number(at + 1, ">i4").astype(np.int64)
        fine = (n >= 0) & (at + 5 + n <= end)
        self.check(rows, fine)
        return np.where(fine, n, 0)


def _scalars(held: Payloads, rows: np.ndarray, at: np.ndarray, end: np.ndarray, kind: pa.DataType) -> tuple[np.ndarray, np.ndarray]:
    """Numbers or booleans at each place, and where they end."""
    code = held.padded[np.minimum(at, len(held.padded) - 1)]
    forms = [(BOOLEAN, ">u1")] if pa.types.is_boolean(kind) else [(BYTE, ">i1"), (INT, ">i4"), (LONG, ">i8")]
    if pa.types.is_floating(kind):
        forms += [(FLOAT, ">f4"), (DOUBLE, ">f8")]
    out, size, known = np.zeros(len(at), kind.to_pandas_dtype()), np.zeros(len(at), np.int64), np.zeros(len(at), bool)
    for form, layout in forms:
        own = np.flatnonzero(code == form)
        if len(own):
            found = held.number(at[own] + 1, layout)
            with np.errstate(over="ignore"):
                out[own] = found
            if pa.types.is_integer(kind):
                held.check(rows[own], out[own] == found)
            size[own], known[own] = WIDTHS[form] + 1, True
    held.check(rows, known & (at + size <= end))
    return out, at + size


def _read(held: Payloads, rows: np.ndarray, at: np.ndarray, kind: pa.DataType) -> tuple[pa.Array, np.ndarray]:
    """The value of type ``kind`` at each place of each payload, and where it ends."""
    end = held.borders[rows + 1]
    null = (held.number(at, ">u2") == 0x09FF) & (at + 2 <= end)
    if null.any():
        there = np.flatnonzero(~null)
        values, after = _read(held, rows[there], at[there], kind)
        place = np.full(len(at), -1)
        place[there] = np.arange(len(there))
        ends = at + 2
        ends[there] = after
        return values.take(pa.array(place, mask=null)), ends
    code = held.padded[np.minimum(at, len(held.padded) - 1)]
    if pa.types.is_boolean(kind) or pa.types.is_integer(kind) or pa.types.is_floating(kind):
        out, ends = _scalars(held, rows, at, end, kind)
        return pa.array(out, kind), ends
    if pa.types.is_string(kind) or pa.types.is_binary(kind):
        fine = (code == (STRING if pa.types.is_string(kind) else BYTES)) & (at + 5 <= end)
        held.check(rows, fine)
        size = np.where(fine, held.counts(rows, at, end), 0)
        start = np.minimum(at + 5, end)
        # The bytes between the values are values too, dropped by the step of two.
        borders = np.stack([start, start + size], 1).reshape(-1)
        raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), max(0, len(borders) - 1), [None, pa.py_buffer(borders), pa.py_buffer(held.data)])
        raw = raw.take(pa.array(np.arange(0, len(borders), 2))) if len(borders) else pa.array([], pa.large_binary())
        if pa.types.is_string(kind):
            try:
                raw = raw.cast(pa.large_string())
            except pa.ArrowInvalid:  # some text isn't UTF-8
                raw = pa.array([x.decode("utf-8", "replace") for x in raw.to_pylist()], pa.large_string())
        return raw.cast(kind), start + size
    if pa.types.is_struct(kind):
        fine = (code == LIST) & (held.counts(rows, at, end) == kind.num_fields)
        held.check(rows, fine)
        fields, at = [], at + 5
        for i in range(kind.num_fields):
            values, at = _read(held, rows, np.minimum(at, end), kind.field(i).type)
            fields.append(values)
        return pa.StructArray.from_arrays(fields, fields=list(kind)), at
    item = pa.struct([("key", kind.key_type), ("value", kind.item_type)]) if pa.types.is_map(kind) else kind.value_type
    return _read_items(held, rows, at, end, code, kind, item)


def _read_items(held: Payloads, rows: np.ndarray, at: np.ndarray, end: np.ndarray, code: np.ndarray, kind: pa.DataType, item: pa.DataType) -> tuple[pa.Array, np.ndarray]:
    """Lists and maps: the n-th items of all of them are read together."""
    is_map, is_open = pa.types.is_map(kind), code == OPEN_LIST
    counts, told = np.zeros(len(at), np.int64), np.flatnonzero(~is_open)
    counts[told] = held.counts(rows[told], at[told], end[told])
    own = code == MAP if is_map else (code == LIST) | is_open
    held.check(rows, own | (np.isin(code, (LIST, MAP)) & (counts == 0)))
    counts = np.where(own & held.good[rows], counts, 0)
    at = np.minimum(np.where(is_open, at + 1, at + 5), end)
    parts, owners, step = [], [], 0
    left = np.flatnonzero((counts > 0) | (is_open & own))
    while len(left):
        closed = is_open[left] & (held.padded[at[left]] == 255) & (at[left] < end[left])
        at[left[closed]] += 1
        left = left[~closed & held.good[rows[left]]]
        if not len(left):
            break
        if is_map:
            keys, after = _read(held, rows[left], at[left], kind.key_type)
            values, after = _read(held, rows[left], np.minimum(after, end[left]), kind.item_type)
            parts.append(pa.StructArray.from_arrays([keys, values], fields=list(item)))
        else:
            values, after = _read(held, rows[left], at[left], item)
            parts.append(values)
        at[left] = np.minimum(after, end[left])
        owners.append(left)
        step += 1
        left = left[is_open[left] | (counts[left] > step)]
    owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
    order = np.argsort(owner, kind="stable")
    items = pa.concat_arrays(parts).take(pa.array(order)) if parts else pa.array([], item)
    owner = owner[order]
    if is_map and len(items):
        last = _last_of_key(owner, items.field("key"))
        items, owner = items.filter(pa.array(last)), owner[last]
    offsets = pa.array(np.searchsorted(owner, np.arange(len(rows) + 1)), pa.int32())
    if is_map:
        return pa.MapArray.from_arrays(offsets, items.field("key"), items.field("value"), kind), at
    return pa.ListArray.from_arrays(offsets, items, kind), at


def _last_of_key(owner: np.ndarray, keys: pa.Array) -> np.ndarray:
    """Whether each entry is the last one of its key in its map.  Keys are compared by their payloads."""
    key = encode_array(keys).dictionary_encode().indices.to_numpy()
    order = np.lexsort((np.arange(len(key)), key, owner))
    last = np.ones(len(key), bool)
    last[order[:-1]] = (owner[order[1:]] != owner[order[:-1]]) | (key[order[1:]] != key[order[:-1]])
    return last


def decode_array(payloads: pa.Array, kind: pa.DataType) -> tuple[pa.Array, np.ndarray]:
    """The values of payloads of one type, null where there is none, and which payloads were faulty."""
    held, rows = Payloads(payloads), np.arange(len(payloads))
    absent = payloads.is_null().to_numpy(zero_copy_only=False)
    values, ends = _read(held, rows, held.borders[:-1].copy(), kind)
    held.good &= ends == held.borders[1:]
    faulty = ~held.good & ~absent
    empty = ~held.good | absent
    return (values.take(pa.array(rows, mask=empty)) if empty.any() else values), faulty


# ------------------------------------------------------------------ columns

def _type(kind: DataType | str) -> DataType:
    return _parse_datatype_string(kind) if isinstance(kind, str) else kind


def encode_column(column: Column | str) -> Column:
    """Typed-bytes payloads of a column of any type made of booleans, numbers, strings, bytes, lists, maps and structs."""
    return F.arrow_udf(lambda values: encode_array(values).cast(pa.binary()), "binary")(F.col(column) if isinstance(column, str) else column)


def decode_column(column: Column | str, kind: DataType | str, strict: bool = True) -> Column:
    """Payloads as values of a declared type.

    A payload that is malformed or of another type fails the query, or is null if not
    ``strict``.  ``VariantType`` takes payloads of mixed types, as parsed canonical JSON.
    """
    column, kind = F.col(column) if isinstance(column, str) else column, _type(kind)
    if isinstance(kind, VariantType):
        text = decode(column, "text")["text"]
        return F.when(column.isNull(), None).otherwise(F.parse_json(F.coalesce(text, F.raise_error("malformed payload")) if strict else text))
    arrow = to_arrow_type(kind)

    def run(payloads: pa.Array) -> pa.Array:
        values, faulty = decode_array(payloads, arrow)
        if strict and faulty.any():
            raise ValueError(f"not a payload of type {arrow}: {payloads[int(np.argmax(faulty))].as_py()[:40].hex()}")
        return values

    return F.arrow_udf(run, kind)(column)
