"""Column functions over typed-bytes payload columns.

Decoding is recursive, so it runs as an Arrow-batched Python UDF that returns
only the fields a plan asks for.  Everything that is not recursive (hex of raw
bytes, first code byte, length checks, encoding of string lists, ints and
string maps) is a plain Spark expression and stays inside whole-stage codegen.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from json.encoder import encode_basestring

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pairflow.functions import typedbytes as tb

# Field name -> (Spark DDL type, Arrow type).
FIELDS = {
    "code": ("int", pa.int32()),
    "kind": ("string", pa.string()),
    "text": ("string", pa.string()),
    "fault": ("string", pa.string()),
    "type": ("string", pa.string()),
    "ival": ("bigint", pa.int64()),
    "dval": ("double", pa.float64()),
    "dvals": ("array<double>", pa.list_(pa.float64())),
    "ivals": ("array<bigint>", pa.list_(pa.int64())),
    "smap": ("map<string,bigint>", pa.map_(pa.string(), pa.int64())),
    "n_items": ("int", pa.int32()),
    "str": ("string", pa.string()),
    "item_texts": ("array<string>", pa.list_(pa.string())),
}


def describe(payload: bytes | None, fields: tuple[str, ...]) -> dict:
    """The requested fields of one payload; every field but ``code`` and
    ``fault`` is null when the payload is malformed."""
    out = dict.fromkeys(fields)
    if payload is None:
        return out
    if payload:
        out["code"] = payload[0]
    try:
        node = tb.parse(payload)
    except tb.Malformed as exc:
        out["fault"] = exc.fault
        return out
    if "kind" in out:
        out["kind"] = node.kind
    if "text" in out:
        out["text"] = tb.canonical_text(node)
    if "type" in out:
        t = tb.type_of(node)
        out["type"] = tb.CONFLICT if t == tb.CONFLICT else tb.type_name(t)
    kind = node.kind
    if kind == "string" and "str" in out:
        out["str"] = node.value
    if kind == "int":
        if "ival" in out:
            out["ival"] = node.value
    if kind in ("int", "double") and "dval" in out:
        out["dval"] = float(node.value)
    if kind == "list":
        if "dvals" in out:
            out["dvals"] = tb.numeric_leaves(node)
        if "ivals" in out and all(x.kind == "int" for x in node.value):
            out["ivals"] = [x.value for x in node.value]
    if kind == "map":
        if "ivals" in out and not node.value and node.code == tb.MAP:
            out["ivals"] = []
        if "smap" in out and all(
                k.kind == "string" and v.kind == "int" for k, v in node.value):
            out["smap"] = list(_last_by_key(node).items())
    if kind == "list" and "item_texts" in out:
        out["item_texts"] = [tb.canonical_text(x) for x in node.value]
    if kind in ("list", "map") and "n_items" in out:
        out["n_items"] = len(node.value)
    return out


def _last_by_key(node: tb.Node) -> dict:
    """Map entries keyed by the decoded string key, the last entry winning."""
    return {k.value: v.value for k, v in node.value}


def payload_info(col: Column | str, *fields: str) -> Column:
    """Struct column with the chosen fields of each payload of ``col``.

    Fields: code (first byte), kind, text (canonical JSON), fault (first fault
    or null), type (Spark type name, ``?`` on a conflict inside the value),
    ival (int kinds), dval (int and double kinds as double), dvals (list
    leaves as doubles when all int or all double), ivals (list of int items;
    the empty map counts as an empty list), smap (string-to-int map, last
    entry wins) and n_items (stored items or entries of a list or map).
    """
    unknown = set(fields) - set(FIELDS)
    if unknown:
        raise ValueError(f"unknown payload fields: {sorted(unknown)}")
    names = tuple(fields)
    ddl = ", ".join(f"{n} {FIELDS[n][0]}" for n in names)
    arrow_types = [FIELDS[n][1] for n in names]

    def decode_batch(payloads: pa.Array) -> pa.Array:
        rows = [describe(p, names) for p in payloads.to_pylist()]
        arrays = [pa.array([r[n] for r in rows], type=t) for n, t in zip(names, arrow_types)]
        return pa.StructArray.from_arrays(arrays, names=list(names))

    udf = F.arrow_udf(decode_batch, ddl)
    return udf(F.col(col) if isinstance(col, str) else col)


def decode(col: Column | str, *fields: str) -> Column:
    """Like :func:`payload_info`, with well-formed strings and 32/64-bit ints
    (most keys and values) decoded by Spark expressions; only the remaining
    payloads cross to Python.  ``str`` is the decoded text of a string."""
    c = F.col(col) if isinstance(col, str) else col
    n = F.length(c)
    code = first_code(c)
    len32 = F.conv(F.hex(F.substring(c, 2, 4)), 16, 10).cast("bigint")
    is_str = (code == tb.STRING) & (n >= 5) & (len32 == n - 5)
    is_i32 = (code == tb.INT) & (n == 5)
    is_i64 = (code == tb.LONG) & (n == 9)
    simple = F.coalesce(is_str | is_i32 | is_i64, F.lit(False))
    s = _utf8(F.substring(c, 6, 2**31 - 1))
    i32 = F.when(len32 >= 2**31, len32 - 2**32).otherwise(len32)
    i64 = F.conv(F.hex(F.substring(c, 2, 8)), 16, -10).cast("bigint")
    ival = F.when(is_i32, i32).when(is_i64, i64)
    jvm = {
        "code": code,
        "kind": F.when(is_str, F.lit("string")).otherwise(F.lit("int")),
        "text": F.when(is_str, _json_string(s)).otherwise(ival.cast("string")),
        "fault": F.lit(None).cast("string"),
        "type": F.when(is_str, F.lit("string")).when(is_i32, F.lit("int")).otherwise(F.lit("bigint")),
        "ival": ival,
        "dval": ival.cast("double"),
        "str": F.when(is_str, s),
    }
    py = payload_info(F.when(simple, F.lit(None).cast("binary")).otherwise(c), *fields)
    parts = []
    for f in fields:
        j = jvm.get(f, F.lit(None))
        parts.append(F.when(simple, j.cast(FIELDS[f][0])).otherwise(py[f]).alias(f))
    return F.struct(*parts)


#: What Spark's JSON writes in capitals and Python's doesn't.
_CONTROL = re.compile(r"(\\\\)|(\\u00[01][a-f])")


def _string_text(s: str) -> str:
    """The JSON string literal of a text, as Spark writes it."""
    text = encode_basestring(s)
    if "\\u00" in text:
        text = _CONTROL.sub(lambda m: m[1] or "\\u" + m[2][2:].upper(), text)
    return text


def kind_and_text(payload: bytes | None) -> tuple[str | None, str | None]:
    """Kind and canonical text of one payload, nulls when it is malformed."""
    if not payload:
        return None, None
    code, n = payload[0], len(payload)
    if code == tb.STRING and n >= 5 and int.from_bytes(payload[1:5], "big") == n - 5:
        return "string", _string_text(payload[5:].decode("utf-8", errors="replace"))
    if (code == tb.INT and n == 5) or (code == tb.LONG and n == 9):
        return "int", str(int.from_bytes(payload[1:], "big", signed=True))
    try:
        node = tb.parse(payload)
    except tb.Malformed:
        return None, None
    return node.kind, tb.canonical_text(node)


def summaries(payloads: Sequence[bytes | None]) -> dict[str, pa.Array]:
    """``code``, ``kind`` and ``text`` of payloads held in Python, equal to those of :func:`decode`."""
    kinds, texts = zip(*map(kind_and_text, payloads)) if payloads else ((), ())
    return {"code": pa.array([p[0] if p else None for p in payloads], pa.int32()),
            "kind": pa.array(kinds, pa.string()), "text": pa.array(texts, pa.string())}


def is_string_payload(col: Column | str) -> Column:
    """True for a well-formed string payload: code 07 and a length that
    accounts for exactly the remaining bytes."""
    c = F.col(col) if isinstance(col, str) else col
    n = F.length(c)
    len32 = F.conv(F.hex(F.substring(c, 2, 4)), 16, 10).cast("bigint")
    return F.coalesce((first_code(c) == tb.STRING) & (n >= 5) & (len32 == n - 5), F.lit(False))


def string_payload(col: Column | str) -> Column:
    """The decoded text of a well-formed string payload, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_string_payload(c), _utf8(F.substring(c, 6, 2**31 - 1)))


def _utf8(data: Column) -> Column:
    """Bytes as text, broken sequences replaced by U+FFFD as in the Python path."""
    return F.make_valid_utf8(data.cast("string"))


def _json_string(s: Column) -> Column:
    """The JSON string literal of a text, quotes included."""
    listed = F.to_json(F.array(s))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


# ------------------------------------------------------------ JVM-side helpers

def payload_hex(col: Column | str) -> Column:
    """Lower-case hex of the raw payload bytes."""
    return F.lower(F.hex(F.col(col) if isinstance(col, str) else col))


def first_code(col: Column | str) -> Column:
    """First byte as an unsigned number, null for an empty payload."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) > 0, F.conv(F.hex(F.substring(c, 1, 1)), 16, 10).cast("int"))


def int32_be(n: Column) -> Column:
    """4-byte big-endian two's complement bytes of an integer column."""
    return F.unhex(F.substring(F.lpad(F.hex(n.cast("bigint")), 16, "0"), 9, 8))


def int64_be(n: Column) -> Column:
    """8-byte big-endian two's complement bytes of an integer column."""
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def _code(code: int) -> Column:
    return F.unhex(F.lit(f"{code:02x}"))


def encode_string(s: Column) -> Column:
    """Code 07, the UTF-8 length and the bytes."""
    raw = F.encode(s, "UTF-8")
    return F.concat(_code(tb.STRING), int32_be(F.length(raw)), raw)


def encode_int(n: Column) -> Column:
    """Code 03 with 4 bytes when the value fits 32 bits, else code 04."""
    n = n.cast("bigint")
    fits = n.between(-2**31, 2**31 - 1)
    return F.when(fits, F.concat(_code(tb.INT), int32_be(n))).otherwise(
        F.concat(_code(tb.LONG), int64_be(n)))


def encode_int32(n: Column) -> Column:
    """Code 03 and the 4-byte big-endian value."""
    return F.concat(_code(tb.INT), int32_be(n))


def encode_string_list(arr: Column) -> Column:
    """Code 08, the item count and each item as a string payload."""
    items = F.aggregate(arr, F.lit(b"").cast("binary"),
                        lambda acc, s: F.concat(acc, encode_string(s)))
    return F.concat(_code(tb.VECTOR), int32_be(F.size(arr)), items)


def encode_string_map(m: Column) -> Column:
    """Code 0a, the entry count and each key and value as string payloads."""
    entries = F.map_entries(m)
    body = F.aggregate(entries, F.lit(b"").cast("binary"),
                       lambda acc, e: F.concat(acc, encode_string(e["key"]),
                                               encode_string(e["value"])))
    return F.concat(_code(tb.MAP), int32_be(F.size(entries)), body)
