"""Whole columns coded as typed bytes, against the codec for single values and by round trips."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairflow.functions import columnar

TEXT = st.text(st.characters(codec="utf-8"), max_size=6)
LEAVES = [(pa.int64(), st.integers(-2**63, 2**63 - 1)), (pa.int32(), st.integers(-2**31, 2**31 - 1)), (pa.float64(), st.floats()),
          (pa.bool_(), st.booleans()), (pa.string(), TEXT), (pa.binary(), st.binary(max_size=5))]


def nested(of):
    kind, values = of
    return st.sampled_from([
        (pa.list_(kind), st.lists(values | st.none(), max_size=4)),
        (pa.struct([("a", kind), ("b", pa.string())]), st.fixed_dictionaries({"a": values | st.none(), "b": TEXT | st.none()})),
        (pa.map_(pa.string(), kind), st.dictionaries(TEXT, values | st.none(), max_size=4).map(lambda d: list(d.items())))])


@settings(max_examples=300, deadline=None)
@given(st.data())
def test_any_column_survives(data):
    kind, values = data.draw(st.recursive(st.sampled_from(LEAVES), lambda inner: inner.flatmap(nested), max_leaves=3))
    column = pa.array(data.draw(st.lists(values | st.none(), max_size=8)), kind)
    back, faulty = columnar.decode_array(columnar.encode_array(column), kind)
    assert not faulty.any() and repr(back.to_pylist()) == repr(column.to_pylist())
    cut = column.slice(min(2, len(column)))
    assert columnar.encode_array(cut).equals(columnar.encode_array(column).slice(min(2, len(column))))


def test_forms_of_other_writers():
    hexes = ["0104", "0300000004", "040000000000000004", "0500000000", "08000000010300000001", "0a00000000", "0903000000010300000002ff", "090300000001", "", "03000000", "ff", "0800000002ff"]
    column = pa.array([bytes.fromhex(x) for x in hexes] + [None])
    whole, faulty = columnar.decode_array(column, pa.int32())
    assert whole.to_pylist() == [4, 4, 4] + [None] * 10 and faulty.tolist() == [False] * 3 + [True] * 9 + [False]
    lists, faulty = columnar.decode_array(column, pa.list_(pa.int64()))
    assert lists.to_pylist() == [None] * 4 + [[1], [], [1, 2]] + [None] * 6 and faulty.tolist() == [True] * 4 + [False] * 3 + [True] * 5 + [False]
    assert columnar.decode_array(pa.array([bytes.fromhex("040000000100000000")]), pa.int32())[1].all()
    twice = bytes.fromhex("0a000000030700000001610300000001070000000162030000000207000000016103000000ff")
    assert columnar.decode_array(pa.array([twice]), pa.map_(pa.string(), pa.int32()))[0].to_pylist() == [[("b", 2), ("a", 255)]]


def test_columns_in_spark(spark):
    rows = spark.createDataFrame([(1, [("a", -0.0, {3: True})], None), (2, [], "Null"), (3, None, "")],
                                 "id long, items array<struct<name:string,x:double,m:map<int,boolean>>>, note string")
    coded = rows.select("id", columnar.encode_column("items").alias("items"), columnar.encode_column("note").alias("note"))
    back = coded.select("id", columnar.decode_column("items", rows.schema["items"].dataType).alias("items"), columnar.decode_column("note", "string").alias("note"))
    assert back.orderBy("id").collect() == rows.orderBy("id").collect() and math.copysign(1, back.orderBy("id").first().items[0].x) == -1
    mixed = coded.select(F.to_json(columnar.decode_column("note", "variant")).alias("j")).collect()
    assert {r.j for r in mixed} == {"[]", '"Null"', '""'}
    assert coded.select(columnar.decode_column("note", "int", strict=False).alias("n")).where("n is not null").count() == 0
    with pytest.raises(Exception, match="not a payload"):
        coded.select(columnar.decode_column("note", "int")).collect()
