"""Jobs over orders and events against plain Python, on made-up rows."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pairflow.operators import jobs
from pairflow.plans import sales
from pairflow.sources import seqfile

ORDERS = "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string"


def test_jobs_chain_through_typed_sequence_files(spark, tmp_path):
    pairs = spark.createDataFrame([("a", 10), ("b", 7), ("c", 15), ("d", 11)], "key string, value int").repartition(3)
    first, total = str(tmp_path / "first"), str(tmp_path / "total")
    seqfile.write_columns(pairs, first)
    assert (tmp_path / "first" / "_SUCCESS").exists() and not (tmp_path / "first" / "_temporary").exists()
    assert sorted(map(tuple, seqfile.read_pairs(spark, first, schema="key string, value int").collect())) == [("a", 10), ("b", 7), ("c", 15), ("d", 11)]
    assert {r[0] for r in seqfile.read_pairs(spark, first, schema="key string").collect()} == set("abcd")
    mapper = lambda df: F.array(F.struct(F.lit("count").alias("key"), F.col("value")))
    done = jobs.run_job(spark, "total", first, total, mapper, [F.sum("value").alias("value")], input_format=jobs.SEQUENCE_FILES,
                        input_schema="key string, value int", output_format=jobs.SEQUENCE_FILES)
    assert [tuple(r) for r in done.output.collect()] == [("count", 43)]
    with pytest.raises(FileExistsError):
        seqfile.write_columns(pairs, first)
    with pytest.raises(TypeError, match="timestamp"):
        seqfile.write_columns(pairs.withColumn("value", F.current_timestamp()), str(tmp_path / "never"))
    with pytest.raises(Exception, match="isn't int32"):
        seqfile.read_pairs(spark, first, schema="key int").collect()


def test_failed_write_leaves_no_part_file(spark, tmp_path):
    broken = spark.range(100).repartition(4).select(F.col("id").alias("key"), F.when(F.col("id") == 77, F.raise_error("made up")).otherwise("x").alias("value"))
    with pytest.raises(Exception, match="made up"):
        seqfile.write_columns(broken, str(tmp_path / "out"))
    # A task that still runs when the job is given up may leave its staged file.
    assert not [p for p in tmp_path.rglob("*") if p.is_file() and "_temporary" not in p.parts]


def test_customer_history(spark, tables):
    day = dt.datetime(1995, 3, 4, 5, 6, 7, 89)
    rows = [(1, 7, "O", 1.5, day, "1-URGENT"), (3, 7, None, math.nan, None, None), (2, 7, "", -0.0, day.replace(year=1996), "2-HIGH"),
            (4, None, "O", 1.0, day, "1-URGENT"), (5, 8, "Null", None, None, " 1-URGENT")]
    found = {r.custkey: r for r in sales.customer_history_job(spark, tables(orders=(rows, ORDERS))).collect()}
    micros = lambda d: (d - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    assert set(found) == {7, 8}
    assert repr([tuple(o) for o in found[7].orders]) == repr([(1, "O", 1.5, micros(day)), (2, "", -0.0, micros(day.replace(year=1996))), (3, None, math.nan, None)])
    assert found[7].per_year == Counter({1995: 1, 1996: 1}) and found[7].urgent
    assert found[8].orders[0].status == "Null" and found[8].per_year == {} and found[8].urgent is False


def test_failed_groups_and_counters(spark, tables, tmp_path):
    orders = [(i, i % 7, "O", 1.0, None, None) for i in range(0, 300) if i % 10]
    lines = [(i, 10.0, None if i % 9 == 1 and n == 1 else 0.5) for i in range(280) for n in range(i % 4)]
    base = tables(orders=(orders, ORDERS), lineitem=(lines, "l_orderkey long, l_extendedprice double, l_discount double"))
    per = Counter(i for i, *_ in lines)
    expected = []
    for i in sorted({o[0] for o in orders} | set(per)):
        fault = "missing_order" if i % 10 == 0 else "missing_value" if any(k == i and d is None for k, _, d in lines) else None
        expected.append((i, None if fault else i % 7, per[i], None if fault else 5.0 * per[i], fault))
    assert sorted(map(tuple, sales.order_revenue_job(spark, base).collect())) == expected
    done = sales.revenue_of_orders(spark.read.parquet(f"{base}/orders.parquet"), spark.read.parquet(f"{base}/lineitem.parquet"), str(tmp_path / "out"))
    faults = Counter(e[4] or "good" for e in expected)
    assert {(r.counter_group, r.name): r.value for r in done.counters.collect()} == {("lines", "read"): len(lines)} | {("orders", k): n for k, n in faults.items()}
    assert done.quarantine.where("not value.is_order").count() == sum(e[2] for e in expected if e[4])
