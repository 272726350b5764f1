"""Jobs over orders, their lines and the events of users."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairflow.operators import jobs, pairs
from pairflow.operators.pairs import Count
from pairflow.session import fresh_path, read_table


# ------------------------------------------------------------------ nested records

def customer_history(spark: SparkSession, orders_path: str, output_path: str) -> DataFrame:
    """One nested record per customer, published as SequenceFiles and read back from them.

    The mapper emits ``(customer, order)``; the reducer gathers a customer's orders by key
    and counts them per year.  Customers are the bound of a record: one customer's orders
    must fit into one row.
    """
    placed = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', cast(o_orderdate AS TIMESTAMP_NTZ))")
    order = F.struct(F.col("o_orderkey").cast("long").alias("orderkey"), F.col("o_orderstatus").alias("status"),
                     F.col("o_totalprice").cast("double").alias("price"), placed.alias("placed_us"),
                     F.year("o_orderdate").alias("year"), (F.col("o_orderpriority") == "1-URGENT").alias("urgent"))
    key = F.col("o_custkey").cast("long").alias("key")
    mapper = lambda df: F.when(F.col("o_custkey").isNotNull(), F.array(F.struct(key, order.alias("value"))))
    held = F.array_sort(F.collect_list("value"))
    years = F.filter(F.transform(held, lambda o: o["year"]), lambda y: y.isNotNull())
    per_year = F.map_from_entries(F.transform(F.array_distinct(years), lambda y: F.struct(y, F.size(F.filter(years, lambda x: x == y)).cast("long"))))
    record = F.struct(F.transform(held, lambda o: o.dropFields("year", "urgent")).alias("orders"), per_year.alias("per_year"),
                      F.exists(held, lambda o: F.coalesce(o["urgent"], F.lit(False))).alias("urgent"))
    done = jobs.run_job(spark, "customer history", orders_path, output_path, mapper, [record.alias("value")], output_format=jobs.SEQUENCE_FILES)
    return done.output.select(F.col("key").alias("custkey"), "value.*")


def customer_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer's orders as one nested record, published as SequenceFiles and loaded as typed columns."""
    return customer_history(spark, f"{base_dir.rstrip('/')}/orders.parquet", fresh_path(spark, "customer_history"))


# ------------------------------------------------------------------ orders with their lines

LINE = "key long, value struct<custkey:long,price:double,discount:double,is_order:boolean>"


def read_line(row: dict):
    """Mapper: one pair per order line."""
    yield Count("read", group="lines")
    yield row["l_orderkey"], {"price": row["l_extendedprice"], "discount": row["l_discount"], "is_order": False}


def order_revenue(key: int, values):
    """Reducer: revenue of an order from its lines; fails if the order or a price is missing."""
    order, lines, revenue, complete = None, 0, 0.0, True
    for v in values:
        if v["is_order"]:
            order = v
        else:
            lines += 1
            complete = complete and v["price"] is not None and v["discount"] is not None
            revenue += v["price"] * (1 - v["discount"]) if complete else 0
    fault = "missing_order" if order is None else None if complete else "missing_value"
    yield Count(fault or "good", group="orders")
    if fault:
        raise ValueError(fault)
    yield key, order["custkey"], lines, revenue


class Revenue(NamedTuple):
    """Revenue of good orders, all input rows of the others with their fault, and the job's counters."""

    orders: DataFrame
    quarantine: DataFrame
    counters: DataFrame


def revenue_of_orders(orders: DataFrame, lines: DataFrame, output_path: str) -> Revenue:
    """Join orders with their lines in one reducer; everything is published below ``output_path``."""
    read = pairs.finished(pairs.flat_map(lines.select("l_orderkey", "l_extendedprice", "l_discount"), read_line, LINE, counting=True), f"{output_path}/lines")
    order = F.struct(F.col("o_custkey").cast("long").alias("custkey"), F.lit(None).cast("double").alias("price"), F.lit(None).cast("double").alias("discount"), F.lit(True).alias("is_order"))
    both = read.rows.union(orders.select(F.col("o_orderkey").cast("long").alias("key"), order.alias("value")))
    reduced = pairs.finished(pairs.reduce_groups(both, order_revenue, "orderkey long, custkey long, lines long, revenue double", on_error="quarantine", counting=True), f"{output_path}/reduced")
    spark = orders.sparkSession
    jobs.publish(reduced.rows, f"{output_path}/orders", name="order revenue")
    # A failed group may be larger than memory, so its rows are found again by their key.
    failed = reduced.failed.select(F.col("_key").alias("key"), F.col("_error").alias("fault"))
    jobs.publish(both.join(failed, "key"), f"{output_path}/quarantine", name="order revenue: quarantine")
    jobs.publish(read.counters.union(reduced.counters), f"{output_path}/counters")
    return Revenue(*(spark.read.parquet(f"{output_path}/{name}") for name in ("orders", "quarantine", "counters")))


def order_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of every order; orders the reducer failed on come with their fault."""
    done = revenue_of_orders(read_table(spark, base_dir, "orders"), read_table(spark, base_dir, "lineitem"), fresh_path(spark, "order_revenue"))
    faulty = done.quarantine.groupBy("key", "fault").agg(F.count_if(~F.col("value.is_order")).alias("lines"))
    return done.orders.withColumn("fault", F.lit(None).cast("string")).unionByName(
        faulty.select(F.col("key").alias("orderkey"), F.lit(None).cast("long").alias("custkey"), "lines", F.lit(None).cast("double").alias("revenue"), "fault"))


ORDER_REVENUE_SQL = """
WITH l AS (SELECT l_orderkey AS k, count(*) AS lines, sum(l_extendedprice * (1 - l_discount)) AS revenue,
                  count(*) FILTER (l_extendedprice IS NULL OR l_discount IS NULL) AS bad FROM lineitem GROUP BY 1),
     b AS (SELECT coalesce(o_orderkey, k) AS orderkey, o_custkey, coalesce(lines, 0) AS lines, coalesce(revenue, 0) AS revenue,
                  CASE WHEN o_orderkey IS NULL THEN 'missing_order' WHEN bad > 0 THEN 'missing_value' END AS fault
           FROM orders FULL JOIN l ON o_orderkey = k)
SELECT orderkey, CASE WHEN fault IS NULL THEN o_custkey END AS custkey, lines, CASE WHEN fault IS NULL THEN revenue END AS revenue, fault FROM b
"""


# ------------------------------------------------------------------ sessions

def sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's events split where more than ``gap_minutes`` pass, with the path taken in each session.

    Rows equal in every column count once.  A session's events must fit into one row.
    """
    order = Window.partitionBy("user_id").orderBy("ts", "event_id", F.col("event_type").asc_nulls_last())
    before = F.lag("ts").over(order)
    new = F.coalesce(F.col("ts") > before + F.expr(f"interval {gap_minutes} minutes"), F.lit(True)).cast("long")
    held = (events.where("user_id is not null and ts is not null").distinct()
            .withColumn("new", new).withColumn("session", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    step = F.struct("ts", "event_id", F.col("event_type").isNull().alias("last"), "event_type")
    return held.groupBy("user_id", "session").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        F.transform(F.array_sort(F.collect_list(step)), lambda e: e["event_type"]).alias("path"),
        F.sum(F.coalesce("value", F.lit(0.0))).alias("value")).drop("session")


def event_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's sessions, with the types of their events in order."""
    return sessions(read_table(spark, base_dir, "events"))


EVENT_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
     n AS (SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true)::INT AS new FROM e),
     s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM n)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, list(event_type ORDER BY ts, event_id, event_type NULLS LAST) AS path,
       sum(coalesce(value, 0)) AS value FROM s GROUP BY user_id, session
"""


# ------------------------------------------------------------------ parts bought together

def part_pairs(lines: DataFrame, least_orders: int = 2) -> DataFrame:
    """Parts that share at least ``least_orders`` orders, and how much more often than chance.

    The pairs are made inside each order.  An order's parts are few next to the table; the
    work grows with the square of the longest order, not of the most frequent part.
    """
    held = lines.where("l_orderkey is not null and l_partkey is not null").select("l_orderkey", "l_partkey").distinct()
    orders = held.select("l_orderkey").distinct().count()
    of_part = held.groupBy("l_partkey").agg(F.count("*").alias("n"))
    basket = held.groupBy("l_orderkey").agg(F.array_sort(F.collect_list("l_partkey")).alias("p"))
    first = basket.select("p", F.posexplode("p").alias("at", "part_a"))
    pairs = first.select("part_a", F.explode(F.slice("p", F.col("at") + 2, F.size("p"))).alias("part_b"))
    often = pairs.groupBy("part_a", "part_b").agg(F.count("*").alias("orders")).where(F.col("orders") >= least_orders)
    a, b = (of_part.select(F.col("l_partkey").alias(f"part_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    lift = F.col("orders").cast("double") * orders / (F.col("n_a").cast("double") * F.col("n_b"))
    return often.join(a, "part_a").join(b, "part_b").select("part_a", "part_b", "orders", lift.alias("lift"))


def part_pairs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of parts for bundles, from all order lines."""
    return part_pairs(read_table(spark, base_dir, "lineitem"))


PART_PAIRS_SQL = """
WITH l AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL AND l_orderkey IS NOT NULL),
     n AS (SELECT p, count(*) AS n FROM l GROUP BY p),
     c AS (SELECT a.p AS part_a, b.p AS part_b, count(*) AS orders FROM l a JOIN l b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT part_a, part_b, orders, orders::DOUBLE * (SELECT count(DISTINCT o) FROM l) / (x.n::DOUBLE * y.n) AS lift
FROM c JOIN n x ON x.p = part_a JOIN n y ON y.p = part_b
"""
