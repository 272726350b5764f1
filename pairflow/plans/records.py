"""Jobs over key/value records read from typed-bytes SequenceFiles.

Input is a record table: ``file_path``, ``record_pos`` (byte offset in that
file), and raw ``key_tb`` / ``value_tb`` payloads.  A record read twice (a
split read again) appears as identical rows, so every job first keeps one row
per ``(file_path, record_pos)``.  Catalyst prunes the payload columns a job
does not use before that shuffle.

Keys are grouped by kind plus canonical text: int32 5 and int64 5 are one
key, 0.0 and -0.0 are one key, all NaNs one key, and strings compare exactly.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pairflow.functions import typedbytes as tb
from pairflow.functions.payloads import decode, is_string_payload, payload_hex, string_payload
from pairflow.operators import jobs
from pairflow.operators import pairs as pairops
from pairflow.operators.pairs import ERROR, STATUS, split_status, with_positions
from pairflow.operators.sketches import heavy_hitters
from pairflow.session import fresh_path, read_table
from pairflow.sources.tables import read_table as read_table_as
from pairflow.sources.tables import write_table

SUM_SCHEMA = "key_kind string, key_text string, total decimal(38,0), n bigint"
COUNT_SCHEMA = "key_kind string, key_text string, n bigint"


def records_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tb_records")


RECORD_KEY = ["file_path", "record_pos"]


def distinct_records(records: DataFrame, *cols: str) -> DataFrame:
    """One row per (file_path, record_pos) with the chosen payload columns
    (all columns when none are named).

    Copies of a record are identical, so any one may be kept.  Rows are
    hash-partitioned by the record key and sorted inside each partition, and
    the copies, now adjacent, collapse there: copies are rare, so combining
    on the map side would sort every row for nothing, and keying a hash table
    on the payloads themselves would hash large binaries.  Only the named
    columns travel through the one shuffle.
    """
    keep = RECORD_KEY + [c for c in cols if c not in RECORD_KEY] if cols else records.columns
    return (records.select(*keep).repartition(*RECORD_KEY).sortWithinPartitions(*RECORD_KEY)
            .dropDuplicates(RECORD_KEY))


def dataset_of(path_col: str = "file_path"):
    """Directory part of a file path (``/`` for top-level files)."""
    d = F.regexp_extract(F.col(path_col), r"^(.*)/[^/]*$", 1)
    return F.when(d == "", F.lit("/")).otherwise(d)


# ------------------------------------------------------------------ sum / count

def key_sums(records: DataFrame) -> DataFrame:
    """Per key, exact sum and count of int values, plus skip counts.

    Records with a malformed key land in the row whose key is null.  The
    aggregation is partial on the map side, so a hot key costs one row per
    task in the shuffle.
    """
    d = distinct_records(records, "key_tb", "value_tb").select(
        decode("key_tb", "kind", "text").alias("k"),
        decode("value_tb", "kind", "ival").alias("v"))
    is_int = F.col("v.kind") == "int"
    return d.groupBy(F.col("k.kind").alias("key_kind"), F.col("k.text").alias("key_text")).agg(
        F.sum(F.when(is_int, F.col("v.ival").cast("decimal(38,0)"))).alias("total"),
        F.count(F.when(is_int, 1)).alias("n"),
        F.count(F.when(F.col("v.kind").isNull(), 1)).alias("bad_values"),
        F.count(F.when(F.col("v.kind").isNotNull() & ~is_int, 1)).alias("other_values"),
        F.count(F.lit(1)).alias("records"))


def sum_by_key(records: DataFrame, output_path: str, *, overwrite: bool = False,
               name: str = "sum_by_key") -> jobs.JobResult:
    """The classic job: map each record to (key, int value), sum per key, and
    publish the result directory.  Counters report skipped records."""
    agg = jobs.materialize(key_sums(records))
    result = (agg.where(F.col("key_kind").isNotNull() & (F.col("n") > 0))
              .select("key_kind", "key_text", F.col("total").cast("decimal(38,0)"), "n"))
    jobs.publish(result, output_path, overwrite=overwrite, name=name)
    valid = F.col("key_kind").isNotNull()
    counters = jobs.counters_from(
        agg, "records",
        read="records",
        skipped_bad_key=F.when(~valid, F.col("records")).otherwise(0),
        skipped_bad_value=F.when(valid, F.col("bad_values")).otherwise(0),
        skipped_not_int=F.when(valid, F.col("other_values")).otherwise(0),
        used=F.when(valid, F.col("n")).otherwise(0))
    spark = records.sparkSession
    return jobs.JobResult(output_path, jobs.read_output(spark, output_path, SUM_SCHEMA), counters)


def key_counts(records: DataFrame) -> DataFrame:
    """Records per key; malformed keys are one row with a null key."""
    d = distinct_records(records, "key_tb").select(decode("key_tb", "kind", "text").alias("k"))
    return d.groupBy(F.col("k.kind").alias("key_kind"), F.col("k.text").alias("key_text")).agg(
        F.count(F.lit(1)).alias("n"))


def count_by_key(records: DataFrame, output_path: str, *, overwrite: bool = False) -> jobs.JobResult:
    """Count records per key: the job that emits one per record and sums."""
    jobs.publish(key_counts(records), output_path, overwrite=overwrite, name="count_by_key")
    return jobs.JobResult(output_path,
                          jobs.read_output(records.sparkSession, output_path, COUNT_SCHEMA))


def sum_by_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum int values per key over every record and publish the result."""
    out = fresh_path(spark, "sum_by_key")
    return sum_by_key(records_table(spark, base_dir), out).output


def count_by_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count records per key over every dataset and publish the result."""
    out = fresh_path(spark, "count_by_key")
    return count_by_key(records_table(spark, base_dir), out).output


def chained_histogram(records: DataFrame, first_output: str, second_output: str) -> jobs.JobResult:
    """Two chained jobs: records per well-formed key, then keys per count.

    The second job reads only the first job's published directory.
    """
    spark = records.sparkSession
    counts = key_counts(records).where(F.col("key_kind").isNotNull())
    jobs.publish(counts, first_output, name="records_per_key")
    first = jobs.read_output(spark, first_output, COUNT_SCHEMA)
    hist = first.groupBy(F.col("n").alias("records")).agg(F.count(F.lit(1)).alias("keys"))
    jobs.publish(hist, second_output, name="keys_per_count")
    return jobs.JobResult(second_output,
                          jobs.read_output(spark, second_output, "records bigint, keys bigint"))


def chained_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per key, then how many keys have each record count."""
    return chained_histogram(records_table(spark, base_dir),
                             fresh_path(spark, "records_per_key"),
                             fresh_path(spark, "keys_per_count")).output


def kind_counters(records: DataFrame, output_path: str) -> jobs.JobResult:
    """Count-by-key job whose mapper counts values by kind and whose reducer
    counts keys.  Counters come from one materialised aggregate, so they are
    exact however often a task ran."""
    d = distinct_records(records, "key_tb", "value_tb").select(
        decode("key_tb", "kind", "text").alias("k"),
        decode("value_tb", "kind").alias("v"))
    agg = jobs.materialize(
        d.groupBy(F.col("k.kind").alias("key_kind"), F.col("k.text").alias("key_text"),
                  F.coalesce(F.col("v.kind"), F.lit("malformed")).alias("value_kind"))
        .agg(F.count(F.lit(1)).alias("n")))
    per_key = agg.groupBy("key_kind", "key_text").agg(F.sum("n").cast("bigint").alias("n"))
    jobs.publish(per_key, output_path, name="count_by_key")
    by_kind = (agg.groupBy("value_kind").agg(F.sum("n").cast("bigint").alias("value"))
               .select(F.lit("kind").alias("counter_group"), F.col("value_kind").alias("name"),
                       "value"))
    keys = jobs.counters_from(
        per_key, "default",
        keys=F.when(F.col("key_kind").isNotNull(), 1).otherwise(0),
        bad_keys=F.when(F.col("key_kind").isNull(), F.col("n")).otherwise(0))
    counters = by_kind.unionByName(keys).where(F.col("value") != 0)
    spark = records.sparkSession
    return jobs.JobResult(output_path, jobs.read_output(spark, output_path, COUNT_SCHEMA),
                          counters)


def record_kind_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact job counters: values by kind, distinct keys and malformed keys."""
    res = kind_counters(records_table(spark, base_dir), fresh_path(spark, "kind_counters"))
    return res.counters


# ------------------------------------------------------------ string-key reducers

def _string_keyed(records: DataFrame, *value_fields: str) -> DataFrame:
    """Records whose key is a well-formed string (decoded by Spark
    expressions), with the chosen fields of the value."""
    d = distinct_records(records, "key_tb", "value_tb").where(is_string_payload("key_tb"))
    return d.select(string_payload("key_tb").alias("key"),
                    decode("value_tb", *value_fields).alias("v"))


def reduce_iterator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single pass over each string key's values: counts, min, max and exact
    sum of ints, malformed values.  Every aggregate is associative, so Spark
    combines on the map side and no group, hot or not, is ever held whole."""
    d = _string_keyed(records_table(spark, base_dir), "kind", "ival")
    is_int = F.col("v.kind") == "int"
    return d.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(is_int, 1)).alias("n_int"),
        F.min(F.when(is_int, F.col("v.ival"))).alias("min_int"),
        F.max(F.when(is_int, F.col("v.ival"))).alias("max_int"),
        F.sum(F.when(is_int, F.col("v.ival").cast("decimal(38,0)"))).cast("decimal(38,0)").alias("sum_int"),
        F.count(F.when(F.col("v.kind").isNull(), 1)).alias("n_bad"))


def reduce_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median of the int values of every string key.

    The median needs the whole sorted list, but not in one place: values are
    first counted per (key, value) on the map side, then each key's distinct
    values are ranked by a running count, so a hot key costs its number of
    distinct values, not its number of records.
    """
    d = (_string_keyed(records_table(spark, base_dir), "kind", "ival")
         .where(F.col("v.kind") == "int").select("key", F.col("v.ival").alias("value")))
    return exact_median(d, "key", "value").select(
        "key", F.col("n").cast("bigint"), F.col("median").cast("double"))


def exact_median(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: n and the median (mean of the two middle values when even).

    Rows without a key are left out.  Distinct values are counted and dealt out by ranges of key and value.  Counts per range
    tell which one or two ranges hold a key's middle, and only those are ranked, so a key
    with most of the values is never sorted in one place.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("c"))
    if isinstance(df.schema[value].dataType, LongType):  # two large values may add up beyond 64 bits
        counts = counts.withColumn(value, F.col(value).cast("decimal(38,0)"))
    placed = jobs.materialize(counts.where(F.col(key).isNotNull()).repartitionByRange(key, value)
                              .withColumn("_range", F.spark_partition_id()))
    ranges = placed.groupBy(key, "_range").agg(F.sum("c").alias("held"))
    w = Window.partitionBy(key)
    ranges = ranges.select(key, "_range", "held", F.sum("held").over(w).alias("n"),
                           (F.sum("held").over(w.orderBy("_range")) - F.col("held")).alias("before"))
    # Middle ranks: lo = (n+1) div 2, hi = n div 2 + 1; a value covers ranks first .. upto.
    lo, hi = F.expr("(n + 1) div 2"), F.expr("n div 2 + 1")
    middle = ranges.where((F.col("before") < hi) & (F.col("before") + F.col("held") >= lo)).drop("held")
    upto = F.col("before") + F.sum("c").over(Window.partitionBy(key, "_range").orderBy(value))
    ranked = placed.join(middle, [key, "_range"]).withColumn("upto", upto)
    first = F.col("upto") - F.col("c") + 1
    at = lambda rank: F.min(F.when((first <= rank) & (F.col("upto") >= rank), F.col(value)))
    return ranked.groupBy(key).agg(F.first("n").alias("n"), ((at(lo) + at(hi)) / 2).cast("double").alias("median"))


# ------------------------------------------------------------------ total sorts

def sort_keys(keys: DataFrame, key: str, output_path: str, partitions: int | None = None) -> DataFrame:
    """Total sort of distinct keys into range-partitioned part files, each key
    with its 1-based position; returns the published rows."""
    spark = keys.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = with_positions(keys.distinct(), key, n)
    jobs.publish(ordered, output_path, name="total_sort")
    return spark.read.parquet(output_path)


def sort_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct well-formed string keys in UTF-8 byte order with positions."""
    d = distinct_records(records_table(spark, base_dir), "key_tb").where(is_string_payload("key_tb"))
    keys = d.select(string_payload("key_tb").alias("key"))
    return sort_keys(keys, "key", fresh_path(spark, "sort_by_key")).select("key", "pos")


def bytewise_sort_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw key payloads in unsigned byte order, the order of a
    shuffle that compares serialised keys: a shorter string sorts first and
    1 before -1."""
    keys = records_table(spark, base_dir).select("key_tb")
    out = sort_keys(keys, "key_tb", fresh_path(spark, "bytewise_sort"))
    return out.select(payload_hex("key_tb").alias("key_hex"), "pos")


# ------------------------------------------------------------------ composite keys

def group_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group records whose keys are lists or maps by canonical text (maps
    ignore entry order), counting records and distinct value payloads."""
    d = distinct_records(records_table(spark, base_dir), "key_tb", "value_tb").select(
        decode("key_tb", "kind", "text").alias("k"), "value_tb")
    d = d.where(F.col("k.kind").isin("list", "map"))
    # Distinct values per key by a two-level aggregation (no per-key sets).
    per_value = d.groupBy(F.col("k.kind").alias("key_kind"), F.col("k.text").alias("key_text"),
                          "value_tb").agg(F.count(F.lit(1)).alias("c"))
    return per_value.groupBy("key_kind", "key_text").agg(
        F.sum("c").cast("bigint").alias("n"), F.count(F.lit(1)).alias("values"))


# ------------------------------------------------------------------ value views

def _values(records: DataFrame, *fields: str) -> DataFrame:
    return distinct_records(records, "value_tb").select(
        "file_path", "record_pos", decode("value_tb", *fields).alias("v"))


def flat_map_words(records: DataFrame) -> DataFrame:
    """Emit each word of every string value with its 1-based position among
    the pieces split at single spaces (empty pieces are counted, not emitted)."""
    d = _values(records, "kind", "str").where(F.col("v.kind") == "string")
    pieces = d.select("file_path", "record_pos",
                      F.posexplode(F.split(F.col("v.str"), " ", -1)).alias("p", "word"))
    return pieces.where(F.col("word") != "").select(
        "file_path", "record_pos", (F.col("p") + 1).cast("int").alias("pos"), "word")


def flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every string value, zero or more per record."""
    return flat_map_words(records_table(spark, base_dir))


def to_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-item list values as (pair_key, pair_value) canonical texts; every
    list of another length is reported with ok false (the quarantine form)."""
    d = _values(records_table(spark, base_dir), "kind", "item_texts").where(
        F.col("v.kind") == "list")
    items = F.col("v.item_texts")
    ok = F.size(items) == 2
    return d.select("file_path", "record_pos",
                    F.when(ok, F.element_at(items, 1)).alias("pair_key"),
                    F.when(ok, F.element_at(items, 2)).alias("pair_value"),
                    ok.alias("ok"))


def coerce_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers reduced to the writable types: ints to 64-bit, floats to
    double, list leaves (at any depth) flattened to doubles."""
    d = _values(records_table(spark, base_dir), "kind", "ival", "dval", "dvals")
    kind = F.col("v.kind")
    keep = kind.isin("int", "double") | ((kind == "list") & F.col("v.dvals").isNotNull())
    return d.where(keep).select(
        "file_path", "record_pos",
        F.col("v.ival").alias("as_long"),
        F.col("v.dval").alias("as_double"),
        F.col("v.dvals").alias("as_doubles"))


def decode_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """List values of int items decoded to native arrays (the empty map, the
    old writer's empty list, decodes to an empty array)."""
    d = _values(records_table(spark, base_dir), "ivals").where(F.col("v.ivals").isNotNull())
    items = F.col("v.ivals")
    return d.select("file_path", "record_pos", items.alias("items"),
                    F.size(items).cast("int").alias("n"),
                    F.try_element_at(items, F.lit(1)).cast("double").alias("first_value"))


def string_int_maps(records: DataFrame) -> DataFrame:
    """Map values with string keys and int values; the last repeated key wins."""
    d = _values(records, "smap", "n_items").where(F.col("v.smap").isNotNull())
    return d.select("file_path", "record_pos", F.col("v.smap").alias("m"),
                    F.col("v.n_items").cast("int").alias("n_entries"))


def entries_to_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serialized entry lists turned into maps, last duplicate key winning."""
    return string_int_maps(records_table(spark, base_dir))


def map_to_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map values exploded into entries positioned by the key's UTF-8 order."""
    m = string_int_maps(records_table(spark, base_dir))
    e = m.select("file_path", "record_pos",
                 F.posexplode(F.array_sort(F.map_entries("m"))).alias("p", "e"))
    return e.select("file_path", "record_pos", (F.col("p") + 1).cast("int").alias("pos"),
                    F.col("e.key").alias("key"), F.col("e.value").alias("value"))


# ------------------------------------------------------------------ schema inference

def _merge_type_names(names: list[str], side: str) -> str:
    t = tb.VOID
    for n in names:
        t = tb.merge_types(t, tb.CONFLICT if n == tb.CONFLICT else tb.parse_type_name(n))
    if side == "key":
        if t == tb.CONFLICT or tb.has_non_string_map_key(t):
            return "binary"
    elif t == tb.CONFLICT:
        return "variant"
    return tb.type_name(t)


def infer_pair_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """One key type and one value type per dataset, widened where allowed:
    ints to the widest int, floats to double, collections item-wise; a value
    conflict is variant, a key conflict (or a map key that is not a string)
    binary.  Malformed payloads are skipped."""
    d = distinct_records(records_table(spark, base_dir), "key_tb", "value_tb").select(
        dataset_of().alias("dataset"),
        decode("key_tb", "type").alias("k"), decode("value_tb", "type").alias("v"))
    # The distinct type names per dataset are few, whatever the data size.
    per_type = d.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("records"),
        F.collect_set("k.type").alias("key_types"),
        F.collect_set("v.type").alias("value_types"))
    return per_type.select("dataset", _merged_types("key_types", "key").alias("key_type"),
                           _merged_types("value_types", "value").alias("value_type"), "records")


def _merged_types(col: str, side: str):
    """Arrow-batched merge of each row's set of type names into one type."""
    def merge(sets: pa.Array) -> pa.Array:
        return pa.array([_merge_type_names(sorted(ns or []), side) for ns in sets.to_pylist()],
                        type=pa.string())

    return F.arrow_udf(merge, "string")(F.col(col))


# ------------------------------------------------------------------ data quality

def malformed_record_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed key and value payloads per dataset by the first fault found."""
    d = distinct_records(records_table(spark, base_dir), "key_tb", "value_tb").select(
        dataset_of().alias("dataset"),
        decode("key_tb", "fault").alias("k"), decode("value_tb", "fault").alias("v"))
    sides = d.select("dataset", F.explode(F.array(
        F.struct(F.lit("key").alias("side"), F.col("k.fault").alias("fault")),
        F.struct(F.lit("value").alias("side"), F.col("v.fault").alias("fault")))).alias("s"))
    return (sides.where(F.col("s.fault").isNotNull())
            .groupBy("dataset", F.col("s.side").alias("side"), F.col("s.fault").alias("fault"))
            .agg(F.count(F.lit(1)).alias("n")))


def key_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset, how concentrated records are on the most frequent raw key."""
    d = distinct_records(records_table(spark, base_dir), "key_tb").select(
        dataset_of().alias("dataset"), "key_tb")
    per_key = d.groupBy("dataset", "key_tb").agg(F.count(F.lit(1)).alias("c"))
    hexed = per_key.select("dataset", payload_hex("key_tb").alias("key_hex"), "c")
    out = hexed.groupBy("dataset").agg(
        F.sum("c").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("keys"),
        F.min_by("key_hex", F.struct(-F.col("c"), F.col("key_hex"))).alias("top_key_hex"),
        F.max("c").alias("top_records"))
    return out.select("dataset", "records", "keys", "top_key_hex", "top_records",
                      (F.col("top_records") / F.col("records")).alias("top_share"))


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, rows, records, payload bytes and repeats of every dataset."""
    raw = records_table(spark, base_dir)
    per_record = raw.groupBy("file_path", "record_pos").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(F.length("key_tb")).alias("kb"),
        F.first(F.length("value_tb")).alias("vb"),
        F.first(is_string_payload("key_tb").cast("int")).alias("sk"))
    per_file = per_record.groupBy("file_path").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("records"),
        F.sum("kb").alias("kb"), F.sum("vb").alias("vb"), F.max("vb").alias("mvb"),
        F.sum("sk").alias("sk"))
    per_ds = per_file.groupBy(dataset_of().alias("dataset")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("records").cast("bigint").alias("records"),
        F.sum("kb").cast("bigint").alias("key_bytes"),
        F.sum("vb").cast("bigint").alias("value_bytes"),
        F.max("mvb").cast("bigint").alias("max_value_bytes"),
        F.sum("sk").alias("sk"))
    return per_ds.select("dataset", "files", "rows", "records", "key_bytes", "value_bytes",
                         "max_value_bytes",
                         (F.col("sk") / F.col("records")).cast("double").alias("string_key_share"))


def dedupe(records: DataFrame, clean_path: str) -> DataFrame:
    """Write the clean record table (each record once, all four columns) and
    report, per file, the rows read, kept and removed.  The written table is a
    pure function of the input, so a rerun gives the same table."""
    clean = distinct_records(records).select("file_path", "record_pos", "key_tb", "value_tb")
    jobs.publish(clean.sortWithinPartitions("file_path", "record_pos"), clean_path,
                 overwrite=True, name="dedupe_records")
    per_record = records.groupBy("file_path", "record_pos").agg(F.count(F.lit(1)).alias("c"))
    return per_record.groupBy("file_path").agg(
        F.sum("c").cast("bigint").alias("rows_in"),
        F.count(F.lit(1)).alias("rows_out")).select(
        "file_path", "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("repeats"))


def dedupe_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove records read twice, writing a clean table, with a per-file report."""
    return dedupe(records_table(spark, base_dir), fresh_path(spark, "clean_records"))


# ------------------------------------------------------------------ approximate

def approx_distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw key payloads per dataset from an HLL sketch (about 0.8%
    standard error; small sets are counted exactly by the sketch's list mode).

    Sketches ignore empty values, so every key gets a byte in front."""
    d = records_table(spark, base_dir).select(dataset_of().alias("dataset"), "key_tb")
    return d.groupBy("dataset").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit(b"k"), "key_tb"), 14)).cast("bigint").alias("approx_keys"))


HEAVY_COUNTERS = 4000


def approx_top_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heavy-hitter raw keys over all distinct records, from mergeable
    Misra-Gries summaries (undercount at most N/4001): keys of at least 1% of
    records are always reported, keys under 0.5% never."""
    keys = distinct_records(records_table(spark, base_dir), "key_tb").select("key_tb")
    hh, n = heavy_hitters(keys, "key_tb", HEAVY_COUNTERS)
    return hh.where(F.col("est") >= F.lit(0.0075 * n)).select(
        payload_hex("key_tb").alias("key_hex"), "est")


def approx_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and tail of int values per string key with at
    least 1,000 values (rank error at most n/10000; partial on the map side)."""
    d = (_string_keyed(records_table(spark, base_dir), "kind", "ival")
         .where(F.col("v.kind") == "int").select("key", F.col("v.ival").alias("x")))
    q = d.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("x", [0.25, 0.5, 0.9, 0.99], 10000).alias("q"))
    return q.where(F.col("n") >= 1000).select(
        "key", "n", *[F.col("q")[i].cast("bigint").alias(a)
                      for i, a in enumerate(["p25", "p50", "p90", "p99"])])


# ------------------------------------------------------------------ quarantine

def canonical_pair_mapper(row: dict):
    """Mapper: emit (key, value) as canonical texts; raise on a malformed
    payload, naming the side ('key' or 'value') and the fault."""
    try:
        key = tb.parse(row["key_tb"])
    except tb.Malformed as exc:
        raise ValueError(f"key: {exc.fault}") from None
    try:
        value = tb.parse(row["value_tb"])
    except tb.Malformed as exc:
        raise ValueError(f"value: {exc.fault}") from None
    yield tb.canonical_text(key), tb.canonical_text(value)


def quarantine_job(records: DataFrame, output_path: str, quarantine_path: str) -> jobs.JobResult:
    """Run the mapper under the quarantine policy: a failing call's output is
    dropped and its record set aside.  Good pairs are published to
    ``output_path``, failing records (raw payloads and the side that failed)
    to ``quarantine_path``; counter records.bad counts them exactly, from the
    materialised tagged rows."""
    d = distinct_records(records).select("file_path", "record_pos", "key_tb", "value_tb")
    tagged = pairops.flat_map(d, canonical_pair_mapper, "key string, value string", on_error="quarantine",
                      keep=["file_path", "record_pos", "key_tb", "value_tb"])
    tagged = jobs.materialize(tagged.withColumn(
        "error_kind", F.when(F.col(STATUS) == "error", F.regexp_extract(ERROR, "^(key|value):", 1))))
    good, bad = split_status(tagged)
    jobs.publish(good.select("key", "value"), output_path, name="quarantine_job")
    jobs.publish(bad.select("file_path", "record_pos", "key_tb", "value_tb", "error_kind"),
                 quarantine_path, name="quarantine_records")
    counters = jobs.counters_from(tagged, "records",
                                  bad=(F.col(STATUS) == "error").cast("int"),
                                  good=(F.col(STATUS) == "ok").cast("int"))
    status = tagged.select("file_path", "record_pos", (F.col(STATUS) == "error").alias("quarantined"),
                           "error_kind")
    return jobs.JobResult(output_path, status, counters)


def bad_record_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of every record under the quarantine policy."""
    return quarantine_job(records_table(spark, base_dir), fresh_path(spark, "good_pairs"),
                          fresh_path(spark, "quarantined")).output


# ------------------------------------------------------------------ export / rerun

EXPORT_TARGETS = (("csv", "result.csv.gz"), ("tsv", "result.tsv"), ("json", "result.json"),
                  ("parquet", "result.parquet"))


def export_and_read_back(result: DataFrame, root: str, schema: str = SUM_SCHEMA) -> DataFrame:
    """Write ``result`` to one new target per format (chosen by extension,
    gzip by suffix) and read each back with the declared schema."""
    spark = result.sparkSession
    out = None
    for fmt, name in EXPORT_TARGETS:
        target = f"{root}/{name}"
        write_table(result, target)
        back = read_table_as(spark, target, schema).select(F.lit(fmt).alias("fmt"), "*")
        out = back if out is None else out.unionByName(back)
    return out


def table_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sum-by-key result exported as csv.gz, tsv, json and parquet and read back."""
    res = sum_by_key(records_table(spark, base_dir), fresh_path(spark, "sum_by_key"))
    return export_and_read_back(res.output, fresh_path(spark, "exports"))


def rerun_sum_by_key(records: DataFrame, output_path: str) -> DataFrame:
    """Rerun the sum-by-key job over the records under /data/pairs/ into an
    output directory that may already exist: the old directory (older result,
    stray files, a stopped run's leftovers) is replaced whole and the new
    result published with one _SUCCESS marker."""
    pairs = records.where(F.col("file_path").startswith("/data/pairs/"))
    return sum_by_key(pairs, output_path, overwrite=True, name="sum_by_key_rerun").output


# ------------------------------------------------------------------ DuckDB SQL
# Statements over the record table that state what some of the jobs above
# return; the tests compare them.

KEY_SKEW_SQL = """
WITH d AS (SELECT DISTINCT ON (file_path, record_pos) * FROM tb_records),
     k AS (SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS dataset, lower(hex(key_tb)) AS key_hex,
                  count(*) AS c FROM d GROUP BY ALL)
SELECT dataset, sum(c)::BIGINT AS records, count(*) AS keys,
       arg_min(key_hex, (-c, key_hex)) AS top_key_hex, max(c) AS top_records,
       max(c)::DOUBLE / sum(c) AS top_share
FROM k GROUP BY dataset
"""

DEDUPE_SQL = """
SELECT file_path, count(*) AS rows_in, count(DISTINCT record_pos) AS rows_out,
       count(*) - count(DISTINCT record_pos) AS repeats
FROM tb_records GROUP BY file_path
"""
