"""Streaming jobs: catalog, counters, submissions, key sums and progress.

Each job takes a streaming DataFrame (rows may arrive late, repeated and in
any batching), keeps its per-key state in Spark's checkpointed state store,
and writes changed rows to a table with a partition per batch.  Running a job
again with the same checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairflow.functions.payloads import decode
from pairflow.plans.history import job_counters
from pairflow.streaming.tables import current_rows, into_table, run_until_caught_up

CATALOG_COLUMNS = ["kind", "bytes", "modified", "owner", "permission", "listed_at"]
CATALOG_SCHEMA = ("path string, kind string, bytes bigint, modified timestamp, owner string, "
                  "permission string, listed_at timestamp")


def catalog_latest(listings: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Keep every path's row with the greatest listed_at; late older rows and
    repeats change nothing."""
    latest = (listings.groupBy("path")
              .agg(F.max_by(F.struct(*CATALOG_COLUMNS), F.col("listed_at")).alias("r"))
              .select("path", *[F.col("r")[c].alias(c) for c in CATALOG_COLUMNS]))
    run_until_caught_up(latest, checkpoint, into_table(table_path), name="catalog_latest")
    return current_rows(listings.sparkSession, table_path, CATALOG_SCHEMA, ["path"], "listed_at")


def latest_reports(reports: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Keep each attempt's latest report per counter."""
    latest = reports.groupBy("attempt_id", "counter_group", "counter_name").agg(
        F.max_by("value", "reported_at").alias("value"), F.max("reported_at").alias("reported_at"))
    run_until_caught_up(latest, checkpoint, into_table(table_path), name="latest_reports")
    return current_rows(reports.sparkSession, table_path,
                        "attempt_id string, counter_group string, counter_name string, value bigint, reported_at timestamp",
                        ["attempt_id", "counter_group", "counter_name"], "reported_at")


def counter_totals(latest: DataFrame, attempts: DataFrame) -> DataFrame:
    """Job counters from the maintained latest reports and the attempts table."""
    return job_counters(latest, attempts)


def daily_states(runs: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Submissions per UTC day, final state and owner (exact owner counts
    follow from the owner-level rows)."""
    per_owner = runs.groupBy(F.to_date(F.col("submitted_at")).alias("day"), "state", "owner").agg(
        F.count(F.lit(1)).alias("jobs"))
    run_until_caught_up(per_owner, checkpoint, into_table(table_path), name="daily_states")
    return current_rows(runs.sparkSession, table_path, "day date, state string, owner string, jobs bigint",
                        ["day", "state", "owner"])


def daily_state_report(states: DataFrame) -> DataFrame:
    """Jobs and distinct owners per day and state."""
    return states.groupBy("day", "state").agg(F.sum("jobs").cast("bigint").alias("jobs"),
                                         F.count(F.lit(1)).alias("owners"))


def key_sums(records: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Per-key exact sums of int values; a record seen in an earlier batch
    (same file_path and record_pos) is dropped by the deduplication state.

    Copies of a record are identical, so records that add nothing to a sum are
    left out first: neither they nor any payload reach the state's shuffle.
    """
    d = records.select("file_path", "record_pos", decode("key_tb", "kind", "text").alias("k"),
                       decode("value_tb", "kind", "ival").alias("v"))
    d = (d.where(F.col("k.kind").isNotNull() & (F.col("v.kind") == "int"))
         .dropDuplicates(["file_path", "record_pos"]))
    sums = d.groupBy(F.col("k.kind").alias("key_kind"), F.col("k.text").alias("key_text")).agg(
        F.sum(F.col("v.ival").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total"),
        F.count(F.lit(1)).alias("n"))
    run_until_caught_up(sums, checkpoint, into_table(table_path), name="key_sums")
    return current_rows(records.sparkSession, table_path,
                        "key_kind string, key_text string, total decimal(38,0), n bigint", ["key_kind", "key_text"])


PROGRESS_GROUP = "org.apache.hadoop.mapreduce.TaskCounter"
PROGRESS_NAME = "MAP_INPUT_RECORDS"


def distinct_progress(reports: DataFrame, table_path: str, checkpoint: str,
                      group: str = PROGRESS_GROUP, name: str = PROGRESS_NAME) -> str:
    """Append each distinct progress report once to a table (the file sink's
    log makes the append exactly-once across restarts)."""
    r = (reports.where((F.col("counter_group") == group) & (F.col("counter_name") == name))
         .select("attempt_id", "reported_at", "value")
         .dropDuplicates(["attempt_id", "reported_at"]))
    run_until_caught_up(r, checkpoint, table_path, output_mode="append", name="distinct_progress")
    return table_path


def progress_windows(spark: SparkSession, table_path: str, attempts: DataFrame) -> DataFrame:
    """Records read per job per minute: each report's increment over the
    attempt's previous report, summed per job and minute."""
    r = spark.read.parquet(table_path).dropDuplicates(["attempt_id", "reported_at"])
    w = Window.partitionBy("attempt_id").orderBy("reported_at")
    inc = r.select("attempt_id", "reported_at",
                   (F.col("value") - F.coalesce(F.lag("value").over(w), F.lit(0))).alias("inc"))
    j = inc.join(attempts.select("attempt_id", "job_id"), "attempt_id")
    per_attempt = j.groupBy("job_id", F.date_trunc("minute", "reported_at").alias("window_start"),
                            "attempt_id").agg(F.sum("inc").alias("inc"))
    return per_attempt.groupBy("job_id", "window_start").agg(
        F.sum("inc").cast("bigint").alias("records"), F.count(F.lit(1)).alias("attempts"))
