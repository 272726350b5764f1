"""Jobs over the batch cluster's history: submissions, task attempts and
counter progress reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from pairflow.functions import paths as P
from pairflow.functions.payloads import (encode_int32, encode_string, encode_string_list,
                                         encode_string_map)
from pairflow.operators import jobs
from pairflow.operators.globs import glob_join
from pairflow.plans.records import exact_median
from pairflow.session import read_table

FAILED_STATES = ("FAILED", "KILLED")


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "job_runs")


def _attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "task_attempts")


def _seconds(end: str, start: str):
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / 1e6


# ------------------------------------------------------------------ counters

def final_counters(reports: DataFrame) -> DataFrame:
    """Each attempt's final value per counter: its latest report (reports
    are running totals; copies share reported_at and value)."""
    return reports.groupBy("attempt_id", "counter_group", "counter_name").agg(
        F.max_by("value", "reported_at").alias("value"))


def job_counters(finals: DataFrame, attempts: DataFrame) -> DataFrame:
    """Sum final values over each job's succeeded attempts, so a retried
    task counts once."""
    ok = attempts.where(F.col("state") == "SUCCEEDED").select("attempt_id", "job_id")
    return finals.join(ok, "attempt_id").groupBy("job_id", "counter_group", "counter_name").agg(
        F.sum("value").cast("bigint").alias("value"), F.count(F.lit(1)).alias("tasks"))


def job_counters_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final counters of every job despite retries, duplicate and late reports."""
    reports = read_table(spark, base_dir, "task_counters")
    return job_counters(final_counters(reports), _attempts(spark, base_dir))


# ------------------------------------------------------------------ runs

def normalised_name(col: str = "job_name"):
    """Job name without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def job_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run counts, success rate and durations per normalised job name."""
    runs = _runs(spark, base_dir).select(
        normalised_name().alias("name"), "state",
        _seconds("finished_at", "submitted_at").alias("d"))
    counts = runs.groupBy("name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("state") == "SUCCEEDED", 1)).alias("succeeded"),
        F.count(F.when(F.col("state").isin(*FAILED_STATES), 1)).alias("failed"),
        F.count(F.when(F.col("state") == "RUNNING", 1)).alias("running"),
        F.max(F.when(F.col("state") == "SUCCEEDED", F.col("d"))).alias("max_s"))
    ok = runs.where((F.col("state") == "SUCCEEDED") & F.col("d").isNotNull())
    med = exact_median(ok, "name", "d").select("name", F.col("median").alias("median_s"))
    return counts.join(med, "name", "left").select(
        "name", "runs", "succeeded", "failed", "running",
        F.col("median_s").cast("double"), F.col("max_s").cast("double"))


def output_conflict_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Output directories claimed by several jobs and how later ones fared."""
    runs = _runs(spark, base_dir)
    g = runs.groupBy("output_path").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.min_by(F.struct("job_id", "state"), F.struct("submitted_at", "job_id")).alias("first"),
        F.count(F.when(F.col("state").isin(*FAILED_STATES), 1)).alias("all_failed"),
        F.count_distinct("owner").alias("owners"))
    first_failed = F.col("first.state").isin(*FAILED_STATES).cast("bigint")
    return g.where(F.col("jobs") >= 2).select(
        "output_path", "jobs", F.col("first.job_id").alias("first_job_id"),
        F.col("first.state").alias("first_state"),
        (F.col("all_failed") - first_failed).alias("later_failed"), "owners")


# ------------------------------------------------------------------ attempts

def task_retry_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job: tasks, attempts, retried tasks and how attempts ended."""
    a = _attempts(spark, base_dir)
    per_task = a.groupBy("job_id", "task_type", "task_no").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max((F.col("state") == "SUCCEEDED").cast("int")).alias("ok"),
        F.count(F.when(F.col("state") == "FAILED", 1)).alias("failed"),
        F.count(F.when(F.col("state") == "KILLED", 1)).alias("killed"))
    return per_task.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.sum("ok").cast("bigint").alias("succeeded_tasks"),
        F.count(F.when(F.col("attempts") > 1, 1)).alias("retried_tasks"),
        F.sum("failed").cast("bigint").alias("failed_attempts"),
        F.sum("killed").cast("bigint").alias("killed_attempts"),
        F.max("attempts").cast("int").alias("max_attempts"))


def straggler_attempts(spark: SparkSession, base_dir: str, factor: float = 3.0,
                       min_group: int = 5) -> DataFrame:
    """Succeeded attempts slower than ``factor`` times their job's median
    attempt of the same type (groups of at least ``min_group``)."""
    a = _attempts(spark, base_dir).where(
        (F.col("state") == "SUCCEEDED") & F.col("finished_at").isNotNull()).select(
        "attempt_id", "job_id", "task_type", "host",
        _seconds("finished_at", "started_at").alias("duration_s"))
    keyed = a.withColumn("grp", F.struct("job_id", "task_type"))
    med = exact_median(keyed, "grp", "duration_s").where(F.col("n") >= min_group)
    j = keyed.join(med.select("grp", F.col("median").alias("median_s")), "grp")
    return j.where(F.col("duration_s") > factor * F.col("median_s")).select(
        "attempt_id", "job_id", "task_type", "host", "duration_s", "median_s",
        F.try_divide("duration_s", "median_s").alias("ratio"))


def host_failure_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure rate of finished task attempts per host."""
    a = _attempts(spark, base_dir).where(F.col("state").isin("SUCCEEDED", "FAILED", "KILLED"))
    g = a.groupBy("host").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("state") == "FAILED", 1)).alias("failed"),
        F.count(F.when(F.col("state") == "KILLED", 1)).alias("killed"))
    return g.select("host", "attempts", "failed", "killed",
                    (F.col("failed") / F.col("attempts")).alias("fail_rate"))


# ------------------------------------------------------------------ lineage

def feeds(runs: DataFrame) -> DataFrame:
    """Edges (job_id, upstream_job_id): the upstream job was submitted
    earlier and wrote a directory the job reads (the directory itself, a path
    below it, or a glob matching a path below it)."""
    outs = runs.select(F.col("job_id").alias("upstream_job_id"), "output_path",
                       F.col("submitted_at").alias("up_at"))
    inputs = runs.select("job_id", "submitted_at", F.explode("inputs").alias("input"))
    literal = inputs.where(~P.has_wildcard("input")).select(
        "job_id", "submitted_at", F.explode(P.ancestors("input", include_self=True)).alias("output_path"))
    lit_edges = literal.join(outs, "output_path")
    # A glob feeds from B when it matches B's output followed by at least one
    # more segment: its first k segments match B's k-segment output, k < its length.
    globs = inputs.where(P.has_wildcard("input"))
    segs = F.split(F.col("input"), "/")
    globs = globs.where(F.size(segs) > 2)
    prefixes = globs.select(
        "job_id", "submitted_at",
        F.explode(F.transform(F.sequence(F.lit(2), F.size(segs) - 1),
                              lambda i: F.array_join(F.slice(segs, 1, i), "/"))).alias("prefix"))
    glob_edges = glob_join(prefixes, "prefix", outs, "output_path")
    edges = (lit_edges.select("job_id", "submitted_at", "upstream_job_id", "up_at")
             .unionByName(glob_edges.select("job_id", "submitted_at", "upstream_job_id", "up_at")))
    return (edges.where(F.col("up_at") < F.col("submitted_at"))
            .select("job_id", "upstream_job_id").distinct())


def transitive_upstream(edges: DataFrame) -> DataFrame:
    """All (job, upstream) pairs reachable through edges, with the smallest
    number of steps, by breadth-first rounds of joins.  Each round's frontier
    is checkpointed so the plan does not grow with the number of rounds."""
    known = jobs.materialize(edges.select("job_id", "upstream_job_id", F.lit(1).alias("depth")))
    frontier = known
    step = edges.select(F.col("job_id").alias("mid"), F.col("upstream_job_id").alias("up"))
    d = 1
    while True:
        d += 1
        nxt = (frontier.select("job_id", F.col("upstream_job_id").alias("mid"))
               .join(step, "mid").select("job_id", F.col("up").alias("upstream_job_id"))
               .distinct()
               .join(known.select("job_id", "upstream_job_id"), ["job_id", "upstream_job_id"],
                     "left_anti"))
        nxt = jobs.materialize(nxt.withColumn("depth", F.lit(d)))
        if nxt.isEmpty():
            break
        known = jobs.materialize(known.unionByName(nxt))
        frontier = nxt
    return known


def job_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every job's upstream jobs through chained outputs and inputs."""
    return transitive_upstream(feeds(_runs(spark, base_dir))).select(
        "job_id", "upstream_job_id", F.col("depth").cast("int"))


# ------------------------------------------------------------------ load

def load_hours(attempts: DataFrame) -> DataFrame:
    """How busy the cluster was in each hour and task type, for capacity planning.

    Every attempt is cut at the hours it spans, so the most attempts running at once are
    found hour by hour and no running total covers the whole history.
    """
    hour = lambda c: F.date_trunc("hour", c)
    spans = F.explode(F.sequence(hour("started_at"), hour(F.col("finished_at") - F.expr("interval 1 microsecond")), F.expr("interval 1 hour")))
    cut = attempts.where("finished_at > started_at").select("task_type", "started_at", "finished_at", spans.alias("hour"))
    cut = cut.select("hour", "task_type", F.greatest("started_at", "hour").alias("a"), F.least("finished_at", F.col("hour") + F.expr("interval 1 hour")).alias("b"))
    # At equal times ends come before starts.
    turns = cut.select("hour", "task_type", F.inline(F.array(F.struct(F.col("a").alias("at"), F.lit(1).alias("turn")), F.struct(F.col("b").alias("at"), F.lit(-1).alias("turn")))))
    running = F.sum("turn").over(Window.partitionBy("hour", "task_type").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0))
    peaks = turns.withColumn("running", running).groupBy("hour", "task_type").agg(F.max("running").alias("peak"))
    busy = cut.groupBy("hour", "task_type").agg(F.count("*").alias("attempts"), (F.sum(F.unix_micros("b") - F.unix_micros("a")) / 1e6).alias("busy_s"))
    return busy.join(peaks, ["hour", "task_type"]).select("hour", "task_type", "attempts", "busy_s", "peak")


def cluster_load_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Task time used and the most attempts running at once, per hour and task type."""
    return load_hours(read_table(spark, base_dir, "task_attempts"))


CLUSTER_LOAD_SQL = """
WITH c AS (SELECT task_type, h AS hour, greatest(started_at, h) AS a, least(finished_at, h + INTERVAL 1 HOUR) AS b
           FROM task_attempts, unnest(generate_series(date_trunc('hour', started_at), date_trunc('hour', finished_at - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS u(h)
           WHERE finished_at > started_at)
SELECT hour, task_type, count(*) AS attempts, sum(epoch_us(b) - epoch_us(a)) / 1e6 AS busy_s,
       max((SELECT count(*) FROM c AS o WHERE o.hour = c.hour AND o.task_type = c.task_type AND o.a <= c.a AND o.b > c.a)) AS peak
FROM c GROUP BY hour, task_type
"""


# ------------------------------------------------------------------ encode / emit

def encode_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job submission columns serialised as typed-bytes payloads, entirely
    with Spark expressions."""
    r = _runs(spark, base_dir)
    return r.select("job_id", encode_string_list(F.col("inputs")).alias("inputs_tb"),
                    encode_int32(F.col("reduce_tasks")).alias("reduce_tasks_tb"),
                    encode_string(F.col("job_name")).alias("name_tb"),
                    encode_string_map(F.col("conf")).alias("conf_tb"))


@udtf(returnType="pos int, input string, is_glob boolean", useArrow=True)
class EmitInputs:
    """Table function: one row per element of a job's input list."""

    def eval(self, inputs):
        for i, s in enumerate(inputs or [], start=1):
            yield i, s, ("*" in s or "?" in s) if s is not None else None


def emit_lateral(spark: SparkSession, base_dir: str) -> DataFrame:
    """A generator emitting one row per job input, called laterally."""
    r = _runs(spark, base_dir).select("job_id", "inputs")
    return r.lateralJoin(EmitInputs(F.col("inputs").outer())).select(
        "job_id", "pos", "input", "is_glob")


def table_elements(spark: SparkSession, base_dir: str, skip: int = 10, take: int = 100) -> DataFrame:
    """Rows ``skip+1 .. skip+take`` of the requests ordered by req_id, with
    their position.  The ordered limit keeps only ``skip+take`` rows per task."""
    r = read_table(spark, base_dir, "fs_requests").select("req_id", "op", "src")
    top = r.orderBy("req_id").limit(skip + take)
    pos = F.row_number().over(Window.orderBy("req_id")).cast("bigint")
    return top.select(pos.alias("pos"), "req_id", "op", "src").where(F.col("pos") > skip)


# ------------------------------------------------------------------ DuckDB SQL
# DuckDB statements over the same tables (registered as views by name) that
# state what some of the queries above return; the tests compare them.

HOST_FAILURE_SQL = """
SELECT host, count(*) AS attempts,
       count(*) FILTER (WHERE state = 'FAILED') AS failed,
       count(*) FILTER (WHERE state = 'KILLED') AS killed,
       (count(*) FILTER (WHERE state = 'FAILED'))::DOUBLE / count(*) AS fail_rate
FROM task_attempts WHERE state IN ('SUCCEEDED', 'FAILED', 'KILLED') GROUP BY host
"""

TASK_RETRY_SQL = """
WITH t AS (
  SELECT job_id, task_type, task_no, count(*) AS a,
         max(CASE WHEN state = 'SUCCEEDED' THEN 1 ELSE 0 END) AS ok,
         count(*) FILTER (WHERE state = 'FAILED') AS f,
         count(*) FILTER (WHERE state = 'KILLED') AS k
  FROM task_attempts GROUP BY job_id, task_type, task_no)
SELECT job_id, count(*) AS tasks, sum(a)::BIGINT AS attempts, sum(ok)::BIGINT AS succeeded_tasks,
       count(*) FILTER (WHERE a > 1) AS retried_tasks, sum(f)::BIGINT AS failed_attempts,
       sum(k)::BIGINT AS killed_attempts, max(a)::INTEGER AS max_attempts
FROM t GROUP BY job_id
"""

JOB_COUNTERS_SQL = """
WITH f AS (SELECT attempt_id, counter_group, counter_name, arg_max(value, reported_at) AS value
           FROM task_counters GROUP BY attempt_id, counter_group, counter_name)
SELECT a.job_id, f.counter_group, f.counter_name, sum(f.value)::BIGINT AS value, count(*) AS tasks
FROM f JOIN task_attempts a USING (attempt_id) WHERE a.state = 'SUCCEEDED'
GROUP BY a.job_id, f.counter_group, f.counter_name
"""

OUTPUT_CONFLICT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY output_path ORDER BY submitted_at, job_id) AS rn
           FROM job_runs)
SELECT output_path, count(*) AS jobs, max(CASE WHEN rn = 1 THEN job_id END) AS first_job_id,
       max(CASE WHEN rn = 1 THEN state END) AS first_state,
       count(*) FILTER (WHERE rn > 1 AND state IN ('FAILED', 'KILLED')) AS later_failed,
       count(DISTINCT owner) AS owners
FROM r GROUP BY output_path HAVING count(*) >= 2
"""

JOB_DURATION_SQL = """
WITH r AS (SELECT lower(regexp_replace(job_name, '^\\s+|\\s+$', '', 'g')) AS name, state,
                  (epoch_us(finished_at) - epoch_us(submitted_at)) / 1e6 AS d FROM job_runs)
SELECT name, count(*) AS runs, count(*) FILTER (WHERE state = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE state IN ('FAILED', 'KILLED')) AS failed,
       count(*) FILTER (WHERE state = 'RUNNING') AS running,
       median(d) FILTER (WHERE state = 'SUCCEEDED')::DOUBLE AS median_s,
       max(d) FILTER (WHERE state = 'SUCCEEDED')::DOUBLE AS max_s
FROM r GROUP BY name
"""

STRAGGLER_SQL = """
WITH a AS (SELECT attempt_id, job_id, task_type, host, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_s
           FROM task_attempts WHERE state = 'SUCCEEDED' AND finished_at IS NOT NULL),
     m AS (SELECT job_id, task_type, median(duration_s) AS median_s FROM a
           GROUP BY job_id, task_type HAVING count(*) >= 5)
SELECT a.attempt_id, a.job_id, a.task_type, a.host, a.duration_s, m.median_s,
       a.duration_s / m.median_s AS ratio
FROM a JOIN m USING (job_id, task_type) WHERE a.duration_s > 3 * m.median_s
"""

TABLE_ELEMENTS_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY req_id) AS pos, req_id, op, src FROM fs_requests)
WHERE pos BETWEEN 11 AND 110
"""

EMIT_INPUTS_SQL = """
SELECT job_id, i::INTEGER AS pos, inputs[i] AS input,
       (inputs[i] LIKE '%*%' OR inputs[i] LIKE '%?%') AS is_glob
FROM (SELECT job_id, inputs, generate_subscripts(inputs, 1) AS i FROM job_runs)
"""
