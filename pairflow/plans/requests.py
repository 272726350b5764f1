"""Filesystem requests and job inputs resolved against the listing.

Requests (copy, rename, delete, delete_dir, mkdir) and job inputs name paths,
directories or globs.  Each is resolved by equi-joins on paths or ancestors,
and globs through :func:`pairflow.operators.globs.glob_join`, so no step pairs
every request with every path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairflow.functions import paths as P
from pairflow.operators.globs import glob_join
from pairflow.plans.catalog import current, listings
from pairflow.plans.records import distinct_records, records_table
from pairflow.session import read_table
from pairflow.sources.files import copy_paths, dealt_by_size


def requested(spark: SparkSession, base_dir: str) -> DataFrame:
    """All requests, their paths without a trailing slash."""
    r = read_table(spark, base_dir, "fs_requests")
    return r.select("req_id", "op", P.strip_slash("src").alias("src"),
                    P.strip_slash("dst").alias("dst"), "requested_at")


def listed_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kind and size of every path from its latest listing."""
    return current(listings(spark, base_dir), ["kind", "bytes"])


def fs_request_preflight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request checked alone against the current listing: how many
    paths it touches and whether it may go ahead."""
    req = requested(spark, base_dir)
    cat = listed_kinds(spark, base_dir)
    kinds = cat.select("path", "kind")
    is_delete = F.col("op").isin("delete", "delete_dir")
    globbed = glob_join(req.where(is_delete).select("req_id", "src"), "src",
                        kinds.select("path"), "path")
    glob_counts = globbed.groupBy("req_id").agg(F.count(F.lit(1)).alias("glob_matched"))
    src_kind = kinds.select(F.col("path").alias("src"), F.col("kind").alias("src_kind"))
    dst_kind = kinds.select(F.col("path").alias("dst"), F.col("kind").alias("dst_kind"))
    j = (req.join(src_kind, "src", "left").join(dst_kind, "dst", "left")
         .join(glob_counts, "req_id", "left"))
    src_exists = F.col("src_kind").isNotNull()
    matched = F.when(is_delete, F.coalesce("glob_matched", F.lit(0))).otherwise(
        src_exists.cast("int")).cast("bigint")
    op = F.col("op")
    status = (F.when(op == "copy", F.when(~src_exists, "missing_source")
                     .when(F.col("dst_kind") == "File", "target_is_file").otherwise("ok"))
              .when(op == "rename", F.when(~src_exists, "missing_source")
                    .when(F.col("dst_kind").isNotNull(), "target_exists").otherwise("ok"))
              .when(is_delete, F.when(matched == 0, "no_match").otherwise("ok"))
              .when(op == "mkdir", F.when(src_exists, "target_exists").otherwise("ok")))
    return j.select("req_id", "op", matched.alias("matched"), status.alias("status"))


def copy_plan(requests: DataFrame, cat: DataFrame) -> DataFrame:
    """Expand copy requests into one row per path to copy (``status`` null), or one failure row.

    The target root is ``dst/<last segment of src>`` when dst is a directory,
    else dst; every path equal to src or under it maps to the target root
    plus its remainder.  Paths under a source are found by joining each
    path's ancestors-or-self with the sources.
    """
    kinds = cat.select("path", "kind", F.col("bytes").cast("bigint").alias("bytes"))
    src = kinds.select(F.col("path").alias("src"), F.col("kind").alias("src_kind"), "bytes")
    dst = kinds.select(F.col("path").alias("dst"), F.col("kind").alias("dst_kind"))
    root = F.when(F.col("dst_kind") == "Directory",
                  F.concat(F.col("dst"), F.when(F.col("dst") == "/", "").otherwise("/"), P.name("src"))
                  ).otherwise(F.col("dst"))
    r = requests.join(src, "src", "left").join(dst, "dst", "left").withColumn("root", root)
    inside = (F.col("root") == F.col("src")) | F.startswith("root", F.concat("src", F.lit("/"))) | (F.col("src") == "/")
    r = r.withColumn("fault", F.when(F.col("src_kind").isNull(), "missing_source")
                     .when(F.col("dst_kind") == "File", "target_is_file")
                     .when(F.col("dst").isNull() | inside, "bad_target"))
    failed = r.where("fault is not null").select(
        "req_id", F.col("src").alias("src_path"), F.lit(None).cast("string").alias("dst_path"),
        F.lit(None).cast("string").alias("kind"), "bytes", F.col("fault").alias("status"))
    under = kinds.select(F.explode(P.ancestors("path", include_self=True)).alias("src"),
                         "path", "kind", "bytes")
    todo = r.where("fault is null").select("req_id", "src", "root").join(under, "src").select(
        "req_id", F.col("path").alias("src_path"),
        F.concat(F.col("root"), F.expr("substring(path, length(src) + 1)")).alias("dst_path"),
        "kind", "bytes", F.lit(None).cast("string").alias("status"))
    return failed.unionByName(todo)


def carry_out_copies(plan: DataFrame, src_root: str, dst_root: str, status_path: str) -> DataFrame:
    """Copy the real files and directories of a :func:`copy_plan` from below one root to another.

    The copies of each request go below ``dst_root/<req_id>``, so requests don't meet.  A
    row's status comes from the copy: ``copied`` or ``target_exists``.
    """
    parts = int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dst = F.concat(F.lit("/"), F.col("req_id"), F.col("dst_path"))
    todo = plan.where("status is null").drop("status").withColumns({"src": F.col("src_path"), "dst": dst})
    done = copy_paths(dealt_by_size(todo, "bytes", parts), src_root, dst_root, status_path)
    status = F.when(F.col("status").isin("copied", "identical"), "copied").when(F.col("status") == "conflict", "target_exists").otherwise(F.col("status"))
    return done.withColumn("status", status).select(plan.columns).unionByName(plan.where("status is not null"))


# ------------------------------------------------------------------ job inputs

def job_submit_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inputs must match something and the output must not exist."""
    runs = read_table(spark, base_dir, "job_runs")
    paths = listings(spark, base_dir).select("path").distinct()
    inputs = runs.select("job_id", F.posexplode("inputs").alias("pos", "input"))
    literal = inputs.where(~P.has_wildcard("input"))
    lit_hit = literal.join(paths.withColumnRenamed("path", "input"), "input", "left_semi")
    globs = inputs.where(P.has_wildcard("input"))
    glob_hit = (glob_join(globs, "input", paths, "path").select("job_id", "pos").distinct())
    hits = lit_hit.select("job_id", "pos").unionByName(glob_hit)
    per_job = hits.groupBy("job_id").agg(F.count(F.lit(1)).alias("matched_inputs"))
    taken = (paths.select(F.explode(P.ancestors("path", include_self=True)).alias("output_path"))
             .distinct().withColumn("output_exists", F.lit(True)))
    j = (runs.select("job_id", "output_path", F.size("inputs").alias("n_inputs"))
         .join(per_job, "job_id", "left").join(taken, "output_path", "left"))
    m = F.coalesce(F.col("matched_inputs"), F.lit(0))
    return j.select("job_id", m.cast("int").alias("matched_inputs"), (m >= 1).alias("ok_inputs"),
                    (m == F.col("n_inputs")).alias("all_inputs"),
                    F.coalesce("output_exists", F.lit(False)).alias("output_exists"))


def named_files(inputs: DataFrame, files: DataFrame, path_col: str) -> DataFrame:
    """Every (input row, file row) pair where the input names the file: the
    file itself, a file directly inside the named directory, or a file the
    glob matches segment by segment.  ``inputs`` has an ``input`` column;
    duplicates are kept (an input named twice reads its files twice)."""
    literal = inputs.where(~P.has_wildcard("input"))
    by_name = literal.join(files.withColumn("input", F.col(path_col)), "input")
    by_dir = literal.join(files.withColumn("input", P.parent(path_col)), "input")
    by_glob = glob_join(inputs.where(P.has_wildcard("input")), "input", files, path_col)
    return by_name.unionByName(by_dir).unionByName(by_glob)


def _input_totals(runs: DataFrame, files: DataFrame, path_col: str, measure: str) -> DataFrame:
    inputs = runs.select("job_id", F.posexplode("inputs").alias("pos", "input"))
    named = named_files(inputs, files, path_col)
    per_input = named.groupBy("job_id", "pos").agg(
        F.count(F.lit(1)).alias("files"), F.sum(measure).alias("amount"))
    per_job = per_input.groupBy("job_id").agg(
        F.sum("files").alias("files"), F.sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("hit_inputs"))
    return runs.select("job_id", F.size("inputs").alias("n")).join(per_job, "job_id", "left")


def multi_path_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each job reads: files and records named by its inputs, as a
    union that keeps duplicates."""
    runs = read_table(spark, base_dir, "job_runs")
    files = (distinct_records(records_table(spark, base_dir), "file_path").groupBy("file_path")
             .agg(F.count(F.lit(1)).alias("records")))
    j = _input_totals(runs, files, "file_path", "records")
    hit = F.coalesce(F.col("hit_inputs"), F.lit(0))
    status = (F.when(hit == 0, "no_input").when(hit == F.col("n"), "ok").otherwise("partial"))
    return j.select("job_id", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
                    F.coalesce("amount", F.lit(0)).cast("bigint").alias("records"),
                    status.alias("status"))


def job_input_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of what each job reads, from the current filesystem listing:
    files and bytes its inputs name (files, directory children, glob
    matches; duplicates kept) and how many inputs name no file."""
    runs = read_table(spark, base_dir, "job_runs")
    files = current(listings(spark, base_dir), ["kind", "bytes"]).where(F.col("kind") == "File")
    j = _input_totals(runs, files.select("path", "bytes"), "path", "bytes")
    return j.select("job_id", F.coalesce("files", F.lit(0)).cast("bigint").alias("input_files"),
                    F.coalesce("amount", F.lit(0)).cast("bigint").alias("input_bytes"),
                    (F.col("n") - F.coalesce("hit_inputs", F.lit(0))).cast("int").alias("missing_inputs"))


# ------------------------------------------------------------------ DuckDB SQL
# A statement that states what job_input_bytes returns; the tests compare them.

JOB_INPUT_BYTES_SQL = r"""
WITH c AS (SELECT * FROM fs_entries
           QUALIFY row_number() OVER (PARTITION BY path ORDER BY listed_at DESC) = 1),
     f AS (SELECT path, bytes,
                  CASE WHEN regexp_extract(path, '^(.*)/[^/]*$', 1) = '' THEN '/'
                       ELSE regexp_extract(path, '^(.*)/[^/]*$', 1) END AS parent
           FROM c WHERE kind = 'File'),
     i AS (SELECT job_id, inputs[k] AS input, k AS pos
           FROM (SELECT job_id, inputs, generate_subscripts(inputs, 1) AS k FROM job_runs)),
     m AS (SELECT i.job_id, i.pos, f.bytes FROM i JOIN f
             ON i.input NOT LIKE '%*%' AND i.input NOT LIKE '%?%'
            AND (f.path = i.input OR f.parent = i.input)
           UNION ALL
           SELECT i.job_id, i.pos, f.bytes FROM i JOIN f
             ON (i.input LIKE '%*%' OR i.input LIKE '%?%')
            AND regexp_full_match(f.path, '^' || replace(replace(regexp_escape(i.input), '\*', '[^/]*'),
                                                         '\?', '[^/]') || '$')),
     per AS (SELECT job_id, pos, count(*) AS files, sum(bytes) AS bytes FROM m GROUP BY job_id, pos)
SELECT r.job_id, coalesce(sum(per.files), 0)::BIGINT AS input_files,
       coalesce(sum(per.bytes), 0)::BIGINT AS input_bytes,
       (len(r.inputs) - count(per.pos))::INTEGER AS missing_inputs
FROM job_runs r LEFT JOIN per USING (job_id) GROUP BY r.job_id, r.inputs
"""
