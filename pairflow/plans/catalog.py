"""Jobs over filesystem listings: the current catalog and reports on it.

A listing table has one row per path per crawl (``listed_at``); crawls
overlap, arrive late and repeat rows.  The *current catalog* keeps each
path's row with the greatest ``listed_at``: one shuffle by path and a rank
inside each partition.

Recursive questions ("files under a directory at any depth") explode each
file into its ancestors (bounded by path depth) and aggregate per ancestor;
no report joins directories with files pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairflow.functions import paths as P
from pairflow.operators import jobs
from pairflow.operators.globs import glob_join
from pairflow.session import fresh_path, read_table
from pairflow.sources.files import exists

ENTRY_COLUMNS = ["path", "fs_id", "kind", "bytes", "modified", "accessed", "replication",
                 "block_size", "owner", "grp", "permission", "listed_at"]


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fs_entries")


def current(entries: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each path's row with the greatest listed_at (equal rows are copies).

    Rows are shuffled once by path and ranked inside each partition; a path
    is listed only a few times, so combining on the map side would sort every
    row for little gain.  Only the chosen columns are read.
    """
    cols = [c for c in (columns or entries.columns) if c != "path"]
    if "listed_at" not in cols:
        cols.append("listed_at")
    w = Window.partitionBy("path").orderBy(F.col("listed_at").desc())
    ranked = entries.select("path", *cols).withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def catalog_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the current catalog table and return it."""
    out = fresh_path(spark, "catalog")
    jobs.publish(current(listings(spark, base_dir)).select(*ENTRY_COLUMNS), out,
                 name="catalog_current")
    return spark.read.parquet(out).select(*ENTRY_COLUMNS)


def latest_listing_time(entries: DataFrame):
    """The greatest listed_at of all rows: "now" for age-based reports.
    A single aggregate value, computed once and used as a literal."""
    return entries.agg(F.max("listed_at")).first()[0]


def _files(cat: DataFrame) -> DataFrame:
    return cat.where(F.col("kind") == "File")


def usage_by_ancestor(cat: DataFrame) -> DataFrame:
    """Files and bytes under every ancestor of every file, at any depth."""
    f = _files(cat).select(F.explode(P.ancestors("path")).alias("dir"), "bytes")
    return f.groupBy("dir").agg(F.count(F.lit(1)).alias("files"),
                                F.sum("bytes").cast("bigint").alias("bytes"))


def dir_usage(cat: DataFrame) -> DataFrame:
    dirs = cat.where(F.col("kind") == "Directory").select(F.col("path").alias("dir"))
    u = usage_by_ancestor(cat)
    return dirs.join(u, "dir", "left").select(
        "dir", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        P.depth("dir").alias("depth"))


def dir_usage_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recursive file count and bytes under every directory (disk usage)."""
    return dir_usage(current(listings(spark, base_dir)))


def small_files_report(spark: SparkSession, base_dir: str, limit_bytes: int = 1 << 20,
                       min_small: int = 10) -> DataFrame:
    """Directories holding at least ``min_small`` files under ``limit_bytes``."""
    f = _files(current(listings(spark, base_dir), ["bytes", "kind"]))
    small = F.col("bytes") < limit_bytes
    g = f.groupBy(P.parent("path").alias("dir")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(small, 1)).alias("small_files"),
        F.coalesce(F.sum(F.when(small, F.col("bytes"))), F.lit(0)).cast("bigint").alias("small_bytes"))
    return g.where(F.col("small_files") >= min_small).select(
        "dir", "files", "small_files", "small_bytes",
        (F.col("small_files") / F.col("files")).alias("small_share"))


def _children_summary(cat: DataFrame) -> DataFrame:
    """Per directory: markers and part files directly inside it."""
    nm = P.name("path")
    is_part = (F.col("kind") == "File") & nm.startswith("part-")
    return cat.groupBy(P.parent("path").alias("dir")).agg(
        F.max((nm == "_SUCCESS").cast("int")).alias("has_success"),
        F.max((nm == "_temporary").cast("int")).alias("has_temporary"),
        F.count(F.when(is_part, 1)).alias("parts"),
        F.coalesce(F.sum(F.when(is_part, F.col("bytes"))), F.lit(0)).cast("bigint").alias("bytes"),
        F.count(F.when(is_part & (F.col("bytes") == 0), 1)).alias("empty_parts"))


def job_output_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completion marker, leftovers and part files of every job's output."""
    cat = current(listings(spark, base_dir), ["kind", "bytes"])
    runs = read_table(spark, base_dir, "job_runs").select("job_id", "state", "output_path")
    listed = cat.select(F.col("path").alias("output_path"), F.lit(True).alias("listed"))
    kids = _children_summary(cat).withColumnRenamed("dir", "output_path")
    j = runs.join(listed, "output_path", "left").join(kids, "output_path", "left")
    succ = F.coalesce(F.col("has_success"), F.lit(0)) == 1
    temp = F.coalesce(F.col("has_temporary"), F.lit(0)) == 1
    status = (F.when(F.col("listed").isNull(), "missing")
              .when(succ & ~temp, "complete")
              .when(succ & temp, "leftover_temporary")
              .otherwise("incomplete"))
    return j.select("job_id", "state", status.alias("status"),
                    F.coalesce("parts", F.lit(0)).cast("bigint").alias("parts"),
                    F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
                    F.coalesce("empty_parts", F.lit(0)).cast("bigint").alias("empty_parts"))


def orphan_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Output directories under /user/<owner>/out that no succeeded job wrote."""
    cat = current(listings(spark, base_dir), ["kind", "bytes", "owner"])
    runs = read_table(spark, base_dir, "job_runs")
    produced = runs.where(F.col("state") == "SUCCEEDED").select(
        F.col("output_path").alias("path")).distinct()
    cand = cat.where((F.col("kind") == "Directory")
                     & P.parent("path").rlike(r"^/user/[^/]+/out$")).select("path", "owner")
    orphans = cand.join(produced, "path", "left_anti")
    usage = usage_by_ancestor(cat).withColumnRenamed("dir", "path")
    success = cat.where(P.name("path") == "_SUCCESS").select(
        P.parent("path").alias("path"), F.lit(True).alias("has_success")).distinct()
    return orphans.join(usage, "path", "left").join(success, "path", "left").select(
        "path", "owner", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce("has_success", F.lit(False)).alias("has_success"))


def stale_staging_report(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Staging directories whose job ended at least ``days`` days ago, or
    that match no job, with their size."""
    entries = listings(spark, base_dir)
    now = F.lit(latest_listing_time(entries))
    cat = current(entries, ["kind", "bytes"])
    staging = cat.where(F.col("path").rlike(r"^/user/[^/]+/\.staging/[^/]+$")).select(
        "path", P.name("path").alias("job_id_"))
    runs = read_table(spark, base_dir, "job_runs").select(
        F.col("job_id").alias("job_id_"), "job_id", "state", "finished_at")
    j = staging.join(runs, "job_id_", "left")
    stale = F.col("job_id").isNull() | (
        F.col("finished_at").isNotNull()
        & (F.col("finished_at") <= now - F.expr(f"INTERVAL {days} DAYS")))
    usage = usage_by_ancestor(cat).withColumnRenamed("dir", "path")
    return j.where(stale).join(usage, "path", "left").select(
        "path", "job_id", "state", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"))


def storage_by_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logical and replicated bytes per owner and top-level area."""
    f = _files(current(listings(spark, base_dir), ["kind", "bytes", "owner", "replication"]))
    return f.groupBy("owner", P.first_segment("path").alias("area")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").cast("bigint").alias("bytes"),
        F.sum(F.col("bytes") * F.col("replication")).cast("bigint").alias("raw_bytes"))


def permission_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paths that others may write, except sticky directories."""
    cat = current(listings(spark, base_dir), ["kind", "owner", "permission"])
    others_write = F.substring("permission", 8, 1) == "w"
    sticky_dir = (F.col("kind") == "Directory") & F.substring("permission", 9, 1).isin("t", "T")
    return cat.where(others_write & ~sticky_dir).select("path", "kind", "owner", "permission")


def cold_data_report(spark: SparkSession, base_dir: str, days: int = 60) -> DataFrame:
    """Files not read for ``days`` days (or never), per owner."""
    entries = listings(spark, base_dir)
    now = F.lit(latest_listing_time(entries))
    f = _files(current(entries, ["kind", "bytes", "owner", "accessed"]))
    cold = F.col("accessed").isNull() | (F.col("accessed") < now - F.expr(f"INTERVAL {days} DAYS"))
    return f.where(cold).groupBy("owner").agg(
        F.count(F.lit(1)).alias("cold_files"), F.sum("bytes").cast("bigint").alias("cold_bytes"),
        F.count(F.when(F.col("accessed").isNull(), 1)).alias("never_read"))


def approx_file_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 95th percentile of file sizes per owner (rank error at most
    files/10000, exact for small owners)."""
    f = _files(current(listings(spark, base_dir), ["kind", "bytes", "owner"]))
    q = f.groupBy("owner").agg(F.count(F.lit(1)).alias("files"),
                               F.percentile_approx("bytes", [0.5, 0.95], 10000).alias("q"))
    return q.select("owner", "files", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p95"))


def side_data_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals per filesystem address: each path's fs_id looked up in the small
    filesystems dictionary, after
    pre-aggregating the catalog per fs_id."""
    cat = current(listings(spark, base_dir), ["fs_id", "kind", "bytes", "replication"])
    per_fs = cat.groupBy("fs_id").agg(
        F.count(F.when(F.col("kind") == "File", 1)).alias("files"),
        F.count(F.when(F.col("kind") == "Directory", 1)).alias("dirs"),
        F.coalesce(F.sum(F.when(F.col("kind") == "File", F.col("bytes"))), F.lit(0)).alias("bytes"),
        F.coalesce(F.sum(F.when(F.col("kind") == "File", F.col("bytes") * F.col("replication"))),
                   F.lit(0)).alias("raw_bytes"))
    fss = read_table(spark, base_dir, "filesystems").select("fs_id", "uri")
    j = per_fs.join(fss, "fs_id", "left")
    return j.groupBy("uri").agg(*[F.sum(c).cast("bigint").alias(c)
                                  for c in ("files", "dirs", "bytes", "raw_bytes")])


# ------------------------------------------------------------------ listings

def list_children(cat: DataFrame, forms: list[str]) -> DataFrame:
    """Direct children of every directory whose names match any name form."""
    rx = "|".join(f"(?:{P.name_form_regex(f)})" for f in forms)
    dirs = cat.where(F.col("kind") == "Directory").select(F.col("path").alias("dir"))
    kids = cat.select("path", P.parent("path").alias("dir"), P.name("path").alias("name"), "kind")
    kids = kids.where(F.col("name").rlike(rx))
    return dirs.join(kids, "dir").select("dir", "path", "name", "kind")


def file_listing_job(spark: SparkSession, base_dir: str,
                     forms: tuple[str, ...] = ("part-*", "_*")) -> DataFrame:
    """Children of every directory matching the name forms (dot and
    underscore names included)."""
    return list_children(current(listings(spark, base_dir), ["kind"]), list(forms))


def glob_listing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every glob in job inputs expanded against the listed paths."""
    runs = read_table(spark, base_dir, "job_runs")
    patterns = (runs.select(F.explode("inputs").alias("pattern"))
                .where(P.has_wildcard("pattern")).distinct())
    paths = listings(spark, base_dir).select("path").distinct()
    return glob_join(patterns, "pattern", paths, "path").select("pattern", "path").distinct()


def _kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    return current(listings(spark, base_dir), ["kind", "bytes", "modified"])


def path_probe_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """File, Directory or None for every literal path named in requests."""
    req = read_table(spark, base_dir, "fs_requests")
    probed = (req.select(F.explode(F.array("src", "dst")).alias("p"))
              .where(F.col("p").isNotNull() & ~P.has_wildcard("p"))
              .select(P.strip_slash("p").alias("path")).distinct())
    j = probed.join(_kinds(spark, base_dir).select("path", "kind"), "path", "left")
    t = F.coalesce(F.col("kind"), F.lit("None"))
    return j.select("path", t.alias("type"), F.col("kind").isNotNull().alias("exists"),
                    (t == "File").alias("is_file"), (t == "Directory").alias("is_dir"))


def path_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and modification time of every literal request source; missing
    paths are reported, not fatal."""
    req = read_table(spark, base_dir, "fs_requests")
    srcs = (req.where(~P.has_wildcard("src")).select(P.strip_slash("src").alias("path"))
            .distinct())
    j = srcs.join(_kinds(spark, base_dir), "path", "left")
    return j.select("path", F.col("bytes").cast("bigint").alias("bytes"),
                    F.date_trunc("millisecond", "modified").alias("modified"),
                    F.when(F.col("kind").isNull(), "missing").otherwise("ok").alias("status"))


# ------------------------------------------------------------------ daily merge

DAY_SCHEMA = ("path string, last struct<listed_at:timestamp,kind:string,bytes:bigint,modified:timestamp>, "
              "first struct<listed_at:timestamp,kind:string,bytes:bigint,modified:timestamp>, n bigint, day date")


def merge_days(entries: DataFrame, table_path: str) -> None:
    """Write what each UTC day of listings tells about each path as that day's partition.

    A partition holds the day's latest and earliest row of every path and its number of
    distinct listing times.  Merging a day again replaces its partition by the same rows;
    pass whole days.
    """
    row = F.struct("listed_at", "kind", "bytes", "modified")
    days = entries.groupBy(F.to_date("listed_at").alias("day"), "path").agg(
        F.max_by(row, "listed_at").alias("last"), F.min_by(row, "listed_at").alias("first"),
        F.count_distinct("listed_at").alias("n"))
    (days.select("path", "last", "first", "n", "day").hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table_path))


def unmerged_days(entries: DataFrame, table_path: str) -> DataFrame:
    """The rows of days that have no partition yet, from which a stopped merge goes on."""
    done = merged_table(entries.sparkSession, table_path).select("day").distinct()
    return entries.withColumn("day", F.to_date("listed_at")).join(done, "day", "left_anti").drop("day")


def merged_table(spark: SparkSession, table_path: str) -> DataFrame:
    if not exists(table_path):
        return spark.createDataFrame([], DAY_SCHEMA)
    return spark.read.schema(DAY_SCHEMA).parquet(table_path)


def catalog_history(spark: SparkSession, table_path: str) -> DataFrame:
    """Current row, first sighting and number of listings of every path merged so far.

    Days don't overlap, so one aggregate over their partitions gives the catalog.
    """
    held = merged_table(spark, table_path).groupBy("path").agg(
        F.max_by("last", "last.listed_at").alias("last"), F.min_by("first", "first.listed_at").alias("first"),
        F.sum("n").alias("versions"))
    changed = ~(F.col("last.bytes").eqNullSafe(F.col("first.bytes"))
                & F.col("last.modified").eqNullSafe(F.col("first.modified")))
    return held.select("path", "last.kind", "last.bytes", "last.modified", "last.listed_at",
                       F.col("first.listed_at").alias("first_seen"), "versions", changed.alias("changed"))


def catalog_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's crawl merged into a persistent catalog with history columns."""
    table = fresh_path(spark, "crawl_catalog")
    merge_days(unmerged_days(listings(spark, base_dir), table), table)
    return catalog_history(spark, table)


# ------------------------------------------------------------------ DuckDB SQL
# DuckDB statements over the same tables that state what some reports above
# return; the tests compare them.

_CURRENT_SQL = """
WITH c AS (SELECT * FROM fs_entries
           QUALIFY row_number() OVER (PARTITION BY path ORDER BY listed_at DESC) = 1)
"""

CATALOG_CURRENT_SQL = _CURRENT_SQL + """
SELECT path, fs_id, kind, bytes, modified, accessed, replication, block_size, owner, grp,
       permission, listed_at FROM c
"""

STORAGE_BY_OWNER_SQL = _CURRENT_SQL + """
SELECT owner, regexp_extract(path, '^/([^/]*)', 1) AS area, count(*) AS files,
       sum(bytes)::BIGINT AS bytes, sum(bytes * replication)::BIGINT AS raw_bytes
FROM c WHERE kind = 'File' GROUP BY owner, area
"""

PERMISSION_AUDIT_SQL = _CURRENT_SQL + """
SELECT path, kind, owner, permission FROM c
WHERE substr(permission, 8, 1) = 'w'
  AND NOT (kind = 'Directory' AND substr(permission, 9, 1) IN ('t', 'T'))
"""

COLD_DATA_SQL = _CURRENT_SQL + """
SELECT owner, count(*) AS cold_files, sum(bytes)::BIGINT AS cold_bytes,
       count(*) FILTER (WHERE accessed IS NULL) AS never_read
FROM c, (SELECT max(listed_at) AS now FROM fs_entries) n
WHERE kind = 'File' AND (accessed IS NULL OR accessed < n.now - INTERVAL 60 DAY)
GROUP BY owner
"""

SMALL_FILES_SQL = _CURRENT_SQL + """
SELECT dir, count(*) AS files, count(*) FILTER (WHERE bytes < 1048576) AS small_files,
       coalesce(sum(bytes) FILTER (WHERE bytes < 1048576), 0)::BIGINT AS small_bytes,
       (count(*) FILTER (WHERE bytes < 1048576))::DOUBLE / count(*) AS small_share
FROM (SELECT *, CASE WHEN regexp_extract(path, '^(.*)/[^/]*$', 1) = '' THEN '/'
                     ELSE regexp_extract(path, '^(.*)/[^/]*$', 1) END AS dir FROM c)
WHERE kind = 'File' GROUP BY dir HAVING count(*) FILTER (WHERE bytes < 1048576) >= 10
"""

DIR_USAGE_SQL = _CURRENT_SQL + """
SELECT d.path AS dir, count(f.path) AS files, coalesce(sum(f.bytes), 0)::BIGINT AS bytes,
       (CASE WHEN d.path = '/' THEN 0 ELSE length(d.path) - length(replace(d.path, '/', '')) END)::INTEGER AS depth
FROM c d LEFT JOIN c f ON f.kind = 'File' AND (d.path = '/' OR starts_with(f.path, d.path || '/'))
WHERE d.kind = 'Directory' GROUP BY d.path
"""

SIDE_DATA_SQL = _CURRENT_SQL + """
SELECT f.uri, count(*) FILTER (WHERE kind = 'File') AS files,
       count(*) FILTER (WHERE kind = 'Directory') AS dirs,
       coalesce(sum(bytes) FILTER (WHERE kind = 'File'), 0)::BIGINT AS bytes,
       coalesce(sum(bytes * c.replication) FILTER (WHERE kind = 'File'), 0)::BIGINT AS raw_bytes
FROM c LEFT JOIN filesystems f USING (fs_id) GROUP BY f.uri
"""

PATH_PROBE_SQL = _CURRENT_SQL + """
, p AS (SELECT DISTINCT CASE WHEN length(x) > 1 AND x LIKE '%/' THEN left(x, length(x) - 1) ELSE x END AS path
        FROM (SELECT src AS x FROM fs_requests UNION ALL SELECT dst FROM fs_requests)
        WHERE x IS NOT NULL AND x NOT LIKE '%*%' AND x NOT LIKE '%?%')
SELECT p.path, coalesce(c.kind, 'None') AS type, c.kind IS NOT NULL AS exists,
       coalesce(c.kind = 'File', false) AS is_file, coalesce(c.kind = 'Directory', false) AS is_dir
FROM p LEFT JOIN c USING (path)
"""

GLOB_LISTING_SQL = r"""
WITH g AS (SELECT DISTINCT pattern FROM (SELECT unnest(inputs) AS pattern FROM job_runs)
           WHERE pattern LIKE '%*%' OR pattern LIKE '%?%'),
     f AS (SELECT DISTINCT path FROM fs_entries)
SELECT g.pattern, f.path FROM g JOIN f
  ON regexp_full_match(f.path, '^' || replace(replace(regexp_escape(g.pattern), '\*', '[^/]*'),
                                              '\?', '[^/]') || '$')
"""

FILE_LISTING_SQL = _CURRENT_SQL + r"""
, kids AS (SELECT path, CASE WHEN regexp_extract(path, '^(.*)/[^/]*$', 1) = '' THEN '/'
                            ELSE regexp_extract(path, '^(.*)/[^/]*$', 1) END AS dir,
                  regexp_extract(path, '([^/]*)$', 1) AS name, kind
           FROM c WHERE path <> '/')
SELECT k.dir, k.path, k.name, k.kind FROM kids k JOIN c d ON d.path = k.dir AND d.kind = 'Directory'
WHERE starts_with(k.name, 'part-') OR starts_with(k.name, '_')
"""

PATH_STATS_SQL = _CURRENT_SQL + """
, p AS (SELECT DISTINCT CASE WHEN length(src) > 1 AND src LIKE '%/' THEN left(src, length(src) - 1)
                             ELSE src END AS path
        FROM fs_requests WHERE src NOT LIKE '%*%' AND src NOT LIKE '%?%')
SELECT p.path, c.bytes, date_trunc('millisecond', c.modified) AS modified,
       CASE WHEN c.path IS NULL THEN 'missing' ELSE 'ok' END AS status
FROM p LEFT JOIN c USING (path)
"""
