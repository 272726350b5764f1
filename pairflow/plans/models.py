"""Predictive jobs trained with Spark MLlib on the cluster's history.

Both models use only what is known when the prediction is made, train on
rows before a cut-off instant and score the rows from it on.  Categorical
columns with many values (hosts, job names, owners, files) are turned into
smoothed target statistics computed from the training rows alone, so the
feature vectors stay small whatever the number of distinct values.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairflow.functions import paths as P
from pairflow.operators import jobs
from pairflow.operators.globs import glob_join
from pairflow.plans.history import normalised_name
from pairflow.session import read_table

CUTOFF = "2026-06-01 00:00:00"


def target_stats(train: DataFrame, key: str, label: str, prior_weight: float = 10.0) -> DataFrame:
    """Mean of ``label`` per ``key`` shrunk toward the global mean by
    ``prior_weight`` pseudo-rows, plus the row count."""
    g = train.agg(F.avg(label).alias("g")).first()["g"] or 0.0
    return train.groupBy(key).agg(F.sum(label).alias("s"), F.count(F.lit(1)).alias("c")).select(
        key, ((F.col("s") + F.lit(prior_weight * g)) / (F.col("c") + F.lit(prior_weight)))
        .alias(f"{key}_te"), F.col("c").cast("double").alias(f"{key}_n"))


def _encode(df: DataFrame, train: DataFrame, keys: list[str], label: str) -> tuple[DataFrame, list[str]]:
    g = train.agg(F.avg(label)).first()[0] or 0.0
    cols = []
    for k in keys:
        stats = target_stats(train, k, label)
        df = df.join(stats, k, "left").fillna({f"{k}_te": g, f"{k}_n": 0.0})
        cols += [f"{k}_te", f"{k}_n"]
    return df, cols


# ------------------------------------------------------------------ attempt durations

def attempt_examples(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Succeeded map attempts with their job's submission columns and the
    target log duration."""
    m = attempts.where((F.col("task_type") == "m") & (F.col("state") == "SUCCEEDED")
                       & F.col("finished_at").isNotNull())
    j = runs.select("job_id", normalised_name().alias("name"), F.col("owner").alias("job_owner"),
                    "reduce_tasks", F.size("inputs").alias("n_inputs"), "submitted_at")
    d = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6
    length = F.coalesce(F.col("split_length"), F.lit(0)).cast("double")
    return m.join(j, "job_id", "left").select(
        "attempt_id", "started_at", "host", "name", "job_owner", "attempt_no",
        F.coalesce("reduce_tasks", F.lit(0)).cast("double").alias("reduce_tasks"),
        F.coalesce("n_inputs", F.lit(0)).cast("double").alias("n_inputs"),
        P.parent("split_path").alias("dataset"), F.col("split_path").alias("split_file"),
        length.alias("len"), F.log1p(length).alias("log_len"),
        F.coalesce(F.col("split_start"), F.lit(0)).cast("double").alias("start"),
        F.hour("submitted_at").cast("double").alias("hour"),
        d.alias("duration_s"),
        (F.log(F.greatest(d, F.lit(1e-3))) - F.log1p(length)).alias("log_rate"),
        F.log(F.greatest(d, F.lit(1e-3))).alias("log_d"))


def attempt_duration_model(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Predicted run time of every map attempt started from ``cutoff`` on,
    learnt from earlier attempts (gradient-boosted trees on log duration)."""
    ex = jobs.materialize(attempt_examples(read_table(spark, base_dir, "task_attempts"),
                                           read_table(spark, base_dir, "job_runs")))
    ts = F.lit(cutoff).cast("timestamp")
    train = ex.where(F.col("started_at") < ts)
    keys = ["host", "name", "job_owner", "dataset", "split_file"]
    enc, te_cols = _encode(ex, train, keys, "log_rate")
    feats = ["len", "log_len", "start", "attempt_no", "reduce_tasks", "n_inputs", "hour"] + te_cols
    enc = jobs.materialize(enc.withColumn("attempt_no", F.col("attempt_no").cast("double")))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="keep"),
        GBTRegressor(labelCol="log_d", featuresCol="features", maxIter=40, maxDepth=4,
                     stepSize=0.1, seed=7)]).fit(enc.where(F.col("started_at") < ts))
    scored = model.transform(enc.where(F.col("started_at") >= ts))
    return scored.select("attempt_id", F.exp("prediction").alias("pred_s"))


# ------------------------------------------------------------------ job failures

def job_examples(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Submission-time features of every job: its inputs and output against
    the listing as of submission, earlier submissions to the same output,
    settings and sizes; never how any job ended."""
    paths = entries.select("path", "listed_at")
    seen = paths.groupBy("path").agg(F.min("listed_at").alias("first_listed"))
    # Output present before submission (the output or a path under it listed earlier).
    under = seen.select(F.explode(P.ancestors("path", include_self=True)).alias("output_path"),
                        "first_listed").groupBy("output_path").agg(
        F.min("first_listed").alias("out_first_listed"))
    inputs = runs.select("job_id", "submitted_at", F.posexplode("inputs").alias("pos", "input"))
    lit = inputs.where(~P.has_wildcard("input")).join(
        seen.withColumnRenamed("path", "input"), "input")
    glb = glob_join(inputs.where(P.has_wildcard("input")), "input", seen, "path")
    hits = (lit.select("job_id", "pos", "submitted_at", "first_listed")
            .unionByName(glb.select("job_id", "pos", "submitted_at", "first_listed"))
            .where(F.col("first_listed") < F.col("submitted_at"))
            .select("job_id", "pos").distinct()
            .groupBy("job_id").agg(F.count(F.lit(1)).alias("inputs_seen")))
    w_out = Window.partitionBy("output_path").orderBy("submitted_at")
    label = F.when(F.col("state").isin("FAILED", "KILLED"), 1.0).when(F.col("state") == "SUCCEEDED", 0.0)
    base = runs.select(
        "job_id", "owner", "output_path", "submitted_at", "state", normalised_name().alias("name"),
        F.size("inputs").cast("double").alias("n_inputs"),
        F.size(F.filter("inputs", lambda s: s.contains("*") | s.contains("?"))).cast("double")
        .alias("n_globs"),
        F.col("reduce_tasks").cast("double").alias("reduce_tasks"),
        F.length("mapper_src").cast("double").alias("mapper_len"),
        F.length("reducer_src").cast("double").alias("reducer_len"),
        F.size(F.map_keys("conf")).cast("double").alias("n_conf"),
        (F.coalesce(F.try_element_at("conf", F.lit("mapred.skip.mode.enabled")), F.lit(""))
         == "true").cast("double").alias("skip_mode"),
        F.hour("submitted_at").cast("double").alias("hour"),
        (F.col("job_name") != F.trim(F.lower("job_name"))).cast("double").alias("odd_name"),
        label.alias("label"))
    j = (base.join(hits, "job_id", "left").join(under, "output_path", "left")
         .withColumn("prior_same_output", (F.row_number().over(w_out) - 1).cast("double"))
         .withColumn("out_exists", F.coalesce(
             (F.col("out_first_listed") < F.col("submitted_at")).cast("double"), F.lit(0.0)))
         .withColumn("inputs_seen_frac", F.coalesce(F.col("inputs_seen"), F.lit(0))
                     / F.greatest(F.col("n_inputs"), F.lit(1.0))))
    return j


FAILURE_FEATURES = ["n_inputs", "n_globs", "reduce_tasks", "mapper_len", "reducer_len", "n_conf",
                    "skip_mode", "hour", "odd_name", "prior_same_output", "out_exists",
                    "inputs_seen_frac"]


def job_failure_model(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Probability that a job submitted from ``cutoff`` on fails, from a
    gradient-boosted classifier trained on earlier finished jobs."""
    ex = jobs.materialize(job_examples(read_table(spark, base_dir, "job_runs"),
                                       read_table(spark, base_dir, "fs_entries")))
    ts = F.lit(cutoff).cast("timestamp")
    labelled = ex.where(F.col("label").isNotNull())
    train = labelled.where(F.col("submitted_at") < ts)
    enc, te_cols = _encode(labelled, train, ["name", "owner"], "label")
    enc = jobs.materialize(enc)
    feats = FAILURE_FEATURES + te_cols
    model = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=3,
                      stepSize=0.1, seed=7)]).fit(enc.where(F.col("submitted_at") < ts))
    scored = model.transform(enc.where(F.col("submitted_at") >= ts))
    return scored.select("job_id", vector_to_array("probability")[1].alias("p_fail"))
