"""Publishing job output and exact job counters.

A job's result is written as part files plus a ``_SUCCESS`` marker into an
output directory.  By default the directory must not exist (the classic rule
that stops a job from clobbering another's output); ``overwrite=True``
replaces it whole, which is how a rerun recovers from a stopped or failed
earlier run.  Files go through Spark's commit protocol, so the marker only
appears once every task committed.

Counters are plain data: a job computes them as aggregate rows from a
materialised intermediate, never with accumulators, so retried or recomputed
tasks cannot count twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairflow.session import checkpoint_dir

#: Format name of SequenceFiles, whose ``key`` and ``value`` may have any type.
SEQUENCE_FILES = "typedbytes_seq"
COUNTER_SCHEMA = "counter_group string, name string, value bigint"


@dataclass
class JobResult:
    """What a finished job leaves behind."""

    output_path: str
    output: DataFrame
    counters: DataFrame | None = None


def publish(result: DataFrame, output_path: str, *, fmt: str = "parquet",
            overwrite: bool = False, name: str | None = None, **options) -> str:
    """Write ``result`` as part files and ``_SUCCESS`` into ``output_path``.

    Refuses an existing directory unless ``overwrite``; with ``overwrite`` the
    old directory, stray files included, is replaced.
    """
    from pairflow.sources.seqfile import write_columns

    spark = result.sparkSession
    if name:
        spark.sparkContext.setJobDescription(name)
    try:
        if fmt == SEQUENCE_FILES:
            if overwrite:
                raise ValueError("SequenceFiles are written to a new directory only")
            write_columns(result, output_path, **options)
        else:
            (result.write.mode("overwrite" if overwrite else "errorifexists")
             .format(fmt).options(**options).save(output_path))
    finally:
        if name:
            spark.sparkContext.setJobDescription(None)
    return output_path


def read_output(spark: SparkSession, output_path: str, schema: StructType | str | None = None,
                fmt: str = "parquet", **options) -> DataFrame:
    """Read a published job directory back (part files only)."""
    from pairflow.sources.seqfile import PAIR_SCHEMA, read_pairs

    if fmt == SEQUENCE_FILES:
        return read_pairs(spark, output_path, schema=schema or PAIR_SCHEMA)
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(output_path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder,
    so that several outputs derived from ``df`` read one computed copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def counters_from(df: DataFrame, group: str, **named_sums) -> DataFrame:
    """Counter rows ``(group, name, sum(column))`` from an aggregate frame."""
    if not named_sums:
        raise ValueError("no counters given")
    sums = df.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n)
                    for n, c in named_sums.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in named_sums)
    return sums.select(F.lit(group).alias("counter_group"),
                       F.expr(f"stack({len(named_sums)}, {stack}) as (name, value)"))


def run_job(spark: SparkSession, name: str, inputs: list[str] | str, output_path: str, mapper,
            reducer, *, input_format: str = "parquet", output_format: str = "parquet",
            overwrite: bool = False, input_schema: StructType | str | None = None,
            **map_reduce_options) -> JobResult:
    """Read every input (files, directories or globs; a union that keeps
    duplicates, and every input must match something), run ``map_reduce``
    and publish the result under the job's name.

    SequenceFiles (``SEQUENCE_FILES``) are read with ``input_schema``, such as
    ``key string, value int``, and written from any typed ``key`` and ``value``,
    so one job's output is the next one's input."""
    from pairflow.operators.pairs import map_reduce
    from pairflow.sources.seqfile import PAIR_SCHEMA, read_pairs

    paths = [inputs] if isinstance(inputs, str) else list(inputs)
    if not paths:
        raise ValueError("a job needs at least one input")
    if input_format == SEQUENCE_FILES:
        df = read_pairs(spark, paths, schema=input_schema or PAIR_SCHEMA)
    else:
        frames = [spark.read.format(input_format).load(p) for p in paths]
        df = frames[0]
        for f in frames[1:]:
            df = df.unionByName(f)
    result = map_reduce(df, mapper, reducer, **map_reduce_options)
    publish(result, output_path, fmt=output_format, overwrite=overwrite, name=name)
    schema = result.select("key", "value").schema if output_format == SEQUENCE_FILES else None
    return JobResult(output_path, read_output(spark, output_path, schema, fmt=output_format))
