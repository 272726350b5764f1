"""Reading and writing tables in a format named or implied by the path.

``.csv`` and ``.tsv`` are delimited text without a header, quoted where
needed (RFC 4180 style, a quote doubled inside quotes) and with white space
kept, so every row reads back whole; ``.json`` is JSON lines; ``.parquet``,
``.orc``, ``.xml`` and ``.txt`` map to Spark's sources.  A ``.gz`` suffix
compresses the text formats.  Writers refuse an existing target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TEXT_OPTIONS = {"header": "false", "quote": '"', "escape": '"',
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def format_of(path: str) -> tuple[str, dict]:
    """Spark source name and options implied by a path's extension."""
    p = path.rstrip("/").lower()
    opts: dict = {}
    if p.endswith(".gz"):
        opts["compression"] = "gzip"
        p = p[:-3]
    ext = p.rsplit(".", 1)[-1] if "." in p.rsplit("/", 1)[-1] else ""
    if ext == "csv":
        return "csv", {**_TEXT_OPTIONS, **opts}
    if ext == "tsv":
        return "csv", {**_TEXT_OPTIONS, "sep": "\t", **opts}
    if ext in ("json", "jsonl"):
        return "json", opts
    if ext == "txt":
        return "text", opts
    if ext == "xml":
        return "xml", {"rowTag": "row", "rootTag": "rows", **opts}
    if ext in ("parquet", "orc"):
        return ext, {}
    raise ValueError(f"cannot tell the format of {path!r}; name it explicitly")


def write_table(df: DataFrame, path: str, fmt: str | None = None, **options) -> str:
    """Write ``df`` to a new target in the named or implied format."""
    f, opts = (fmt, {}) if fmt else format_of(path)
    df.write.mode("errorifexists").format(f).options(**{**opts, **options}).save(path)
    return path


def read_table(spark: SparkSession, path: str, schema: StructType | str | None = None,
               fmt: str | None = None, **options) -> DataFrame:
    """Read a target in the named or implied format, with an optional schema."""
    f, opts = (fmt, {}) if fmt else format_of(path)
    opts.pop("compression", None)
    reader = spark.read.format(f).options(**{**opts, **options})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
