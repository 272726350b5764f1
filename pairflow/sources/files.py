"""Files as tables: listing trees, reading whole files and writing named files.

All filesystem calls run on executors through ``pyarrow.fs``; the driver only
drives rounds.  A tree is listed level by level: each round lists the
directories found by the previous round in parallel tasks, so a wide tree is
spread over the cluster and the number of rounds is the tree's depth.

Unlike Spark's ``binaryFile`` source, these keep empty files and names that
start with ``_`` or ``.``.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairflow.operators.jobs import materialize
from pairflow.operators.pairs import with_positions

LISTING_SCHEMA = "path string, kind string, bytes bigint, modified timestamp"
STATUS_SCHEMA = "path string, bytes bigint, status string"
#: Bytes of a file that are in memory at once while it is copied.
COPY_CHUNK = 4 << 20
#: Bytes of whole files in one Arrow batch.
READ_BYTES = 64 << 20


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """A pyarrow filesystem and the path inside it for a URI or local path."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def _join(root: str, rel: str) -> str:
    return root.rstrip("/") + "/" + rel.lstrip("/")


def path_info(uri: str) -> pafs.FileInfo:
    fs, p = filesystem(uri)
    return fs.get_file_info(p)


def exists(uri: str) -> bool:
    return path_info(uri).type != pafs.FileType.NotFound


def _kind(t: pafs.FileType) -> str:
    if t == pafs.FileType.Directory:
        return "Directory"
    if t == pafs.FileType.NotFound:
        return "None"
    return "File"


def _list_batch(root: str):
    """mapInArrow function: list the direct children of each directory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        for b in batches:
            out = {"path": [], "kind": [], "bytes": [], "modified": []}
            for rel in b.column("path").to_pylist():
                sel = pafs.FileSelector(_join(base, rel) if rel != "/" else base,
                                        allow_not_found=True, recursive=False)
                for info in fs.get_file_info(sel):
                    out["path"].append(("/" + rel.strip("/") + "/" if rel != "/" else "/") + info.base_name)
                    k = _kind(info.type)
                    out["kind"].append(k)
                    out["bytes"].append(info.size if k == "File" else 0)
                    out["modified"].append(info.mtime)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("path", pa.string()), ("kind", pa.string()), ("bytes", pa.int64()),
                ("modified", pa.timestamp("us", tz="UTC"))]))
    return run


def list_dirs(dirs: DataFrame, root: str, path_col: str = "path") -> DataFrame:
    """Direct children of each directory in ``dirs`` (paths relative to
    ``root``, written ``/a/b``).  A missing directory gives no rows."""
    return dirs.select(F.col(path_col).alias("path")).mapInArrow(_list_batch(root), LISTING_SCHEMA)


def walk(spark: SparkSession, root: str, start: str = "/") -> DataFrame:
    """Every path below ``start`` (relative to ``root``), listed level by level.

    Each level is written to a checkpoint so the plan stays one level deep.
    """
    frontier = spark.createDataFrame([(start,)], "path string")
    levels = []
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    while True:
        level = materialize(list_dirs(frontier.repartition(parts), root))
        if level.isEmpty():
            break
        levels.append(level)
        frontier = level.where(F.col("kind") == "Directory").select("path")
    if not levels:
        return spark.createDataFrame([], LISTING_SCHEMA)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def _expand_batch(root: str, schema: pa.Schema):
    """mapInArrow function: list the directory each row has come to, up to its next wildcard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        for b in batches:
            out = []
            for row in b.to_pylist():
                segments = row["rest"]
                n = next(i for i, x in enumerate(segments) if "*" in x)
                folder = "/".join([row["path"], *segments[:n]])
                if fs.get_file_info(base.rstrip("/") + folder).type != pafs.FileType.Directory:
                    continue
                wanted = re.compile(".*".join(map(re.escape, segments[n].split("*"))), re.DOTALL)
                for info in fs.get_file_info(pafs.FileSelector(base.rstrip("/") + folder)):
                    if wanted.fullmatch(info.base_name):
                        out.append({"pattern": row["pattern"], "path": f"{folder}/{info.base_name}", "rest": segments[n + 1:], "name": info.base_name, "kind": _kind(info.type)})
            yield pa.RecordBatch.from_pylist(out, schema=schema)
    return run


def list_patterns(patterns: DataFrame, root: str) -> DataFrame:
    """``pattern, path, name, kind`` of what lies in the directories that each pattern names.

    A ``*`` stands for any run of characters within one name; all names count, also those
    with a leading ``_`` or ``.``.  A pattern with a ``*`` gets ``/*`` appended unless it ends
    so; one without lists the children of its directory.  Paths are relative to ``root``.

    Patterns are expanded one wildcard at a time in parallel tasks, and only directories
    that match so far are listed.
    """
    spark = patterns.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    whole = F.when(F.endswith("pattern", F.lit("/*")), F.col("pattern")).otherwise(F.concat(F.rtrim("pattern", F.lit("/")), F.lit("/*")))
    left = patterns.select("pattern").distinct().select("pattern", F.lit("").alias("path"), F.filter(F.split(whole, "/"), lambda x: x != "").alias("rest"))
    kind = StructType(left.schema.fields[:3] + StructType().add("name", "string").add("kind", "string").fields)
    found = []
    while not left.isEmpty():
        level = materialize(left.repartition(parts).mapInArrow(_expand_batch(root, to_arrow_schema(kind)), kind))
        found.append(level.where(F.size("rest") == 0))
        left = level.where((F.size("rest") > 0) & (F.col("kind") == "Directory")).select("pattern", "path", "rest")
    if not found:
        return spark.createDataFrame([], "pattern string, path string, name string, kind string")
    return reduce(DataFrame.unionByName, found).select("pattern", "path", "name", "kind")


def _read_batch(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        schema = pa.schema([("path", pa.string()), ("content", pa.binary())])
        for b in batches:
            paths, contents, held = [], [], 0
            for rel in b.column("path").to_pylist():
                with fs.open_input_stream(_join(base, rel)) as f:
                    contents.append(f.read())
                paths.append(rel)
                held += len(contents[-1])
                if held >= READ_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(contents, pa.binary())], schema=schema)
                    paths, contents, held = [], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(contents, pa.binary())], schema=schema)
    return run


def read_files(files: DataFrame, root: str, path_col: str = "path") -> DataFrame:
    """Whole content of each listed file as ``binary`` (empty files included).

    A task holds READ_BYTES and one file more."""
    return files.select(F.col(path_col).alias("path")).mapInArrow(
        _read_batch(root), "path string, content binary")


def _write_batch(root: str, path_col: str, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        for b in batches:
            out = {"path": [], "bytes": [], "status": []}
            for rel, text in zip(b.column(path_col).to_pylist(), b.column(text_col).to_pylist()):
                data = (text or "").encode("utf-8")
                target = _join(base, rel)
                parent = target.rsplit("/", 1)[0]
                fs.create_dir(parent, recursive=True)
                info = fs.get_file_info(target)
                if info.type != pafs.FileType.NotFound:
                    # Retried write: an identical file is success, anything else is kept.
                    same = False
                    if info.type == pafs.FileType.File and info.size == len(data):
                        with fs.open_input_stream(target) as f:
                            same = f.read() == data
                    status = "written" if same else "conflict"
                else:
                    tmp = f"{parent}/.{target.rsplit('/', 1)[1]}.tmp-{uuid.uuid4().hex}"
                    with fs.open_output_stream(tmp) as f:
                        f.write(data)
                    fs.move(tmp, target)
                    status = "written"
                out["path"].append(rel)
                out["bytes"].append(len(data))
                out["status"].append(status)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("path", pa.string()), ("bytes", pa.int64()), ("status", pa.string())]))
    return run


def write_text_files(df: DataFrame, root: str, status_path: str, *, path_col: str = "path",
                     text_col: str = "text") -> DataFrame:
    """Write each row's text as exactly one file at ``root + path``.

    The root must not exist.  Each file is written under a temporary name and
    renamed, a retried task finding an identical file counts it as written,
    and an existing different file is never replaced (status 'conflict').
    The status rows are written to ``status_path`` in the same job, so the
    files are written once; the returned frame reads that table.
    """
    if exists(root):
        raise FileExistsError(f"target root exists: {root}")
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    status = (df.select(path_col, text_col).repartition(parts)
              .mapInArrow(_write_batch(root, path_col, text_col), STATUS_SCHEMA))
    status.write.mode("errorifexists").parquet(status_path)
    return spark.read.parquet(status_path)


def read_text_tree(spark: SparkSession, root: str, start: str = "/") -> DataFrame:
    """One row per file under ``root`` (relative ``path``, raw ``content``)."""
    files = walk(spark, root, start).where(F.col("kind") == "File").select("path", "bytes")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return read_files(dealt_by_size(files, "bytes", parts), root)


def _same_bytes(fs: pafs.FileSystem, a: str, b: str) -> tuple[bool, int, str]:
    """Whether two files are equal, and size and MD5 of the second."""
    same, size, digest = True, 0, hashlib.md5(usedforsecurity=False)
    with fs.open_input_stream(a) as fa, fs.open_input_stream(b) as fb:
        while True:
            x, y = fa.read(COPY_CHUNK) if same else b"", fb.read(COPY_CHUNK)
            same = same and x == y
            digest.update(y)
            size += len(y)
            if not y:
                return same, size, digest.hexdigest()


def _copy_file(fs: pafs.FileSystem, source: str, target: str) -> tuple[str, int, str]:
    """Copy one file unless the target exists; (status, size, MD5) of the target.

    The bytes go to a temporary name first, so a stop leaves no half-written target.
    """
    if fs.get_file_info(target).type == pafs.FileType.File:
        same, size, md5 = _same_bytes(fs, source, target)
        return ("identical" if same else "conflict"), size, md5
    parent, name = target.rsplit("/", 1)
    staged, size, digest = f"{parent}/.{name}.tmp-{uuid.uuid4().hex}", 0, hashlib.md5(usedforsecurity=False)
    with fs.open_input_stream(source) as f, fs.open_output_stream(staged) as out:
        while data := f.read(COPY_CHUNK):
            out.write(data)
            digest.update(data)
            size += len(data)
    fs.move(staged, target)
    return "copied", size, digest.hexdigest()


def _copy_batch(src_root: str, dst_root: str, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, sbase = filesystem(src_root)
        _, dbase = filesystem(dst_root)
        made: dict[str, bool] = {}

        def directory(path: str) -> bool:
            """Make a directory and those above it; false if one of them is a file."""
            if len(path) <= len(dbase.rstrip("/")):
                return True
            if path not in made:
                kind = fs.get_file_info(path).type
                made[path] = kind == pafs.FileType.Directory or kind == pafs.FileType.NotFound and directory(path.rsplit("/", 1)[0])
                if made[path] and kind == pafs.FileType.NotFound:
                    fs.create_dir(path, recursive=True)
            return made[path]

        for b in batches:
            found = []
            for src, dst in zip(b.column("src").to_pylist(), b.column("dst").to_pylist()):
                source, target = _join(sbase, src), _join(dbase, dst)
                kind = fs.get_file_info(source).type
                if kind == pafs.FileType.NotFound:
                    found.append(("missing_source", None, None))
                elif kind == pafs.FileType.Directory:
                    found.append(("copied" if directory(target) else "conflict", None, None))
                elif not directory(target.rsplit("/", 1)[0]) or fs.get_file_info(target).type == pafs.FileType.Directory:
                    found.append(("conflict", None, None))
                else:
                    found.append(_copy_file(fs, source, target))
            added = [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), pa.string()))] if found else [pa.array([], schema.field(n).type) for n in ("status", "size", "md5")]
            yield pa.RecordBatch.from_arrays([*b.columns, *added], schema=schema)
    return run


def dealt_by_size(rows: DataFrame, size_col: str, parts: int) -> DataFrame:
    """``rows`` in ``parts`` partitions of about equal total size: dealt out in the order of size."""
    order = with_positions(rows.withColumn(size_col, F.coalesce(size_col, F.lit(0))), size_col, parts)
    return order.withColumn("pos", F.col("pos") % parts).repartitionByRange(parts, "pos").drop("pos")


def copy_paths(plan: DataFrame, src_root: str, dst_root: str, status_path: str) -> DataFrame:
    """Carry out a copy plan (``src`` and ``dst``, relative to the two roots) in parallel tasks.

    Returns the plan's rows with ``status``, ``size`` and ``md5`` of the target: ``copied``;
    ``identical`` if it held the same bytes already, as when a task is run again;
    ``conflict`` if something else was there, which is left alone; or ``missing_source``.
    The rows are written once to ``status_path`` and read from there.
    """
    full = StructType([*plan.schema.fields]).add("status", "string").add("size", "long").add("md5", "string")
    plan.mapInArrow(_copy_batch(src_root, dst_root, to_arrow_schema(full)), full).write.mode("errorifexists").parquet(status_path)
    return plan.sparkSession.read.schema(full).parquet(status_path)


def copy_files(plan: DataFrame, src_root: str, dst_root: str, status_path: str) -> DataFrame:
    """:func:`copy_paths` with a file found identical counted as copied: ``src, dst, bytes, status``."""
    parts = int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    done = copy_paths(plan.select("src", "dst").repartition(parts), src_root, dst_root, status_path)
    status = F.when(F.col("status") == "identical", "copied").when(F.col("status") == "conflict", "target_exists").otherwise(F.col("status"))
    return done.select("src", "dst", F.col("size").alias("bytes"), status.alias("status"))


def copy_tree(spark: SparkSession, root: str, source: str, target: str, work_path: str) -> DataFrame:
    """Copy the directory ``source`` to ``target``, both below ``root``, without replacing any file.

    If ``target`` is a directory, the tree arrives in it under its own name.  Returns one row
    per source file: ``src_path, dst_path, status, bytes, md5`` of the target file, with the
    statuses of :func:`copy_paths`.  What was there before is noted first, so a task that is
    run again still reports its files as copied.
    """
    if path_info(_join(root, source)).type == pafs.FileType.NotFound:
        raise FileNotFoundError(source)
    there = path_info(_join(root, target)).type
    if there == pafs.FileType.File:
        raise FileExistsError(target)
    arrives = f"{target.rstrip('/')}/{source.rstrip('/').rsplit('/', 1)[1]}" if there == pafs.FileType.Directory else target
    moved = F.concat(F.lit(arrives), F.substring("path", len(source.rstrip("/")) + 1, 2**31 - 1))
    files = walk(spark, root, source).where(F.col("kind") == "File").select(F.col("path").alias("src"), moved.alias("dst"), "bytes")
    before = stat_paths(files.select("dst"), root, "dst").select(F.col("path").alias("dst"), F.col("exists").alias("before"))
    files.join(before, "dst").write.parquet(f"{work_path}/plan")
    plan = dealt_by_size(spark.read.parquet(f"{work_path}/plan"), "bytes", int(spark.conf.get("spark.sql.shuffle.partitions")))
    done = copy_paths(plan, root, root, f"{work_path}/done")
    status = F.when((F.col("status") == "identical") & ~F.col("before"), "copied").otherwise(F.col("status"))
    return done.select(F.col("src").alias("src_path"), F.col("dst").alias("dst_path"), status.alias("status"), F.col("size").alias("bytes"), "md5")


STAT_SCHEMA = ("path string, type string, exists boolean, is_file boolean, is_dir boolean, "
               "bytes bigint, modified timestamp, abs_path string")


def _stat_batch(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        for b in batches:
            rels = b.column("path").to_pylist()
            infos = fs.get_file_info([_join(base, r) for r in rels]) if rels else []
            out = {k: [] for k in ("path", "type", "exists", "is_file", "is_dir", "bytes",
                                   "modified", "abs_path")}
            for rel, info in zip(rels, infos):
                kind = _kind(info.type)
                found = kind != "None"
                out["path"].append(rel)
                out["type"].append(kind)
                out["exists"].append(found)
                out["is_file"].append(kind == "File")
                out["is_dir"].append(kind == "Directory")
                out["bytes"].append((info.size or 0) if kind == "File" else (0 if found else None))
                out["modified"].append(info.mtime if found else None)
                out["abs_path"].append(info.path if found else None)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("path", pa.string()), ("type", pa.string()), ("exists", pa.bool_()),
                ("is_file", pa.bool_()), ("is_dir", pa.bool_()), ("bytes", pa.int64()),
                ("modified", pa.timestamp("us", tz="UTC")), ("abs_path", pa.string())]))
    return run


def stat_paths(paths: DataFrame, root: str, path_col: str = "path") -> DataFrame:
    """Type (File, Directory or None), size, modification time and absolute
    path of every path (relative to ``root``), probed in batches on
    executors; a missing path gives type None instead of an error."""
    spark = paths.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (paths.select(F.col(path_col).alias("path")).repartition(parts)
            .mapInArrow(_stat_batch(root), STAT_SCHEMA))
