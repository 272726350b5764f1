"""Values at the edges of what the jobs accept: odd characters, large numbers, late days."""

import statistics
import struct
from datetime import datetime

import pytest
from pairflow.functions.payloads import decode
from pairflow.plans import catalog, history, records
from pairflow.sources import seqfile


def string(data: bytes) -> bytes:
    return b"\x07" + struct.pack(">i", len(data)) + data


def test_string_keys_with_line_separators_stay_apart(spark):
    texts = ["a\u0085", "a\u2028", "a\u2029", 'q"\\', ""]
    rows = [(string(t.encode()),) for t in texts] + [(string(b"\xffx"),)]
    found = spark.createDataFrame(rows, "k binary").select(decode("k", "text").alias("d")).select("d.text").collect()
    import json

    assert [json.loads(r.text) for r in found] == [*texts, "�x"]


def test_median_of_values_near_the_64_bit_limit(spark):
    top = 2**63 - 1
    rows = spark.createDataFrame([("a", top), ("a", top - 2), ("b", 3)], "k string, v long")
    found = {r.k: r.median for r in records.exact_median(rows, "k", "v").collect()}
    assert found == {"a": float(top - 1), "b": 3.0}


def test_vlong_round_trip():
    for i in [0, 127, 128, -112, -113, 255, 256, -256, -257, 2**31, -2**63, 2**63 - 1]:
        out = bytearray()
        seqfile.write_vlong(out, i)
        assert seqfile.read_vlong(bytes(out), 0) == (i, len(out))


def test_writing_no_pairs(spark, tmp_path):
    rows = spark.createDataFrame([], "file string, key binary, value binary, f string, p long")
    found = seqfile.write_pairs(rows, str(tmp_path / "out"), str(tmp_path / "manifest"), src_file_col="f", src_pos_col="p")
    assert found.count() == 0
    assert (tmp_path / "out" / "_SUCCESS").exists()


def test_long_lineage_is_complete(spark):
    edges = spark.createDataFrame([(f"j{i + 1}", f"j{i}") for i in range(5)], "job_id string, upstream_job_id string")
    assert history.transitive_upstream(edges).count() == 15


def test_an_older_day_that_arrives_late_is_merged(spark, tmp_path):
    row = lambda path, day: (path, "File", day, datetime(2026, 3, day), datetime(2026, 3, day, 5))
    schema = "path string, kind string, bytes long, modified timestamp, listed_at timestamp"
    table = str(tmp_path / "catalog")
    catalog.merge_days(spark.createDataFrame([row("/a", 2), row("/a", 4), row("/b", 5)], schema), table)
    late = spark.createDataFrame([row("/a", 2), row("/a", 3), row("/c", 1)], schema)
    catalog.merge_days(catalog.unmerged_days(late, table), table)
    found = {r.path: (r.bytes, r.versions) for r in catalog.catalog_history(spark, table).collect()}
    assert found == {"/a": (4, 3), "/b": (5, 1), "/c": (1, 1)}


def test_an_empty_key_counts_as_a_key(spark, tables):
    base = tables(tb_records=([("/data/pairs/s/part-m-0", 0, b"", b"\x01\x01"), ("/data/pairs/s/part-m-0", 9, b"x", b"\x01\x01")],
                              "file_path string, record_pos long, key_tb binary, value_tb binary"))
    assert [r.approx_keys for r in records.approx_distinct_keys(spark, base).collect()] == [2]


def test_exact_median_of_a_key_with_most_values(spark):
    rows = spark.range(20_000).selectExpr("if(id % 10 = 0, concat('k', id % 100), 'hot') AS k", "(id * 7919) % 10007 AS v")
    held = {}
    for r in rows.collect():
        held.setdefault(r.k, []).append(r.v)
    found = {r.k: (r.n, r.median) for r in records.exact_median(rows.repartition(7), "k", "v").collect()}
    assert found == {k: (len(v), statistics.median(v)) for k, v in held.items()}


def test_seqfile_writer_streams_files_in_turn(spark, tmp_path):
    rows = spark.range(25_000).selectExpr("concat('d/', id % 3) AS file", "cast('k' AS binary) AS key", "cast(string(id) AS binary) AS value", "'s' AS src_file", "id AS src_pos")
    ordered = rows.repartition(2, "file").sortWithinPartitions("file", "src_pos")
    for block in (False, True):
        root = str(tmp_path / f"out{block}")
        found = seqfile.write_pairs(ordered, root, str(tmp_path / f"manifest{block}"), block=block)
        back = seqfile.read_pairs(spark, root + "/d").selectExpr("concat('d/', regexp_extract(path, '([^/]*)$', 1)) AS file", "offset", "item", "value")
        assert back.join(found, ["file", "offset", "item"]).where("value = cast(string(src_pos) AS binary)").count() == 25_000
    with pytest.raises(Exception, match="must follow each other"):
        seqfile.write_pairs(rows.coalesce(1), str(tmp_path / "mixed"), str(tmp_path / "m"))
