import fnmatch
import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from pairflow.functions import paths as P
from pairflow.operators.globs import glob_join
from pairflow.plans import catalog as C
from pairflow.plans import requests as Q

ENTRY_SCHEMA = ("path string, fs_id int, kind string, bytes bigint, modified timestamp, "
                "accessed timestamp, replication int, block_size bigint, owner string, grp string, "
                "permission string, listed_at timestamp")
T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def entry(path, kind, size=0, at=0, owner="u1", perm="rw-r--r--", accessed=None, modified=0):
    return (path, 1, kind, size, T0 + timedelta(days=modified), accessed, 3 if kind == "File" else 0,
            0, owner, "g", perm, T0 + timedelta(days=at))


def tree():
    rows = [entry("/", "Directory"), entry("/user", "Directory"), entry("/user/a", "Directory"),
            entry("/user/a/out", "Directory"), entry("/user/a/out/j1", "Directory"),
            entry("/user/a/out/j1/_SUCCESS", "File"), entry("/user/a/out/j1/part-r-00000", "File", 10),
            entry("/user/a/out/j1/part-r-00001", "File", 0),
            entry("/user/a/out/j2", "Directory"), entry("/user/a/out/j2/_temporary", "Directory"),
            entry("/user/a/out/j2/part-r-00000", "File", 7),
            entry("/data/x y/é.txt", "File", 5, perm="rw-rw-rw-"),  # parent not listed
            entry("/tmp", "Directory", perm="rwxrwxrwt"), entry("/tmp/.hidden", "File", 3, at=2),
            entry("/tmp/.hidden", "File", 1, at=1),  # older crawl, arrives later
            entry("/tmp/.hidden", "File", 1, at=1)]  # exact repeat
    rows += [entry(f"/user/a/small/f{i}", "File", i) for i in range(12)]
    rows.append(entry("/user/a/small", "Directory"))
    return rows


def test_current_and_usage(spark, tables):
    rows = tree()
    base = tables(fs_entries=(rows, ENTRY_SCHEMA))
    cur = {r.path: r for r in C.catalog_current(spark, base).collect()}
    assert cur["/tmp/.hidden"].bytes == 3 and len(cur) == len({r[0] for r in rows})
    usage = {r.dir: (r.files, r.bytes, r.depth) for r in C.dir_usage_rollup(spark, base).collect()}
    files = {p: r.bytes for p, r in cur.items() if r.kind == "File"}
    for d, (n, b, depth) in usage.items():
        under = [p for p in files if d == "/" or p.startswith(d + "/")]
        assert (n, b) == (len(under), sum(files[p] for p in under))
        assert depth == (0 if d == "/" else d.count("/"))
    small = {r.dir: (r.files, r.small_files) for r in C.small_files_report(spark, base).collect()}
    assert small == {"/user/a/small": (12, 12)}
    audit = {r.path for r in C.permission_audit(spark, base).collect()}
    assert audit == {"/data/x y/é.txt"}


def test_listing_forms_and_globs(spark, tables):
    base = tables(fs_entries=(tree(), ENTRY_SCHEMA))
    kids = {(r.dir, r.name) for r in C.file_listing_job(spark, base).collect()}
    assert ("/user/a/out/j1", "_SUCCESS") in kids and ("/user/a/out/j1", "part-r-00001") in kids
    assert ("/user/a/out/j2", "_temporary") in kids and ("/", "tmp") not in kids
    forms = spark.createDataFrame([("xabc",), ("xAbc",), ("x",)], "name string").select(
        "name", F.col("name").rlike(P.name_form_regex("x@")).alias("m"))
    assert {r.name: r.m for r in forms.collect()} == {"xabc": True, "xAbc": False, "x": False}
    paths = sorted({r[0] for r in tree()})
    pats = ["/user/*/out/*", "/user/a/out/j?/part-*", "/*", "/tmp/.*", "/data/x y/*.txt", "/nope/*"]
    pdf = spark.createDataFrame([(p,) for p in pats], "pattern string")
    got = {(r.pattern, r.path) for r in glob_join(pdf, "pattern", spark.createDataFrame(
        [(p,) for p in paths], "path string"), "path").collect()}

    def match(pat, path):
        ps, qs = pat.split("/"), path.split("/")
        return len(ps) == len(qs) and all(
            re.fullmatch(fnmatch.translate(a).replace(".*", "[^/]*").replace("(?s:", "(?:"), b)
            for a, b in zip(ps, qs))
    assert got == {(a, b) for a in pats for b in paths if match(a, b)}


def test_job_output_and_requests(spark, tables):
    runs = [("j1", "n", "a", ["/user/a/out/*"], "/user/a/out/j1", 1, "m", "r", {}, T0, T0, "SUCCEEDED"),
            ("j2", "n", "a", ["/nope", "/user/a/small/f1"], "/user/a/out/j2", 1, "m", "r", {}, T0, None, "RUNNING"),
            ("j3", "n", "a", [], "/user/a/out/j3", 1, "m", "r", {}, T0, T0, "FAILED")]
    run_schema = ("job_id string, job_name string, owner string, inputs array<string>, output_path string, "
                  "reduce_tasks int, mapper_src string, reducer_src string, conf map<string,string>, "
                  "submitted_at timestamp, finished_at timestamp, state string")
    reqs = [(1, "copy", "/user/a/out/j1/", "/tmp", T0, "u"), (2, "copy", "/missing", "/tmp", T0, "u"),
            (3, "copy", "/user/a/small/f1", "/tmp/.hidden", T0, "u"), (4, "delete", "/user/a/small/f*", None, T0, "u"),
            (5, "rename", "/tmp", "/user", T0, "u"), (6, "mkdir", "/new", None, T0, "u"),
            (7, "delete_dir", "/zz/*", None, T0, "u")]
    req_schema = "req_id bigint, op string, src string, dst string, requested_at timestamp, requested_by string"
    base = tables(fs_entries=(tree(), ENTRY_SCHEMA), job_runs=(runs, run_schema), fs_requests=(reqs, req_schema))
    integ = {r.job_id: (r.status, r.parts, r.bytes, r.empty_parts) for r in C.job_output_integrity(spark, base).collect()}
    assert integ == {"j1": ("complete", 2, 10, 1), "j2": ("incomplete", 1, 7, 0),
                     "j3": ("missing", 0, 0, 0)}
    orphans = {r.path for r in C.orphan_outputs(spark, base).collect()}
    assert orphans == {"/user/a/out/j2"}
    check = {r.job_id: (r.matched_inputs, r.ok_inputs, r.all_inputs, r.output_exists)
             for r in Q.job_submit_check(spark, base).collect()}
    assert check == {"j1": (1, True, True, True), "j2": (1, True, False, True), "j3": (0, False, True, False)}
    pre = {r.req_id: (r.matched, r.status) for r in Q.fs_request_preflight(spark, base).collect()}
    assert pre == {1: (1, "ok"), 2: (0, "missing_source"), 3: (1, "target_is_file"), 4: (12, "ok"),
                   5: (1, "target_exists"), 6: (0, "ok"), 7: (0, "no_match")}
    copies = {(r.req_id, r.src_path): (r.dst_path, r.status) for r in Q.copy_plan(Q.requested(spark, base).where("op = 'copy'"), Q.listed_kinds(spark, base)).collect()}
    assert copies[(1, "/user/a/out/j1")] == ("/tmp/j1", None)
    assert copies[(1, "/user/a/out/j1/_SUCCESS")] == ("/tmp/j1/_SUCCESS", None)
    assert copies[(2, "/missing")] == (None, "missing_source")
    assert copies[(3, "/user/a/small/f1")] == (None, "target_is_file")
    assert len([k for k in copies if k[0] == 1]) == 4


def test_daily_merge_is_idempotent_and_resumes(spark, tables, tmp_path):
    rows = tree() + [entry("/user/a/small/f1", "File", 99, at=3, modified=3),
                     entry("/late", "File", 1, at=0), entry("/late", "File", 2, at=4)]
    base = tables(fs_entries=(rows, ENTRY_SCHEMA))
    entries = C.listings(spark, base)
    day = F.to_date("listed_at")
    days = sorted(r[0] for r in entries.select(day).distinct().collect())
    path = str(tmp_path / "catalog")
    C.merge_days(entries.where(day.isin(days[0], days[-1])), path)  # stop after two days, the last one early
    before = sorted(tuple(r) for r in C.catalog_history(spark, path).collect())
    C.merge_days(entries.where(day == days[-1]), path)  # the same batch again
    assert sorted(tuple(r) for r in C.catalog_history(spark, path).collect()) == before
    left = C.unmerged_days(entries, path)
    assert {r[0] for r in left.select(day).distinct().collect()} == set(days[1:-1])
    C.merge_days(left, path)  # restart
    resumed = C.catalog_history(spark, path)
    got = {r.path: r for r in resumed.collect()}
    assert got["/user/a/small/f1"].bytes == 99 and got["/user/a/small/f1"].changed
    assert got["/user/a/small/f1"].versions == 2 and got["/late"].versions == 2
    assert got["/tmp/.hidden"].versions == 2 and got["/tmp/.hidden"].bytes == 3
    assert not got["/user/a"].changed and got["/user/a"].versions == 1


def test_job_input_bytes(spark, tables):
    runs = [("j1", "n", "a", ["/user/a/small", "/user/a/small/f3", "/user/a/out/*/part-*", "/nope"],
             "/o1", 1, "m", "r", {}, T0, T0, "SUCCEEDED")]
    run_schema = ("job_id string, job_name string, owner string, inputs array<string>, output_path string, "
                  "reduce_tasks int, mapper_src string, reducer_src string, conf map<string,string>, "
                  "submitted_at timestamp, finished_at timestamp, state string")
    base = tables(fs_entries=(tree(), ENTRY_SCHEMA), job_runs=(runs, run_schema))
    (r,) = Q.job_input_bytes(spark, base).collect()
    # 12 small files (0..11 bytes), f3 again, and three part files (10, 0, 7 bytes)
    assert (r.input_files, r.input_bytes, r.missing_inputs) == (16, sum(range(12)) + 3 + 17, 1)
