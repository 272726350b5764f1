from collections import deque
from datetime import datetime, timedelta, timezone


from pairflow.plans import history as H
from pairflow.streaming import jobs as SJ

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
RUN_SCHEMA = ("job_id string, job_name string, owner string, inputs array<string>, output_path string, "
              "reduce_tasks int, mapper_src string, reducer_src string, conf map<string,string>, "
              "submitted_at timestamp, finished_at timestamp, state string")
ATTEMPT_SCHEMA = ("attempt_id string, job_id string, task_type string, task_no int, attempt_no int, "
                  "state string, host string, split_path string, split_start bigint, split_length bigint, "
                  "started_at timestamp, finished_at timestamp")
COUNTER_SCHEMA = "attempt_id string, counter_group string, counter_name string, value bigint, reported_at timestamp"


def run(job, inputs, out, minutes):
    return (job, " Job ", "u", inputs, out, 1, "m", "r", {"k": "v"}, T0 + timedelta(minutes=minutes),
            T0 + timedelta(minutes=minutes + 1), "SUCCEEDED")


def test_lineage_matches_breadth_first_search(spark, tables):
    runs = [run("a", ["/in"], "/o/a", 0), run("b", ["/o/a"], "/o/b", 1),
            run("c", ["/o/b/part-00000"], "/o/c", 2), run("d", ["/o/*/part-*"], "/o/d", 3),
            run("e", ["/o/a", "/o/c"], "/o/e", 4), run("f", ["/o/e"], "/o/f", 5),
            run("x", ["/o/f"], "/o/x", -1)]  # submitted before f: not fed by it
    base = tables(job_runs=(runs, RUN_SCHEMA))
    got = {(r.job_id, r.upstream_job_id): r.depth for r in H.job_lineage(spark, base).collect()}
    edges = {(r.job_id, r.upstream_job_id) for r in H.feeds(spark.read.parquet(base + "/job_runs.parquet")).collect()}
    want = {}
    for job in {j for j, _ in edges}:
        seen, q = {}, deque([(job, 0)])
        while q:
            cur, d = q.popleft()
            for j, up in edges:
                if j == cur and up not in seen:
                    seen[up] = d + 1
                    q.append((up, d + 1))
        want.update({(job, up): d for up, d in seen.items()})
    assert got == want
    assert got[("f", "a")] == 2 and ("x", "f") not in got and got[("d", "c")] == 1


def test_counters_ignore_repeats_late_reports_and_retries(spark, tables):
    attempts = [("a1", "j", "m", 0, 0, "FAILED", "h", None, None, None, T0, T0),
                ("a2", "j", "m", 0, 1, "SUCCEEDED", "h", None, None, None, T0, T0),
                ("a3", "j", "m", 1, 0, "SUCCEEDED", "h", None, None, None, T0, T0)]
    t = lambda s: T0 + timedelta(seconds=s)
    reports = [("a1", "g", "n", 50, t(1)), ("a2", "g", "n", 10, t(1)), ("a2", "g", "n", 30, t(3)),
               ("a2", "g", "n", 30, t(3)), ("a2", "g", "n", 20, t(2)),  # repeat, then a late older one
               ("a3", "g", "n", 5, t(1)), ("ghost", "g", "n", 99, t(1))]
    base = tables(task_attempts=(attempts, ATTEMPT_SCHEMA), task_counters=(reports, COUNTER_SCHEMA))
    got = [(r.job_id, r.value, r.tasks) for r in H.job_counters_report(spark, base).collect()]
    assert got == [("j", 35, 2)]


def test_streams_with_restart_match_batch(spark, tmp_path):
    attempts = spark.createDataFrame(
        [("a1", "j", "m", 0, 0, "SUCCEEDED", "h", None, None, None, T0, T0)], ATTEMPT_SCHEMA)
    t = lambda s: T0 + timedelta(seconds=s)
    batches = [[("a1", "g", "n", 10, t(1)), ("a1", "org.apache.hadoop.mapreduce.TaskCounter", "MAP_INPUT_RECORDS", 5, t(10))],
               [("a1", "g", "n", 30, t(70)), ("a1", "org.apache.hadoop.mapreduce.TaskCounter", "MAP_INPUT_RECORDS", 20, t(80))],
               [("a1", "g", "n", 20, t(50)), ("a1", "g", "n", 10, t(1)),  # late and repeated
                ("a1", "org.apache.hadoop.mapreduce.TaskCounter", "MAP_INPUT_RECORDS", 12, t(40))]]
    src = tmp_path / "src"
    table, ckpt = str(tmp_path / "latest"), str(tmp_path / "ckpt")
    ptable, pckpt = str(tmp_path / "progress"), str(tmp_path / "pckpt")
    for i, rows in enumerate(batches):  # each round stops, then restarts from the checkpoint
        spark.createDataFrame(rows, COUNTER_SCHEMA).write.parquet(str(src / f"b{i}"))
        stream = spark.readStream.schema(COUNTER_SCHEMA).option("recursiveFileLookup", "true").parquet(str(src))
        latest = SJ.latest_reports(stream, table, ckpt)
        SJ.distinct_progress(stream, ptable, pckpt)
    totals = [(r.counter_name, r.value) for r in SJ.counter_totals(latest, attempts).orderBy("counter_name").collect()]
    assert totals == [("MAP_INPUT_RECORDS", 20), ("n", 30)]
    win = sorted((r.window_start.minute, r.records) for r in SJ.progress_windows(spark, ptable, attempts).collect())
    assert win == [(0, 12), (1, 8)]


def test_current_rows_after_a_replayed_batch(spark, tmp_path):
    from pairflow.streaming.tables import current_rows, into_table

    schema = "k string, v long, at long"
    batches = [[("a", 1, 5), ("b", 1, 1)], [("a", 2, 3), ("c", 7, 2)], [("b", 4, 9)],
               [("a", 9, 6), ("c", 1, 1)], [("d", 3, 3)]]
    for order, want in ((None, {"a": 9, "b": 4, "c": 1, "d": 3}),
                        ("at", {"a": 9, "b": 4, "c": 7, "d": 3})):
        path = str(tmp_path / f"t-{order}")
        assert current_rows(spark, path, schema, ["k"], order).count() == 0
        for i, rows in enumerate(batches):
            into_table(path)(spark.createDataFrame(rows, schema), i)
            if i == 2:  # a replayed batch changes nothing
                into_table(path)(spark.createDataFrame(rows, schema), i)
        assert {r.k: r.v for r in current_rows(spark, path, schema, ["k"], order).collect()} == want
