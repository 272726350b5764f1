"""Reports against plain Python over the same rows, on the smallest tables and the ones with odd rows."""

import re
import struct
from collections import defaultdict

import duckdb
import pytest
from pairflow.plans import catalog, records, requests


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    if not (data_dir / request.param).is_dir():
        pytest.skip(f"no {request.param} tables")
    return str(data_dir / request.param)


def table(base, name, columns="*"):
    return duckdb.sql(f"SELECT {columns} FROM '{base}/{name}.parquet'").fetchall()


def current(base):
    """Latest listing of every path: kind, bytes, owner."""
    rows = sorted(table(base, "fs_entries", "path, listed_at, kind, bytes, owner"), key=lambda r: r[1])
    return {path: (kind, size, owner) for path, _, kind, size, owner in rows}


def split_words(body):
    return [w.lower() for w in re.split("[ \t\r\n]+", body) if w]


def test_inputs_of_jobs(spark, base):
    held = defaultdict(set)
    for path, pos in table(base, "tb_records", "file_path, record_pos"):
        held[path].add(pos)

    def named(given):
        if "*" in given or "?" in given:
            form = re.compile("".join("[^/]*" if c == "*" else "[^/]" if c == "?" else re.escape(c) for c in given), re.DOTALL)
            return [p for p in held if form.fullmatch(p)]
        return [p for p in held if p == given or p.rsplit("/", 1)[0] == given]

    expected = []
    for job, inputs in table(base, "job_runs", "job_id, inputs"):
        found = [named(x) for x in inputs]
        hit = sum(map(bool, found))
        status = "no_input" if not hit else "ok" if hit == len(found) else "partial"
        expected.append((job, sum(map(len, found)), sum(len(held[p]) for x in found for p in x), status))
    assert sorted(map(tuple, requests.multi_path_scan(spark, base).select("job_id", "files", "records", "status").collect())) == sorted(expected)


def test_stale_staging(spark, base):
    now = max(r[0] for r in table(base, "fs_entries", "listed_at"))
    jobs, held, expected = {r[0]: r[1:] for r in table(base, "job_runs", "job_id, state, finished_at")}, current(base), []
    for path, (kind, *_) in held.items():
        found = re.fullmatch("/user/[^/]+/\\.staging/([^/]+)", path)
        if found and kind == "Directory":
            state, ended = jobs.get(found[1], (None, None))
            if found[1] not in jobs or ended and (now - ended).total_seconds() >= 7 * 86400:
                sizes = [size for p, (k, size, _) in held.items() if p.startswith(path + "/") and k == "File"]
                expected.append((path, found[1] if found[1] in jobs else None, state, len(sizes), sum(sizes)))
    assert sorted(map(tuple, catalog.stale_staging_report(spark, base).select("path", "job_id", "state", "files", "bytes").collect()), key=str) == sorted(expected, key=str)


def test_size_quantiles(spark, base):
    sizes = defaultdict(list)
    for kind, size, owner in current(base).values():
        if kind == "File":
            sizes[owner].append(size)
    found = {r.owner: r for r in catalog.approx_file_size_quantiles(spark, base).collect()}
    assert set(found) == set(sizes)
    for owner, held in sizes.items():
        held.sort()
        r, slack = found[owner], 0.01 * len(held) + 1
        assert r.files == len(held)
        for value, q in ((r.p50, 0.5), (r.p95, 0.95)):
            ranks = [i + 1 for i, x in enumerate(held) if x == value]
            assert ranks and ranks[0] - slack <= q * len(held) <= ranks[-1] + slack
