import pytest
from pairflow.sources.tables import read_table, write_table


def test_retry_of_identical_file_is_success(spark, tmp_path):
    from pairflow.sources import files as fmod

    root = tmp_path / "r"
    (root / "d").mkdir(parents=True)
    (root / "d" / "f.txt").write_text("same")
    (root / "d" / "g.txt").write_text("other")
    run = fmod._write_batch(str(root), "path", "text")
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"path": ["/d/f.txt", "/d/g.txt", "/d/h.txt"],
                                        "text": ["same", "changed", "new"]})
    out = next(run(iter([batch]))).to_pydict()
    assert out["status"] == ["written", "conflict", "written"]
    assert (root / "d" / "g.txt").read_text() == "other"


def test_export_formats_round_trip(spark, tmp_path):
    rows = [("string", '"a,b"', 1), ("string", '"tab\there"', 2), ("string", '"quote ""x"""', 3),
            ("string", '"ñé"', 4), ("string", '" lead"', 5)]
    df = spark.createDataFrame(rows, "k string, t string, n long")
    for name in ("x.csv.gz", "x.tsv", "x.json", "x.parquet"):
        target = str(tmp_path / name)
        write_table(df, target)
        with pytest.raises(Exception):
            write_table(df, target)
        back = read_table(spark, target, "k string, t string, n long")
        assert sorted(tuple(r) for r in back.collect()) == sorted(rows), name
    assert any(p.name.endswith(".gz") for p in (tmp_path / "x.csv.gz").iterdir())


def test_copy_files(spark, tmp_path):
    from pairflow.sources.files import copy_files

    src = tmp_path / "src"
    (src / "d" / "e").mkdir(parents=True)
    (src / "d" / "a.txt").write_text("alpha")
    (src / "d" / "e" / "b.txt").write_text("")
    dst = tmp_path / "dst"
    (dst / "copy").mkdir(parents=True)
    (dst / "copy" / "a.txt").write_text("alpha")  # identical: a retried copy
    plan = spark.createDataFrame(
        [("/d", "/copy", "Directory"), ("/d/a.txt", "/copy/a.txt", "File"),
         ("/d/e", "/copy/e", "Directory"), ("/d/e/b.txt", "/copy/e/b.txt", "File"),
         ("/d/zz", "/copy/zz", "File"), ("/d/a.txt", "/other/a.txt", "File")],
        "src string, dst string, kind string")
    (dst / "other").mkdir()
    (dst / "other" / "a.txt").write_text("different")
    got = {(r.src, r.dst): r.status for r in copy_files(plan, str(src), str(dst), str(tmp_path / "st")).collect()}
    assert got == {("/d", "/copy"): "copied", ("/d/a.txt", "/copy/a.txt"): "copied",
                   ("/d/e", "/copy/e"): "copied", ("/d/e/b.txt", "/copy/e/b.txt"): "copied",
                   ("/d/zz", "/copy/zz"): "missing_source", ("/d/a.txt", "/other/a.txt"): "target_exists"}
    assert (dst / "other" / "a.txt").read_text() == "different"
    assert (dst / "copy" / "e" / "b.txt").read_text() == ""
    assert (src / "d" / "a.txt").exists()


def test_stat_paths(spark, tmp_path):
    from pairflow.sources.files import stat_paths

    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "f.txt").write_text("12345")
    df = spark.createDataFrame([("/d",), ("/d/f.txt",), ("/missing",)], "path string")
    got = {r.path: (r.type, r.exists, r.is_file, r.is_dir, r.bytes) for r in
           stat_paths(df, str(tmp_path)).collect()}
    assert got == {"/d": ("Directory", True, False, True, 0),
                   "/d/f.txt": ("File", True, True, False, 5),
                   "/missing": ("None", False, False, False, None)}


def test_copy_tree_replaces_nothing(spark, tmp_path):
    import hashlib

    from pairflow.sources.files import copy_tree

    files = {"a.txt": "alpha", "empty": "", ".hidden": "h", "sub/b c.txt": "x" * 100_000, "sub/é": "é"}
    for name, text in files.items():
        path = tmp_path / "r" / "data" / "text" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    (tmp_path / "r" / "backup" / "text" / "sub").mkdir(parents=True)
    (tmp_path / "r" / "backup" / "text" / "a.txt").write_text("alpha")
    (tmp_path / "r" / "backup" / "text" / "sub" / "é").write_text("other")
    held = dict(files) | {"sub/é": "other"}
    for run, new in enumerate(("copied", "identical")):
        found = copy_tree(spark, str(tmp_path / "r"), "/data/text", "/backup", str(tmp_path / f"work{run}")).collect()
        status = {"a.txt": "identical", "sub/é": "conflict"}
        assert {r.src_path: (r.dst_path, r.status, r.bytes, r.md5) for r in found} == {
            f"/data/text/{n}": (f"/backup/text/{n}", status.get(n, new), len(held[n].encode()), hashlib.md5(held[n].encode()).hexdigest()) for n in files}
    assert (tmp_path / "r" / "backup" / "text" / "sub" / "é").read_text() == "other"
    assert not [p for p in (tmp_path / "r").rglob("*.tmp-*")]
    with pytest.raises(FileNotFoundError):
        copy_tree(spark, str(tmp_path / "r"), "/data/none", "/backup", str(tmp_path / "w"))
    with pytest.raises(FileExistsError):
        copy_tree(spark, str(tmp_path / "r"), "/data/text", "/backup/text/a.txt", str(tmp_path / "w"))
