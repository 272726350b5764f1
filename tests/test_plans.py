"""Properties of the physical plans, checked on small made-up tables."""
from pairflow.operators.globs import glob_candidates, glob_join


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_glob_join_has_no_cross_product(spark):
    pats = spark.createDataFrame([("/a/*/c",), ("/*",)], "pattern string")
    paths = spark.createDataFrame([("/a/b/c",), ("/x",)], "path string")
    plan = _plan(glob_join(pats, "pattern", paths, "path"))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_glob_candidates_grow_with_matches_not_with_the_directory(spark):
    paths = spark.range(20_000).selectExpr("concat('/big/f', id, '.txt') AS path")
    pats = spark.createDataFrame([("/big/f7.txt",), ("/big/f1999*",), ("/big/*99.txt",), ("/big/f1?.txt",), ("/*/f5.txt",)], "pattern string")
    found = {r.pattern: r["count"] for r in glob_join(pats, "pattern", paths, "path").groupBy("pattern").count().collect()}
    assert found == {"/big/f7.txt": 1, "/big/f1999*": 11, "/big/*99.txt": 200, "/big/f1?.txt": 10, "/*/f5.txt": 1}
    wide = glob_candidates(pats.where("pattern not like '%?%'"), "pattern", paths, "path")
    assert wide.count() == 213
