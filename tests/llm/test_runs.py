"""Periodic runs against a comparison of all words at all distances, on made-up texts."""

import hashlib
import random

from pairflow.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs int"


def all_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((a, b - a, q) for (a, b), q in found.items())


def test_runs_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \t", "one", "x " * 5, "x " * 6, "  x\n" * 5000]
    for _ in range(150):
        words = []
        while len(words) < rng.choice([5, 30, 400]):
            block = [rng.choice("ab" if rng.random() < 0.5 else ["é", "b", "cc", "d", "e f", "g"]) for _ in range(rng.choice([1, 2, 3, 9, 17, 33]))]
            words += (block * rng.randint(1, 9))[:rng.randint(1, 300)]
        texts.append(rng.choice(["", " "]) + rng.choice([" ", "\t\r\n"]).join(words))
    docs = spark.createDataFrame([(i, x, 7) for i, x in enumerate(texts)], SCHEMA).repartition(3)
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    found = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs, dropped = all_runs(words) if len(words) < 4000 else [(0, len(words), 1)], set()
        for start, length, q in runs:
            dropped |= set(range(start + q, start + length))
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        r = found[i]
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == sha("".join(f"{a},{n},{q}\n" for a, n, q in runs))
        assert r.collapsed_sha256 == sha(" ".join(w for j, w in enumerate(words) if j not in dropped))
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
