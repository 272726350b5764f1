"""Periodic runs of words: maximal stretches that repeat one block four times or more.

Every completed block of 2^k words is a catcher: it waits for its own words to come back
2^k to 2^(k+1) - 1 words after its start.  A return at distance q is a square's root, and
comparing words at distance q to both sides makes it the run that holds the square.  A run
with a period in that range is at least four periods long, so it holds a whole catcher and
its return; none is missed.  All texts of a batch advance together, one numpy step for each
power of two, and texts too short for a period leave before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairflow.llm.pieces import SPACES, _strings, text_slices

#: A run has at least so many words, and at least so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
RUNS = "array<struct<start:long,length:long,period:long>>"


def word_codes(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A number for each distinct word, each text's first word, and where words begin and end in ``data``."""
    space = SPACES[data]
    begins = ~space
    begins[1:] &= space[:-1]
    first = borders[:-1][borders[:-1] < len(data)]
    begins[first] = ~space[first]
    starts, kept = np.flatnonzero(begins), np.cumsum(~space)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(len(borders), np.int64), starts, starts
    ends = np.append(kept[starts] - 1, kept[-1])
    words = _strings(data[~space], ends).dictionary_encode()
    return words.indices.to_numpy().astype(np.int64), np.searchsorted(starts, borders), starts, starts + np.diff(ends)


def reach(codes: np.ndarray, at: int, q: int) -> tuple[int, int]:
    """The run of period ``q`` around ``at``: words ``q`` apart are compared outwards in growing steps."""
    low, high, step = at, at, 64
    while low > 0:
        a = max(0, low - step)
        other = np.flatnonzero(codes[a:low] != codes[a + q:low + q])
        if len(other):
            low = a + int(other[-1]) + 1
            break
        low, step = a, 2 * step
    step, last = 64, len(codes) - q
    while high < last:
        b = min(last, high + step)
        other = np.flatnonzero(codes[high:b] != codes[high + q:b + q])
        if len(other):
            high += int(other[0])
            break
        high, step = b, 2 * step
    return low, high + q


def returns(marks: np.ndarray, size: int, known: dict[tuple[int, int], int]) -> tuple[np.ndarray, np.ndarray]:
    """Catchers of ``size`` words that came back: their starts and distances, by distance.

    ``marks`` has a hash for the ``size`` words from each place on.  Returns inside a
    ``known`` run at a multiple of its period are squares of that run and are left out.
    """
    blocks = len(marks) // size - 1
    if blocks < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    back = marks[size:size + blocks * size].reshape(blocks, size) == marks[:blocks * size:size, None]
    for (low, high), p in known.items():
        if high - low >= 2 * size and p < 2 * size:
            a, b = -(-low // size), min(blocks, high // size - 1)
            first = -size % p
            inside = np.arange(a, b)[:, None] * size + np.arange(first, size, p) + 2 * size <= high
            back[a:b, first::p] &= ~inside
    place, more = np.nonzero(back)
    order = np.lexsort((place, more))
    return place[order] * size, more[order] + size


def stretches(codes: np.ndarray, q: int) -> Iterator[tuple[int, int]]:
    """All runs of a small period: every word is its own catcher."""
    same = np.concatenate(([False], codes[:-q] == codes[q:], [False]))
    turn = np.flatnonzero(same[1:] != same[:-1])
    low, high = turn[::2], turn[1::2] + q
    long = high - low >= max(LEAST_WORDS, LEAST_PERIODS * q)
    yield from zip(low[long].tolist(), high[long].tolist())


def find_runs(codes: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int]]:
    """``(first word, end, period)`` of every run of the texts that begin at ``first``, by place and period."""
    sizes = np.diff(first)
    found: dict[tuple[int, int], int] = {}  # the least period of a stretch is found first
    size = 1
    while True:
        chosen = np.flatnonzero(sizes >= max(LEAST_WORDS, LEAST_PERIODS * size))
        if not len(chosen):
            return sorted((low, high, q) for (low, high), q in found.items())
        # The texts that are long enough, each followed by a word of its own.
        moved = np.append(0, np.cumsum(sizes[chosen] + 1))
        text = np.repeat(np.arange(len(chosen)), sizes[chosen] + 1)
        place = np.arange(moved[-1]) - moved[text] + first[chosen][text]
        joined = codes[np.minimum(place, len(codes) - 1)]
        joined[moved[1:] - 1] = -1 - np.arange(len(chosen))
        back = lambda low: int(low - moved[text[low]] + first[chosen[text[low]]])
        if size < 8:
            for q in range(size, min(2 * size, len(joined))):
                for low, high in stretches(joined, q):
                    found.setdefault((back(low), back(low) + high - low), q)
        else:
            marks, length = joined.astype(np.uint64), 1
            while length < size:  # the hash of twice the words from that of its halves
                marks = (marks[:-length] * np.uint64(0x9E3779B97F4A7C15) ^ marks[length:] >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93) + marks[length:]
                length *= 2
            there = {int(b): int(m) for b, m in zip(first[chosen], moved)}
            own = first[chosen]
            known = {}
            for (low, high), p in found.items():
                start = int(own[max(0, np.searchsorted(own, low, "right") - 1)])
                if high - low >= 2 * size and start <= low and start in there:
                    known[low - start + there[start], high - start + there[start]] = p
            done, distance = 0, 0
            for at, q in zip(*(x.tolist() for x in returns(marks, size, known))):
                if q != distance:
                    done, distance = 0, q
                if at >= done:
                    low, high = reach(joined, at, q)
                    done = max(at + 1, high - q)
                    if high - low >= LEAST_PERIODS * q:
                        found.setdefault((back(low), back(low) + high - low), q)
        size *= 2


def with_runs(docs: DataFrame, runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with the ``runs`` of ``text`` and its words ``collapsed`` to one period of each run.

    Runs are ``start, length, period`` in words, by start and period; a run's period is its
    smallest.  Words lie between white space and are joined by one blank.  A null text counts
    as empty.  Columns of the two new names are replaced.
    """
    def run(batches):
        for batch in batches:
            for row, data, borders in text_slices(batch.column(batch.schema.get_field_index("text"))):
                codes, first, starts, ends = word_codes(data, borders)
                spans = find_runs(codes, first) if len(codes) else []
                cover = np.zeros(len(codes) + 1, np.int64)
                held: list[list] = [[] for _ in borders[1:]]
                of = np.searchsorted(first, [low for low, _, _ in spans], "right") - 1
                for (low, high, q), text in zip(spans, of.tolist()):
                    cover[low + q] += 1
                    cover[high] -= 1
                    held[text].append({"start": low - int(first[text]), "length": high - low, "period": q})
                kept = np.cumsum(cover[:-1]) == 0
                # A blank goes before each kept word but the first of its text.
                number = np.append(0, np.cumsum(kept))
                blank = number[:-1] > number[first[np.searchsorted(first, np.arange(len(codes)), "right") - 1]]
                sizes = (ends - starts + blank)[kept]
                place = np.append(0, np.cumsum(sizes))
                source = np.arange(place[-1]) - np.repeat(place[:-1] + blank[kept] - starts[kept], sizes)
                out = data[np.maximum(source, 0)] if len(data) else data
                out[place[:-1][blank[kept]]] = 32
                texts = _strings(out, place[number[first]])
                part = batch.slice(row, len(borders) - 1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(held, pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))), texts.cast(pa.string())],
                                                 names=[*batch.schema.names, runs, collapsed])

    docs = docs.drop(runs, collapsed)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, `{runs}` {RUNS}, `{collapsed}` string")


def strongest(runs: Column) -> Column:
    """The run with the most periods, the first one of equals; null without runs."""
    more = lambda a, b: b["length"] * a["period"] > a["length"] * b["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, x: F.when(more(best, x), x).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the strongest one, and checksums of all runs and the collapsed text, per ``doc_id``."""
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    found = with_runs(docs.select("doc_id", "text")).withColumn("best", strongest(F.col("runs")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"))
