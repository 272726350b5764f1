"""Links between documents whose word-shingle sets have a high Jaccard similarity, and
the groups that the links make.

The join is a prefix filter with several matches.  Tokens (shingle hashes) have one global
order, common ones last.  If two sets of n tokens or more reach the threshold t, their first
``n - ceil(t n) + l`` tokens share at least l.  Every set starts with spare tokens; each
token held by many sets would cost many candidates, is left out of the join and uses up one
spare token, so a set needs as many shared tokens as it has spare ones left.  A set made
almost only of such tokens belongs to a large group of near copies and is compared inside
that group.  Equal sets are one node from the start, so copies cost nothing.

Candidates only bound where links can be: clusters of candidates are compared exactly.  A
large cluster is cut into blocks, which are compared where their sizes allow links, and a
comparison returns at most one row for each of its sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairflow.llm.components import components, written
from pairflow.llm.pieces import SPACES, UPPER, _strings, text_slices
from pairflow.session import read_table

#: A token of more sets than this is left out of the join.
CROWD = 8
#: Tokens that one task saw in so many texts are summed up as common ones ...
SEEN = 4
#: ... of which the most frequent are ordered last.  More would only save candidates.
COMMON = 1_000_000
#: Tokens and sets of one side of a block.  Memory grows with the square of the sets.
BLOCK, BLOCK_SETS = 400_000, 2_000
#: Name of a helper column beside the user's own.
KEY = "_pairflow_text_key"


def shingles(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's k-word shingles, ASCII capitals lower-cased.

    Fewer than k words make one shingle; a null or blank text has none.
    """
    from xxhash import xxh3_64_intdigest

    mix = np.uint64(0x9E3779B97F4A7C15)
    for _, data, borders in text_slices(texts):
        if not len(data):
            yield from (np.zeros(0, np.uint64) for _ in borders[1:])
            continue
        data = np.where(UPPER[data], data | 32, data)
        space = SPACES[data]
        begins = ~space
        begins[1:] &= space[:-1]
        first = borders[:-1][borders[:-1] < len(data)]
        begins[first] = ~space[first]
        starts, kept = np.flatnonzero(begins), np.cumsum(~space)
        words = _strings(data[~space], np.append(kept[starts] - 1, kept[-1])).dictionary_encode()
        table = np.array([xxh3_64_intdigest(x) for x in words.dictionary.to_pylist()], np.uint64)
        word = np.append(table[words.indices.to_numpy()] if len(words) else table, np.zeros(k, np.uint64))
        run = word[:len(word) - k].copy()
        for j in range(1, k):
            run = run * mix + word[j:len(word) - k + j]
        run ^= run >> np.uint64(32)
        run *= mix
        run ^= run >> np.uint64(29)
        ends = np.searchsorted(starts, borders)
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
            if b - a >= k:
                yield np.unique(run[a:b - k + 1])
            else:
                yield np.array([xxh3_64_intdigest(word[a:b].tobytes())] if b > a else [], np.uint64)


def common_tokens(texts: DataFrame, k: int) -> np.ndarray:
    """Sorted hashes of shingles found in many texts: at most COMMON of them reach the driver.

    They only set the order of tokens, so one that is missed costs time, not a link.
    """
    def run(batches):
        counts = pd.Series(dtype="int64")
        for batch in batches:
            held = list(shingles(batch.column(0), k))
            tokens, n = np.unique(np.concatenate(held) if held else np.zeros(0, np.uint64), return_counts=True)
            # What is rare in a whole batch is unlikely to become common in the task.
            more = n > 1
            counts = counts.add(pd.Series(n[more], tokens[more].view(np.int64)), fill_value=0)
        counts = counts[counts >= SEEN]
        yield pa.RecordBatch.from_arrays([pa.array(counts.index.to_numpy(np.int64)), pa.array(counts.to_numpy(np.int64))], names=["token", "n"])

    found = texts.mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = found.where(F.col("n") > CROWD).orderBy(F.desc("n"), "token").limit(COMMON).select("token").toPandas()
    return np.sort(top["token"].to_numpy(np.int64).view(np.uint64))


def prefixes(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """For every row its key (``doc_id, text_key``) and its set: ``n, node, spare, tokens, common``.

    ``n`` is the set's size, ``node`` its own hash and ``tokens`` its prefix, of which the
    last ``common`` tokens are common ones.  Without the ``spare`` tokens, the prefix is as
    long as one match needs.
    """
    from xxhash import xxh3_64_intdigest

    common = docs.sparkSession.sparkContext.broadcast(common_tokens(docs.select("text"), k))

    def run(batches):
        last = common.value
        for batch in batches:
            sizes, nodes, spares, tokens, lates, seen = [], [], [], [], [], set()
            for held in shingles(batch.column(2), k):
                n = len(held)
                need = n - (percent * n + 99) // 100 + 1
                spare = min(n - need, need // 4 + 3) if n else 0
                node = xxh3_64_intdigest(held.tobytes()) - (1 << 63) if n else None
                late_n = 0
                if n and node not in seen:
                    seen.add(node)
                    late = last[np.minimum(np.searchsorted(last, held), len(last) - 1)] == held if len(last) else np.zeros(n, bool)
                    prefix = held[~late][:need + spare]
                    late_n = min(need + spare - len(prefix), int(late.sum()))
                    tokens.append(np.append(prefix, held[late][:late_n]).view(np.int64))
                else:
                    tokens.append(None)  # copies in the same batch need no tokens
                sizes.append(n), nodes.append(node), spares.append(spare), lates.append(late_n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(spares, pa.int32()),
                 pa.array(tokens, pa.list_(pa.int64())), pa.array(lates, pa.int32())],
                names=["doc_id", "text_key", "n", "node", "spare", "tokens", "common"])

    return docs.select(F.col("doc_id").cast("long"), text_key(), "text").mapInArrow(
        run, "doc_id long, text_key long, n long, node long, spare int, tokens array<long>, common int")


def text_key() -> Column:
    """Tells rows of one ``doc_id`` apart."""
    return F.xxhash64("text").alias("text_key")


def candidate_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Edges ``a, b`` that connect every two nodes that may be linked.

    Linked sets differ in size by no more than the threshold allows.
    """
    held = (sets.where("tokens is not null").dropDuplicates(["node"])
            .select("node", "n", "spare", F.posexplode("tokens").alias("at", "token"), (F.size("tokens") - F.col("common")).alias("rare"))
            .select("node", "n", "spare", "token", (F.col("at") >= F.col("rare")).alias("common")))
    # A common token may be held by a third of all sets: its sets are counted before they meet.
    often = held.where("common")
    crowds = often.groupBy("token").agg(F.count("*").alias("crowd"))
    crowd = F.count("*").over(Window.partitionBy("token"))
    shared = written(held.where("not common").withColumn("crowd", crowd).unionByName(often.join(crowds, "token"))
                     .where("crowd > 1").drop("common"), "shared-tokens")
    costly = shared.where(F.col("crowd") > CROWD)
    used = written(costly.groupBy("node").agg(F.count("*").alias("used"), F.first("spare").alias("spare")), "used-tokens")
    # Rare tokens: pairs of the few sets that hold each.
    few = shared.where(F.col("crowd") <= CROWD).groupBy("token").agg(F.sort_array(F.collect_list(F.struct("node", "n", "spare"))).alias("s"))
    pair = lambda x, i: F.transform(F.slice("s", i + 2, F.size("s")), lambda y: F.struct(x.alias("x"), y.alias("y")))
    near = lambda a, b: 100 * F.least(a, b) >= percent * F.greatest(a, b)
    pairs = (few.select(F.explode(F.flatten(F.transform("s", pair))).alias("p")).where(near(F.col("p.x.n"), F.col("p.y.n")))
             .groupBy(F.col("p.x.node").alias("a"), F.col("p.y.node").alias("b"))
             .agg(F.count("*").alias("matches"), F.first("p.x.spare").alias("spare_a"), F.first("p.y.spare").alias("spare_b")))
    for side in "ab":
        pairs = pairs.join(used.select(F.col("node").alias(side), F.col("used").alias(f"used_{side}")), side, "left")
    left = lambda side: F.col(f"spare_{side}") - F.coalesce(f"used_{side}", F.lit(0)) + 1
    pairs = pairs.where(F.col("matches") >= F.greatest(F.lit(1), F.least(left("a"), left("b")))).select("a", "b")
    # Sets without enough rare tokens meet at a node for each costly token and size band.
    crowded = costly.join(used.where("used > spare").select("node"), "node", "left_semi").select("node", "token", band("n", percent).alias("band"))
    meeting = lambda up: F.xxhash64("token", F.col("band") + up)
    hubs = crowded.select(F.explode(F.array(F.struct(F.col("node").alias("a"), meeting(0).alias("b")), F.struct(meeting(0).alias("a"), meeting(1).alias("b")))).alias("e"))
    return pairs.union(hubs.select("e.a", "e.b"))


def band(n: str, percent: int) -> Column:
    """Linked sets are in the same or the next band of sizes."""
    return F.floor(F.log(F.col(n).cast("double")) / math.log(100 / percent) + 1e-9).cast("int") if percent < 100 else F.col(n).cast("int")


def links_in_block(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set of a block, the first set of its group, from all exact similarities."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    tokens, place, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[place] > 1
    _, place = np.unique(place[shared], return_inverse=True)
    owner = owner[shared]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    common = np.zeros((n, n), np.float32)
    for a in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        x, y = np.searchsorted(place, [a, a + 4096])
        part = np.zeros((n, 4096), np.float32)
        part[owner[x:y], place[x:y] - a] = 1
        common += part @ part.T
    linked = np.zeros((n, n), bool)
    for i in range(n):
        both = common[i].astype(np.int64)
        linked[i] = 100 * both >= percent * (sizes[i] + sizes - both)
    np.fill_diagonal(linked, True)
    label = np.arange(n)
    while True:
        new = np.array([label[row].min() for row in linked])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def dealt(sets: DataFrame, percent: int) -> DataFrame:
    """``sets`` (``node, n, component``) with ``blocks``: keys of all comparisons that each takes part in.

    A component of few sets is one comparison.  The size bands of a larger one are cut into
    blocks, and each block is compared with itself and those whose sizes allow links.
    """
    in_band = sets.withColumn("band", band("n", percent)).groupBy("component", "band").agg(F.sum("n").alias("tokens"), F.count("*").alias("sets"))
    blocks = lambda tokens, sets: F.greatest(F.ceil(tokens / BLOCK), F.ceil(sets / BLOCK_SETS)).cast("int")
    cuts = in_band.groupBy("component").agg(
        (blocks(F.sum("tokens"), F.sum("sets")) == 1).alias("whole"),
        F.map_from_entries(F.collect_list(F.struct("band", blocks(F.col("tokens"), F.col("sets"))))).alias("cuts"))
    own = F.struct(F.col("band"), F.pmod(F.xxhash64("node"), F.col("cuts")[F.col("band")]).cast("int").alias("block"))
    others = F.flatten(F.transform(F.array(*[F.col("band") + i for i in (-1, 0, 1)]), lambda b: F.when(
        F.col("cuts")[b].isNotNull(), F.transform(F.sequence(F.lit(0), F.col("cuts")[b] - 1), lambda i: F.struct(b.alias("band"), i.alias("block"))))
        .otherwise(F.array().cast("array<struct<band:int,block:int>>"))))
    pairs = F.transform(others, lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    one = F.struct(F.lit(0).alias("band"), F.lit(0).alias("block"))
    return (sets.withColumn("band", band("n", percent)).join(cuts, "component")
            .withColumn("blocks", F.when(F.col("whole"), F.array(F.struct(one.alias("i"), one.alias("j")))).otherwise(pairs)).drop("band", "cuts"))


def links(docs: DataFrame, sets: DataFrame, k: int, percent: int) -> DataFrame:
    """``node, component`` for every node linked with another, except one of each component, which names it."""
    clusters = components(candidate_edges(sets, percent))
    # One row stands for each node; its text is cut into shingles again.
    stands = (sets.where("node is not null").groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("row"), F.first("n").alias("n"))
              .join(clusters, "node").select("row.*", "node", "n", "component"))
    stands = dealt(stands, percent).select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "node", "component", "whole", "blocks")

    def cut(batches):
        for batch in batches:
            held = pa.array([x.tobytes() for x in shingles(batch.column("text"), k)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], held], names=[*batch.schema.names[:-1], "held"])

    rows = docs.select(F.col("doc_id").cast("long"), text_key(), "text")
    held = (rows.join(stands, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
            .select("node", "component", "whole", "blocks", "text")
            .mapInArrow(cut, f"node long, component long, whole boolean, blocks {stands.schema['blocks'].dataType.simpleString()}, held binary"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        label = links_in_block([np.frombuffer(x, np.uint64) for x in rows["held"]], percent)
        node = rows["node"].to_numpy()
        found = label != np.arange(len(label))
        return pd.DataFrame({"node": node[found], "component": node[label[found]], "whole": rows["whole"].to_numpy()[found]})

    found = written(held.select("node", "component", "whole", "held", F.explode("blocks").alias("block")).groupBy("component", "block")
                    .applyInPandas(compare, "node long, component long, whole boolean"), "links")
    apart = components(found.where("not whole").select(F.col("node").alias("a"), F.col("component").alias("b")))
    return found.where("whole").select("node", "component").union(apart)


def members(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """``doc_id, text_key, n, component`` for every row; a text without words has no component."""
    sets = written(prefixes(docs, k, percent), "shingle-prefixes")
    joined = links(docs, sets, k, percent)
    return sets.select("doc_id", "text_key", "n", "node").join(joined, "node", "left").select(
        "doc_id", "text_key", "n", F.coalesce("component", "node").alias("component"))


def grouped(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``doc_id, text``.

    Two texts are linked if ``100 * |A & B| >= percent * |A | B|`` for their sets of k-word
    shingles; a component is named by its least document id.  A text without words is
    linked with nothing.  Repeated rows are all returned; rows of one id with different
    texts are kept apart until their texts link them.
    """
    found = members(docs, k, percent)
    least = found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return grouped(read_table(spark, base_dir, "documents"), k=4, percent=85)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the least id, nulls last.

    Rows count by their texts: rows of one id, or of none, with unlike texts all stay.  So
    do texts without words.
    """
    found = written(members(docs, 5, 80).where("component is not null"), "near-copies")
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    groups = found.groupBy("component").agg(F.min(rank).alias("first"), F.count("*").alias("rows")).where("rows > 1")
    crowd = found.join(groups, "component").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), (rank == F.col("first")).alias("stays")).distinct()
    keyed = docs.withColumn(KEY, F.xxhash64("text"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("id")) & (F.col(KEY) == F.col("key"))
    alone = keyed.join(crowd, same, "left_anti")
    first = keyed.join(crowd.where("stays"), same, "left_semi").dropDuplicates(["doc_id", KEY])
    return alone.unionByName(first).select(*[F.col(f"`{c}`") for c in docs.columns])
