"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three characters, words bordered by a
blank) of a language or a document, most frequent first.  A document is nearest to the
language whose profile has its n-grams at about the same ranks: the distance adds up how
far each is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairflow.llm.pieces import SLICE_BYTES
from pairflow.session import fresh_path, read_table

#: n-grams in a profile; also how far out of place a missing one is.
RANKS = 300
#: A language is learnt from all its documents, or from about so many chosen by a hash if it has more.
TRAINING_ROWS = 10_000
#: With fewer labelled documents, a language's own scores don't tell how low others may be.
FEW_LABELS = 100
UNKNOWN = "und"


def ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct n-grams of each text as numbers, and their counts; none without a letter."""
    letter = np.frombuffer(bytes(chr(c).isalpha() for c in range(0x110000)), bool)
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(np.cumsum(sizes[row:]), SLICE_BYTES // 4, "right")) + row)
        code = np.frombuffer("".join(texts.slice(row, end - row).to_pylist()).encode("utf-32-le"), np.uint32)
        at = 0
        for size in sizes[row:end].tolist():
            one = code[at:at + size]
            at += size
            own = np.where(letter[one], one, 0).astype(np.int64)
            own = np.concatenate(([0], own, [0]))
            own = own[np.append(True, (own[1:] != 0) | (own[:-1] != 0))]
            if len(own) < 3:
                yield np.zeros(0, np.int64), np.zeros(0, np.int64)
                continue
            two = own[:-1] << 21 | own[1:]
            three = two[:-1] << 21 | own[2:]
            yield np.unique(np.concatenate([own[own > 0], two | 1 << 42, three[own[1:-1] > 0] | 1 << 63 - 1]), return_counts=True)
        row = end


def profiles(labelled: DataFrame, language: str = "lang") -> dict[str, np.ndarray]:
    """The n-grams of every language by rank, from the rows of ``labelled`` with a language.

    At most RANKS numbers per language reach the driver.
    """
    def run(batches):
        for batch in batches:
            held: dict[str, list] = {}
            for name, found in zip(batch.column(0).to_pylist(), ngrams(batch.column(1))):
                held.setdefault(name, []).append(found)
            for name, found in held.items():
                grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                n = np.bincount(place, np.concatenate([c for _, c in found]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(n)], names=["language", "gram", "n"])

    counts = (labelled.where(F.col(language).isNotNull()).select(language, "text")
              .mapInArrow(run, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= RANKS).toPandas().sort_values(["language", "rank"])
    return {name: rows["gram"].to_numpy() for name, rows in top.groupby("language")}


def predicted(docs: DataFrame, known: dict[str, np.ndarray], language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with its ``language`` and ``score``, 1 less the mean share by which n-grams are out of place.

    Equal distances go to the first language by name.  A null text, one without letters, or
    no known language gives ``und`` and 0.  A column of either name is replaced.
    """
    names = sorted(known)
    order = {name: np.argsort(known[name]) for name in names}

    def run(batches):
        for batch in batches:
            languages, scores = [], []
            for grams, n in ngrams(batch.column(batch.schema.get_field_index("text"))):
                top = grams[np.lexsort((grams, -n))[:RANKS]]
                best, at = UNKNOWN, 0.0
                for name in names if len(top) else ():
                    ranks = order[name]
                    place = ranks[np.minimum(np.searchsorted(known[name], top, sorter=ranks), len(ranks) - 1)]
                    out = np.where(known[name][place] == top, np.abs(place - np.arange(len(top))), RANKS)
                    close = 1 - float(out.mean()) / RANKS
                    if best == UNKNOWN or close > at:
                        best, at = name, close
                languages.append(best)
                scores.append(at)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, language, score])

    docs = docs.drop(language, score)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, `{language}` string, `{score}` double")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def learnt(docs: DataFrame) -> dict[str, np.ndarray]:
    """Profiles of all languages that ``docs`` has labels for, from at most about TRAINING_ROWS documents each.

    Every language is sampled by itself, so a rare one keeps its profile in a corpus of any size.
    One count per language reaches the driver.
    """
    labelled = docs.where(F.col("lang").isNotNull())
    large = labelled.groupBy("lang").count().where(F.col("count") > TRAINING_ROWS).collect()
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    below = F.coalesce(*[F.when(F.col("lang") == row.lang, F.lit(TRAINING_ROWS * 2**63 // row["count"])) for row in large], F.lit(2**63 - 1))
    return profiles(labelled.where(chance <= below))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = read_table(spark, base_dir, "documents")
    known = learnt(docs.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(True))))
    return predicted(docs.select("doc_id", "text"), known).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "lang_pred", "score")


#: Names of helper columns beside the user's own.
FOUND, CLOSE = "_pairflow_language", "_pairflow_closeness"


def least_scores(scored: DataFrame) -> dict[str, float]:
    """For every label, the score below which a text isn't in that language.

    It lies under the score that 99% of the language's labelled documents reach, by half of
    that score's distance from the median, so that unusual documents stay.  Of a language
    with few labels the profile fits its own documents too well: it gets the least limit of
    the well-labelled ones if that is lower.
    """
    found = (scored.where((F.col(FOUND) != UNKNOWN) & F.col("lang").isNotNull()).groupBy("lang")
             .agg(F.count("*").alias("n"), F.percentile_approx(CLOSE, [0.01, 0.5]).alias("q")).collect())
    own = {r.lang: r.q[0] - (r.q[1] - r.q[0]) / 2 for r in found}
    sure = [own[r.lang] for r in found if r.n >= FEW_LABELS]
    return {r.lang: own[r.lang] if r.n >= FEW_LABELS else min([own[r.lang], *sure]) for r in found}


def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that resemble one of the languages of its own labels as its labelled documents do.

    Without any label there is nothing to compare with, and all rows stay.  Null texts and
    texts without letters go otherwise.
    """
    known = learnt(docs)
    if not known:
        return docs
    path = fresh_path(docs.sparkSession, "languages")
    predicted(docs, known, FOUND, CLOSE).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    limits = least_scores(scored)
    least = F.coalesce(*[F.when(F.col(FOUND) == name, F.lit(x)) for name, x in limits.items()], F.lit(2.0))
    return scored.where(F.col(CLOSE) >= least).select(docs.columns)
