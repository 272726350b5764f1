"""Coding and packing of token ids, against the tokenizers library and exact round trips."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pairflow.llm import bpe, packing, simple8b, token_files
from pairflow.llm.pieces import library_ids

#: Made-up texts with the characters that tokenizers treat specially.
ODD = ["", None, " ", "  a  b\n\n c", "don't DON'T", "<|endoftext|>x <|startoftext|>A<|ENDOFTEXT|>", "É́ J̌ Å İI ΑΣ.",
       "日本語、です。 12 ½", "é. é,. \r\n\tx\x0b", "😀 👍🏽", "x" * 3000, "\x85 a\x1c!", "a.b,c .d"]
PARTS = [*" \n\t.,'aAbBéÉßΣİ1½日́　 \x85😀<|>-!", "'s", "<|endoftext|>", " the", "ing"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(n=3000):
    rng = random.Random(1)
    return ODD + ["".join(rng.choices(PARTS, k=rng.randint(1, 50))) for _ in range(n)]


@pytest.mark.parametrize(("name", "make"), [("byte_bpe_50k.json", lambda p: bpe.Vocabulary(p).piece_ids()), ("word_bpe_49k.json", library_ids)])
def test_ids_equal_the_library_on_whole_texts(name, make):
    texts = odd_texts()
    found = [ids[a:b].tolist() for _, ids, ends in make(path(name))(pa.array(texts)) for a, b in zip(ends[:-1], ends[1:])]
    whole = Tokenizer.from_file(path(name)).encode_batch([x or "" for x in texts], add_special_tokens=False)
    assert found == [x.ids for x in whole]


def test_long_and_short_words_merge_alike():
    vocabulary = bpe.Vocabulary(path("byte_bpe_50k.json"))
    for word in ["a", "the", "internationalisation", "xyxyxyxyzz" * 6]:
        ids = vocabulary.byte_ids[np.frombuffer(word.encode(), np.uint8)].tolist()
        assert bpe.merge(ids, vocabulary.ranks) == vocabulary.encode_words([word])[0].tolist()


def test_decoding_gives_the_text_back(spark):
    rows = spark.createDataFrame([(i, x, 1) for i, x in enumerate(ODD)], "doc_id long, text string, ids int")
    found = {r.doc_id: r.decoded for r in bpe.encode_decode(rows, path("byte_bpe_50k.json")).collect()}
    assert found == {i: x or "" for i, x in enumerate(ODD)}


def test_simple8b_round_trip():
    rng = np.random.default_rng(1)
    wide = 2 ** rng.integers(0, 64, 20_000, dtype=np.uint64)
    for values in [np.zeros(0, np.uint64), np.zeros(5000, np.uint64), wide, wide - np.uint64(1), np.repeat(wide[:200], 70)]:
        words, of_block, literals = simple8b.encode(values)
        assert (simple8b.decode(words, simple8b.literals_of(values), of_block, literals) == values).all()
        assert len(words) == of_block.sum() <= len(values)


def rows_of(spark):
    rng = random.Random(2)
    rows = [(i, None if i == 3 else "some words " * rng.randint(0, 900), f"s{min(i % 7, 2)}", 0) for i in range(60)]
    return rows, spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, source string, tokens int").repartition(5)


def ids_of(rows):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    return {r[0]: np.array([*library.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for r in rows}


def test_token_files_in_document_order(spark, tmp_path):
    rows, docs = rows_of(spark)
    root = str(tmp_path / "files")
    manifest = token_files.write_token_files(docs, root, path("word_bpe_49k.json"), end_id=2)
    found = sorted((r.start, r.doc_id, bytes(r.ids)) for r in token_files.read_token_files(manifest, root).collect())
    want, at = ids_of(rows), 0
    assert [x[1] for x in found] == sorted([*range(60), 5])
    for start, doc_id, ids in found:
        assert (start, ids) == (at, want[doc_id])
        at += len(ids) // 4


def test_packing_keeps_every_id_and_the_mixture(spark):
    rows, docs = rows_of(spark)
    want = ids_of(rows)
    pieces = packing.pack(docs.where("doc_id <> 5"), path("word_bpe_49k.json"), end_id=2, length=512).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append((p.start, bytes(p.ids)))
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert {d: b"".join(x for _, x in sorted(v)) for d, v in by_doc.items()} == {d: x for d, x in want.items() if d != 5}
    for sequence, held in by_sequence.items():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]]
        assert ends[-1] == 512 or sequence == max(by_sequence)


def test_pieces_of_one_document_in_one_window_follow_each_other(spark):
    rows = [(i, "the " * 4000, "large" if i % 20 < 11 else "small") for i in range(20)]  # quanta of 70 and 58 for shares of 70.4 and 57.6
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    held = {}
    for p in packing.pack(docs, path("word_bpe_49k.json"), 2, length=128).drop("ids").collect():
        held.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for pieces in held.values():
        assert [o for o, _ in sorted(pieces)] == np.cumsum([0, *[n for _, n in sorted(pieces)[:-1]]]).tolist()


def test_every_sequence_has_the_target_mixture(spark):
    rng = random.Random(2)
    sources = ["web"] * 300 + ["books"] * 30 + ["code"] * 60 + ["rare"] * 4 + ["later"] * 20 + [None] * 10
    rows = [(i, " ".join(rng.choices(["a", "bc", "the", "one"], k=rng.randint(1, 60 if s == "web" else 500))), s) for i, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    for targets in (None, {"web": 0.5, "books": 0.25, "code": 0.2, "rare": 0.01, "later": 0.0}):
        pieces = packing.pack(docs, path("word_bpe_49k.json"), 2, length=512, targets=targets).select("doc_id", "length", "sequence_id").collect()
        sizes, held = {}, {}
        for p in pieces:
            source = sources[p.doc_id] or ""
            sizes[source] = sizes.get(source, 0) + p.length
            held.setdefault(p.sequence_id, {}).setdefault(source, []).append(p.length)
        share = {s: n / sum(sizes.values()) for s, n in sizes.items()} | (targets or {})
        ends = {s: max(i for i, x in held.items() if s in x) for s in sizes}
        full = min(ends[s] for s in sizes if share[s] * 512 >= packing.LEAST)
        assert full > 15 and sum(sizes.values()) == sum(p.length for p in pieces)
        for s in sizes:
            piece = max(packing.LEAST, share[s] * 512)
            away = [abs(sum(held[i].get(s, [])) - share[s] * 512) for i in range(full)]
            assert max(away) <= piece + 1 and (piece == packing.LEAST or sum(away) / full <= piece / 3), s
        if targets:
            assert min(i for i, x in held.items() if "later" in x) >= max(n for s, n in ends.items() if s != "later")


def test_rows_without_an_id_are_in_the_files(spark, tmp_path):
    rows = [(None, "a b"), (7, "c"), (None, None), (None, "a b"), (-3, "d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    manifest = token_files.write_token_files(docs, str(tmp_path / "f"), path("word_bpe_49k.json"), 2)
    found = token_files.read_token_files(manifest, str(tmp_path / "f")).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, None, -3, 7]
    assert [r.start for r in found] == np.cumsum([0, *[len(r.ids) // 4 for r in found[:-1]]]).tolist()
    assert sorted(len(r.ids) // 4 for r in found[:3]) == [1, 3, 3]


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert packing.pack(none, path("word_bpe_49k.json"), 2).count() == 0
    assert bpe.digests(none, path("byte_bpe_50k.json")).count() == 0
    manifest = token_files.write_token_files(none, str(tmp_path / "f"), path("word_bpe_49k.json"), 2)
    assert token_files.read_token_files(manifest, str(tmp_path / "f")).count() == 0
    assert zlib.crc32(b"") == 0
