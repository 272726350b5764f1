"""Personal data in texts replaced by surrogates of the same kind and form.

A surrogate is drawn from a keyed hash of the value, so one value has one surrogate in the
whole corpus, and only the key's holder can repeat the draw.  Numbers, addresses and codes
keep their length, separators, case and script; names keep gender and script.  Values are
then compared across the corpus: a surrogate that two values share, or that is itself a
value in the corpus, is drawn again until all differ.
"""

from __future__ import annotations

import hmac
import re
import uuid
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairflow.session import fresh_path, read_table

#: Kind: pattern.  Earlier kinds win where matches overlap.
PATTERNS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\w.+-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-])",
    "ip": r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\w]|\.[0-9])",
    "ipv6": r"(?<![\w:.])(?=[0-9A-Fa-f:]*[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?)(?![\w:])",
    "id": r"(?<![\w.+-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    # With a country code in any grouping, then national numbers: grouped, in pairs, compact.
    "phone": r"(?<![\w+])(?:\+[0-9](?:[ .()/-]{0,2}[0-9]){7,14}(?![\w-])"
             r"|(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])"
             r"|0[1-9](?:[ .-][0-9]{2}){4}(?![\w-])|(?<![.-])(?:[2-9][0-9]{2}[2-9][0-9]{6}|0[1-9][0-9]{8,9})(?![\w-]|\.[0-9]))",
}
#: Titles that show a name and its bearer's gender.
TITLES = {"Mr": "m", "Herr": "m", "Señor": "m", "Monsieur": "m", "Господин": "m",
          "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Señora": "f", "Madame": "f", "Госпожа": "f"}
#: Words that introduce a name without telling its bearer's gender.
INTRODUCED = r"(?:[Mm]y name is|[Ii]ch heiße|[Mm]ein Name ist|[Jj]e m'appelle|[Mm]e llamo|[Мм]еня зовут|Dear|Kind regards,|Best regards,|Sincerely,)"
#: Stems and endings that surrogate names are put together from, by gender and script.
NAMES = {
    ("m", "latin"): (["Al", "Ber", "Cor", "Dan", "Er", "Fal", "Gor", "Hal", "Jor", "Kel", "Lor", "Mar", "Nor", "Or", "Per", "Ros"], ["an", "bert", "do", "ek", "fred", "in", "mond", "ric", "ton", "vin"]),
    ("f", "latin"): (["Al", "Bel", "Cor", "Dan", "El", "Flor", "Gis", "Hel", "Jul", "Kar", "Lor", "Mar", "Nor", "Ol", "Per", "Ros"], ["a", "ana", "ella", "ina", "ice", "ine", "issa", "lene", "etta", "vina"]),
    ("m", "cyrillic"): (["Ал", "Бор", "Вал", "Глеб", "Дан", "Ев", "Зах", "Кон", "Лав", "Мар", "Рад", "Све"], ["ан", "ен", "ил", "ин", "ис", "ор", "слав", "тин"]),
    ("f", "cyrillic"): (["Ал", "Бел", "Вал", "Гал", "Дар", "Ев", "Зар", "Кар", "Лад", "Мар", "Рад", "Све"], ["ана", "ена", "ида", "ина", "ия", "ора", "слава", "тина"]),
}
#: Country codes of phone numbers: of one, two or three digits.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
#: Any text with personal data matches this.
SUSPECT = r"[0-9@]|\b(?:" + "|".join(TITLES) + r")\b|" + INTRODUCED


class Entity(NamedTuple):
    start: int
    end: int
    kind: str
    value: str


def find(text: str) -> list[Entity]:
    """Entities in text order without overlaps; a titled name is also found where it recurs alone."""
    taken = [Entity(m.start(), m.end(), kind, m.group()) for kind, p in PATTERNS.items() for m in re.finditer(p, text)]
    for m in re.finditer(r"\b(" + "|".join(TITLES) + r")\.? ((?:[^\W\d_a-zа-я][^\W\d_]+)(?: [^\W\d_a-zа-я][^\W\d_]+)?)", text):
        for name in m.group(2).split(" "):
            taken += [Entity(n.start(), n.end(), f"name_{TITLES[m.group(1)]}", name) for n in re.finditer(rf"\b{re.escape(name)}\b", text)]
    for m in re.finditer(INTRODUCED + r"\s+((?:[^\W\d_a-zа-я][^\W\d_]+)(?: [^\W\d_a-zа-я][^\W\d_]+)?)", text):
        for name in set(m.group(1).split(" ")) - set(TITLES) - {e.value for e in taken} - {"Sir", "Madam", "All", "Team"}:
            taken += [Entity(n.start(), n.end(), "name_n", name) for n in re.finditer(rf"\b{re.escape(name)}\b", text)]
    rank = {kind: i for i, kind in enumerate(PATTERNS)}
    found: list[Entity] = []
    covered = bytearray(len(text))
    for e in sorted(set(taken), key=lambda e: (rank.get(e.kind, len(rank)), e.start, e.kind)):
        if not any(covered[e.start:e.end]):
            covered[e.start:e.end] = b"\1" * (e.end - e.start)
            found.append(e)
    return sorted(found)


def surrogate(kind: str, value: str, key: bytes, draw: int) -> str:
    """The ``draw``-th surrogate of a value: characters replaced within their class, or a new name."""
    drawn = b"".join(hmac.digest(key, f"{kind}|{value}|{draw}|{i}".encode(), "sha256") for i in range(len(value) // 32 + 1))
    if kind.startswith("name_"):
        stems, ends = NAMES["mf"[drawn[-1] % 2] if kind == "name_n" else kind[-1], "cyrillic" if "Ѐ" <= value[0] <= "ӿ" else "latin"]
        # Later draws grow longer, so there are always more names than values.
        return stems[drawn[0] % len(stems)] + "".join(ends[b % len(ends)] for b in drawn[1:2 + min(draw, 8) // 2])
    if kind == "ipv6":
        return ":".join(f"{a:x}{b:02x}" for a, b in zip(drawn[:16:2], drawn[1:16:2]))
    if kind == "ip":
        return ".".join(str(1 + b % 254) for b in drawn[:4])
    # The country code of a phone number or account and the end of a mail domain stay.
    kept = {"phone": len(value) - len(re.sub(COUNTRY, "", value)), "iban": 2}.get(kind, 0)
    end = value.rfind(".") if kind == "email" else len(value)
    if kind == "email" and draw:
        # Later draws have a new, longer local part, so a short one or one without letters has others too.
        local = value.index("@")
        value = "".join(chr(ord("a") + b % 26) for b in (drawn * 2)[-local - min(draw, 32):]) + value[local:]
        end = value.rfind(".")
    return value[:kept] + "".join(_alike(c, b) for c, b in zip(value[kept:end], (drawn * 2)[kept:])) + value[end:]


def _alike(char: str, byte: int) -> str:
    for first, size in (("0", 10), ("a", 26), ("A", 26), ("а", 32), ("А", 32), ("α", 17), ("Α", 17)):
        if 0 <= ord(char) - ord(first) < size:
            return chr(ord(first) + byte % size)
    if not char.isalpha():
        return char
    near = [x for x in map(chr, range(ord(char) & ~63, (ord(char) | 63) + 1)) if x.isalpha() and x.isupper() == char.isupper()]
    return near[byte % len(near)]


def assigned(entities: DataFrame, key: bytes) -> DataFrame:
    """``kind, value, surrogate`` for distinct ``kind, value``: no surrogate is shared or a real value."""
    def drawing(batches):
        for batch in batches:
            rows = zip(*[batch.column(i).to_pylist() for i in range(3)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([surrogate(k, v, key, d) for k, v, d in rows], pa.string())],
                                             names=["kind", "value", "draw", "surrogate"])

    schema = "kind string, value string, draw int, surrogate string"
    real = entities.select(F.col("value").alias("surrogate"), F.lit(True).alias("real")).distinct()
    current = entities.withColumn("draw", F.lit(0)).mapInArrow(drawing, schema)
    while True:
        first = F.row_number().over(Window.partitionBy("surrogate").orderBy("draw", "kind", "value"))
        current = (current.withColumn("nth", first).join(real, "surrogate", "left")
                   .select("kind", "value", "draw", "surrogate", ((F.col("nth") > 1) | F.col("real").isNotNull()).alias("clash")).checkpoint())
        clashing = current.where("clash")
        if not clashing.take(1):
            return current.select("kind", "value", "surrogate")
        again = clashing.select("kind", "value", (F.col("draw") + 1).alias("draw")).mapInArrow(drawing, schema)
        current = current.where("not clash").select("kind", "value", "draw", "surrogate").union(again)


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``; every row stays.

    A null text stays null.  Only texts with a digit, an at sign or a title are searched and
    shuffled.  A column named ``n_replaced`` is replaced.
    """
    docs = docs.drop("n_replaced")
    suspect = F.coalesce(F.col("text").rlike(SUSPECT), F.lit(False))
    path = fresh_path(docs.sparkSession, "personal-data")
    kind = "array<struct<start:int,end:int,kind:string,value:string>>"

    def search(batches):
        for batch in batches:
            found = [[e._asdict() for e in find(x)] for x in batch.column("text").to_pylist()]
            arrow = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("value", pa.string())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, arrow), pa.array([uuid.uuid4().hex for _ in found], pa.string())],
                                             names=[*batch.schema.names, "_found", "_row"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    docs.where(suspect).mapInArrow(search, f"{schema}, _found {kind}, _row string").write.parquet(path)
    searched = docs.sparkSession.read.parquet(path)
    each = searched.select("_row", F.explode("_found").alias("e")).select("_row", "e.*")
    known = assigned(each.select("kind", "value").distinct(), key)
    drawn = (each.join(known, ["kind", "value"]).groupBy("_row")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end", "surrogate"))).alias("_drawn")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    put = lambda s, e: F.struct(e["end"].alias("at"), F.concat(s["done"], F.substring("text", s["at"] + 1, e["start"] - s["at"]), e["surrogate"]).alias("done"))
    text = F.aggregate("_drawn", start, put, lambda s: F.concat(s["done"], F.substring("text", s["at"] + 1, F.length("text"))))
    replaced = searched.join(drawn, "_row", "left").withColumn("text", F.coalesce(text, "text"))
    return (replaced.select(*docs.columns, F.when(F.col("_drawn").isNull(), 0).otherwise(F.size("_drawn")).cast("long").alias("n_replaced"))
            .union(docs.where(~suspect).withColumn("n_replaced", F.lit(0).cast("long"))))


def private_documents(spark: SparkSession, base_dir: str, key: bytes = b"change this key") -> DataFrame:
    """All documents with their personal data replaced."""
    return with_surrogates(read_table(spark, base_dir, "documents").select("doc_id", "text"), key)
