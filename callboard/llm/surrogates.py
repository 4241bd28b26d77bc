"""Replacing personal data with keyed surrogates.

Each detected value gets a made-up one of the same kind and format: an email
address for an email address, a phone number with the same country code and punctuation, an
account number that passes the Luhn check if the real one did, a name of the
same gender, script and letter case. The secret key decides the surrogate, so a value is
replaced alike wherever it occurs, in any notation, and nobody without the key can find it again.

Surrogates are checked over the whole corpus: where two values would get the same
one, or one that is itself a real value, all but the first are drawn again until none
clash. Names are replaced word by word, so "Ms Ada Byron" and "Ms Byron" stay one person. All
capitalised words after a form of address count as the name: hiding one too many is better than one too few.

NULL and empty texts stay as they are. Rows that repeat get equal texts."""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callboard.llm.columns import row_key
from callboard.llm.store import cut

#: Forms of address before a name, by the gender they imply.
TITLES = {
    "m": ["Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Господин"],
    "f": ["Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"],
}
#: Syllables and gendered endings that names are made of, by script.
SYLLABLES = {
    "latin": ["ba", "co", "da", "fe", "ga", "jo", "ka", "le", "mi", "no", "pe", "ro", "sa", "te", "vi", "zo"],
    "cyrillic": ["ба", "ве", "го", "да", "жи", "зо", "ка", "ле", "ми", "но", "пе", "ро", "са", "те", "фи", "шо"],
}
INITIALS = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя"}
ENDINGS = {"latin": {"m": "n", "f": "na"}, "cyrillic": {"m": "н", "f": "на"}}

#: Small words and degrees that may stand before a part of a name, and those that only follow another one.
#: They say nothing of the person and stay.
PARTICLES = ["von", "van", "de", "del", "della", "di", "da", "du", "dos", "bin", "ibn", "ben", "al", "el", "le", "la", "y",
             "Dr", "Prof"]
MORE_PARTICLES = ["der", "den", "dem", "de", "la", "las", "los", "und", "zu"]

SPACE = r"[^\S\r\n]+"
LETTER = r"(?:[^\W\d_]|[\u0300-\u036f])"
CAPITAL = "[" + "".join(c for c in map(chr, range(1 << 16)) if (c.isupper() or c.istitle())
                        and unicodedata.name(c, "").startswith(("LATIN", "CYRILLIC"))) + "]"
TITLE = "|".join(TITLES["m"] + TITLES["f"])
#: An initial, or a word like Byron or O'Brien; not the 's of a possessive, nor "I" or "A" before a common word.
WORD = (rf"(?:{CAPITAL}\.|(?!(?:{TITLE})\b)(?![IA]\b(?!{SPACE}{CAPITAL})){CAPITAL}{LETTER}*"
        rf"(?:['’](?!(?:[sdmtSDMT]|ll|re|ve)\b){LETTER}+)*)")
BEFORE = rf"(?:(?:{'|'.join(PARTICLES)})\b\.?{SPACE}(?:(?:{'|'.join(MORE_PARTICLES)}){SPACE})*|[dl]['’])*"
NAME = rf"{BEFORE}{WORD}(?:(?:{SPACE}{BEFORE}|(?<=\.)[-‐‑]?|[-‐‑]){WORD}|[-‐‑]{LETTER}+)*"
PATTERNS = {
    "email": r"[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "key": r"\bAKIA[0-9A-Z]{16}\b",
    "secret": r"(?<=password=)[^\s#*$%&|<>\"']+|(?<=token = \")[^\"\s]+(?=\")",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)"
             r"|(?<![\w(])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])",
    "account": r"(?<![\w.-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
}
TITLED = re.compile(rf"\b(?:({'|'.join(TITLES['m'])})|({'|'.join(TITLES['f'])}))\b(?:\.?{SPACE}|\.)({NAME})")
NAME_PART = re.compile(r"[^\s.‐‑-]+")
ENTITY = re.compile("|".join(f"(?P<{k}>{p})" for k, p in PATTERNS.items()))
#: What every text with an entity holds. Arrow's ``\b`` and ``\d`` know ASCII only, so neither is used.
TRIGGER = rf"[\p{{Nd}}@]|AKIA|password=|token = |{'|'.join(TITLES['m'] + TITLES['f'])}"


def entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """``start, end, kind, value`` of each entity, in order; ``value`` is the
    same for every notation of one entity."""
    found = []
    for m in ENTITY.finditer(text):
        kind = m.lastgroup
        plain = re.sub(r"\D", "", m[0]) if kind in ("phone", "account") else m[0].lower() if kind == "email" else m[0]
        if kind == "phone" and not m[0].startswith("+"):
            kind = "local_phone"
        found.append((m.start(), m.end(), kind, plain))
    for m in TITLED.finditer(text):
        last = m.start(3) + len(m[3]) - len(m[3].split()[-1])
        for word in NAME_PART.finditer(text, *m.span(3)):
            if word[0] in PARTICLES or word[0] in MORE_PARTICLES:
                continue
            plain = unicodedata.normalize("NFC", word[0].lower().replace("’", "'"))
            kind = "initial" if len(plain) == 1 else "surname" if word.start() >= last else "name_m" if m[1] else "name_f"
            found.append((*word.span(), kind, plain))
    end = 0
    for span in sorted(found, key=lambda x: (x[0], -x[1])):
        if span[0] >= end:
            yield span
            end = span[1]


class Draw:
    """An endless run of numbers that follows from the key, a value and the attempt."""

    def __init__(self, key: bytes, kind: str, value: str, attempt: int):
        seed = hmac.new(key, f"{kind}\0{value}\0{attempt}".encode(), hashlib.sha256).digest()
        self.left = int.from_bytes(hashlib.shake_256(seed).digest(64 + 2 * len(value)))

    def below(self, n: int) -> int:
        self.left, out = divmod(self.left, n)
        return out

    def like(self, text: str) -> str:
        """Other characters of the same classes; hexadecimal text stays so."""
        letters = "abcdef" if re.fullmatch(r"[0-9a-f]+", text) else "abcdefghijklmnopqrstuvwxyz"
        return "".join(str(self.below(10)) if c.isdigit() else letters[self.below(len(letters))] if c.islower()
                       else letters[self.below(len(letters))].upper() if c.isupper() else c for c in text)


def luhn(digits: str) -> int:
    """The Luhn sum modulo ten; zero for valid numbers."""
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of a value, in the plain notation that ``entities`` gives."""
    draw = Draw(key, kind, value, attempt)
    if kind == "email":
        local, domain = value.rsplit("@", 1)
        host, top = domain.rsplit(".", 1)
        return f"{draw.like(local)}@{draw.like(host)}.{top}"
    if kind == "ip":
        return ".".join(str(1 + draw.below(254)) for _ in range(4))
    if kind in ("phone", "local_phone"):
        country = 1 if kind == "phone" else 0
        return value[:country] + str(2 + draw.below(8)) + draw.like(value[country + 1:])
    if kind == "account":
        out = str(1 + draw.below(9)) + draw.like(value[1:])
        if luhn(value) == 0:
            out = next(x for x in (out[:-1] + str(d) for d in range(10)) if luhn(x) == 0)
        return out
    if kind == "key":
        return value[:4] + draw.like(value[4:])
    if kind == "secret":
        return draw.like(value)
    script = "cyrillic" if re.search("[\u0400-\u052f]", value) else "latin"
    if kind == "initial":
        others = [x for x in INITIALS[script] if x != value]
        return others[draw.below(len(others))]
    made = "".join(SYLLABLES[script][draw.below(16)] for _ in range(3 + attempt // 4))
    return made + (ENDINGS[script][kind[-1]] if kind.startswith("name_") else "")


def in_notation(plain: str, shown: str, kind: str) -> str:
    """A surrogate with the punctuation and letter case of the text it replaces."""
    if kind in ("phone", "local_phone", "account"):
        digits = iter(plain)
        return "".join(next(digits) if c.isdigit() else c for c in shown)
    if kind == "email":
        return plain.upper() if shown.isupper() else plain
    if kind in ("surname", "name_m", "name_f", "initial"):
        return plain if shown.islower() else plain.upper() if shown.isupper() and len(shown) > 1 else plain.capitalize()
    return plain


def _suspects(texts: pa.Array) -> list[str | None]:
    """The texts with a trigger; None for the others."""
    return pc.if_else(pc.match_substring_regex(texts, TRIGGER), texts, None).to_pylist()


def found_entities(docs: DataFrame) -> DataFrame:
    """The distinct ``row_key, kind, value`` of all texts, without initials:
    there are too few letters for each to get one of its own."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, kind, value) for key, text in zip(batch["row_key"].to_pylist(), _suspects(batch["text"]))
                    if text for kind, value in sorted({e[2:] for e in entities(text) if e[2] != "initial"})]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.int64(), pa.string(), pa.string()))], names=["row_key", "kind", "value"])

    keyed = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row_key"), "text")
    return keyed.mapInArrow(find, "row_key bigint, kind string, value string")


def assigned(values: DataFrame, key: bytes) -> DataFrame:
    """``kind, value, attempt, surrogate`` for distinct values, with no
    surrogate used twice or equal to a real value of its kind."""
    @F.pandas_udf(T.StringType())
    def make(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, *row) for row in zip(kind, value, attempt)], dtype=object)

    real = values.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
    now = cut(values.withColumn("attempt", F.lit(0)).withColumn("surrogate", make("kind", "value", "attempt")))
    while True:
        rank = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("attempt", "value"))
        marked = now.withColumn("rank", rank).join(real, ["kind", "surrogate"], "left")
        clash = (F.col("rank") > 1) | F.col("real").isNotNull()
        marked = cut(marked.select("kind", "value", "attempt", "surrogate", clash.alias("clash")))
        if marked.filter("clash").isEmpty():
            return marked.drop("clash")
        again = marked.filter("clash").withColumn("attempt", F.col("attempt") + 1).withColumn(
            "surrogate", make("kind", "value", "attempt"))
        now = cut(marked.filter("not clash").unionByName(again).drop("clash"))


#: Documents with redrawn surrogates that are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 100_000


def pseudonymised(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id``, ``text`` with all entities replaced, and ``n_entities``."""
    found = cut(found_entities(docs))
    table = assigned(found.select("kind", "value").distinct(), key)
    redrawn = cut(found.join(table.filter("attempt > 0"), ["kind", "value"]).groupBy("row_key").agg(
        F.collect_set(F.struct("kind", "value", "surrogate")).alias("redrawn")))
    if redrawn.count() <= BROADCAST_ROWS:
        redrawn = F.broadcast(redrawn)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch["text"].to_pylist(), [0] * len(batch)
            for i, text in enumerate(_suspects(batch["text"])):
                if not text:
                    continue
                other = {(r["kind"], r["value"]): r["surrogate"] for r in batch["redrawn"][i].as_py() or ()}
                parts, end = [], 0
                for start, stop, kind, value in entities(text):
                    new = other.get((kind, value)) or surrogate(key, kind, value)
                    parts += [text[end:start], in_notation(new, text[start:stop], kind)]
                    end = stop
                texts[i], counts[i] = "".join([*parts, text[end:]]), len(parts) // 2
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                                             names=["doc_id", "text", "n_entities"])

    keyed = docs.select("doc_id", "text", row_key(F.col("doc_id"), F.col("text")).alias("row_key"))
    return keyed.join(redrawn, "row_key", "left").select("doc_id", "text", "redrawn").mapInArrow(
        replace, "doc_id bigint, text string, n_entities bigint")
