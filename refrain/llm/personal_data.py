"""Personal data in text: patterns propose spans, checksums confirm them, context weighs in.

Emails, IP addresses, payment cards and phone numbers are always reported once their
own test holds.  Two more kinds come with a score: IBANs, confirmed by the remainder
modulo 97, and tax or social security numbers, which look like many harmless numbers
and so need a telling word close by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.llm.columns import whole_text

#: Kinds in the order in which equal starts are listed, with their patterns.  Java's
#: possessive repeats and the look-behinds leave the matches as they are, and keep the
#: search linear on long runs of letters or digits.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
    "tax_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}

#: What a text must hold at all for a pattern to be worth a search.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+", "iban": "", "tax_id": "-"}

BASE = ("email", "ip", "card", "phone")

#: A score for each further kind without context, and words that raise it.
PRIOR = {"iban": 0.8, "tax_id": 0.3}
CONTEXT = {"iban": r"(?i)iban|bank|account|konto|compte|cuenta",
           "tax_id": r"(?i)ssn|social security|tax|steuer|impôt|fiscal"}
CONTEXT_CHARS, CONTEXT_GAIN, LEAST_SCORE = 40, 0.4, 0.5


def _mod_97(iban: Column) -> Column:
    """Remainder of an IBAN without spaces, its first four characters moved to the end, letters as 10 to 35."""
    moved = F.concat(F.substr(iban, F.lit(5)), F.substr(iban, F.lit(1), F.lit(4)))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).when(
        c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97))


def _confirmed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"  # at most 255
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.coalesce(F.call_function("luhn_check", digits), F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return _mod_97(F.replace(match, F.lit(" "), F.lit(""))) == 1
    return F.lit(True)


def _spans(kind: str, text: Column) -> Column:
    """Confirmed ``(start, rank, stop, kind, score)`` of one kind; code points, end exclusive.

    The pieces between the matches and the matches themselves add up to the text,
    so their lengths give every place.
    """
    rank = list(PATTERNS).index(kind)
    pattern = F.lit(PATTERNS[kind])
    matches, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, PATTERNS[kind], -1)
    found = F.aggregate(
        F.arrays_zip(matches.alias("m"), F.slice(between, F.lit(1), F.size(matches)).alias("b")),
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,stop:int,m:string>>)").alias("out")),
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["b"]) + F.length(x["m"])).alias("at"),
            F.when(_confirmed(kind, x["m"]), F.concat(acc["out"], F.array(F.struct(
                (acc["at"] + F.length(x["b"])).alias("start"),
                (acc["at"] + F.length(x["b"]) + F.length(x["m"])).alias("stop"), x["m"].alias("m")))))
            .otherwise(acc["out"]).alias("out")),
        lambda acc: acc["out"])

    def scored(x: Column) -> Column:
        if kind in BASE:
            score: Column = F.lit(1.0)
        else:
            first = F.greatest(x["start"] - CONTEXT_CHARS, F.lit(0))
            near = F.substr(text, first + 1, x["stop"] + CONTEXT_CHARS - first)
            score = F.lit(PRIOR[kind]) + F.when(near.rlike(CONTEXT[kind]), CONTEXT_GAIN).otherwise(0.0)
        return F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["stop"].alias("stop"),
                        F.lit(kind).alias("kind"), F.least(score, F.lit(1.0)).alias("score"))

    none = F.expr("cast(array() as array<struct<start:int,rank:int,stop:int,kind:string,score:double>>)")
    worth = text.contains(HINTS[kind]) & text.rlike(PATTERNS[kind])
    return F.when(worth, F.filter(F.transform(found, scored), lambda x: x["score"] >= LEAST_SCORE)).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text", name: str = "personal_data") -> DataFrame:
    """``docs`` with a column of spans, sorted by start and then kind.

    A span has ``start`` and ``stop`` in code points, ``kind`` and ``score``.  Spans
    of different kinds may overlap.  Null and empty texts have an empty list.  A
    column of ``docs`` that is called ``name`` is replaced; all else is kept.
    """
    whole = whole_text(text)
    return docs.withColumn(name, F.array_sort(F.concat(*[_spans(kind, whole) for kind in PATTERNS])))


def spans_as_text(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["stop"].cast("string"))), ",")
