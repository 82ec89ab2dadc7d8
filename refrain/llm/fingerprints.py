"""Document fingerprints by consistent weighted sampling.

A word's weight in a document is the square root of its count.  Every word and unit of
weight falls by hash into one of the fingerprint's bins.  There, three draws that depend
on the word alone, two of them gamma distributed, turn the weight into a sample value,
and the bin keeps the word with the least one.  Two documents agree in a bin with the
probability that their weights share: the generalised Jaccard similarity, the sum of
the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.llm.columns import whole_text

BINS = 128

#: Stands for a bin without words.
EMPTY = "----"


def _uniform(*seed: Column | str) -> Column:
    """A draw over 0 and under 1 that depends on the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(*seed), 11) + 0.5) / float(1 << 53)


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text", bins: int = BINS) -> DataFrame:
    """``(*keys, fingerprint)`` for the texts: four hexadecimal digits for each bin.

    Rows with equal keys count as one text; nulls are keys like others.  Words are
    what stands between white space, lower-cased.  Null, empty and blank texts have a
    fingerprint of empty bins.  No shuffle is needed where the rows are already
    partitioned by some of the keys.
    """
    words = texts.select(*keys, F.explode(F.split(F.lower(whole_text(text)), r"\s+")).alias("word"))
    counts = words.groupBy(*keys, F.xxhash64("word").alias("word"), (F.col("word") == "").alias("blank")).agg(F.count(F.lit(1)).alias("n"))
    # A weight over 1 is split into units and a rest, so that all bins hold like weights.
    weight = F.sqrt("n")
    units = counts.select("*", weight.alias("weight"), F.explode(F.sequence(F.lit(0), F.ceil(weight - 1e-9).cast("int") - 1)).alias("unit"))
    term = F.xxhash64("word", "unit")
    units = units.select(*keys, "blank", term.alias("term"), F.least(F.col("weight") - F.col("unit"), F.lit(1.0)).alias("weight"))

    draw = lambda k: _uniform("term", F.lit(k))
    r, c = -F.log(draw(1) * draw(2)), -F.log(draw(3) * draw(4))  # gamma distributed with shape 2
    drawn = units.select("*", r.alias("r"), F.log(c).alias("log_c"), draw(5).alias("beta"))
    level = F.floor(F.log("weight") / F.col("r") + F.col("beta"))
    value = F.col("log_c") - F.col("r") * (level - F.col("beta") + 1)
    # The value's leading bits and the sample's hash in one number keep the minimum cheap.
    sample = F.shiftrightunsigned(F.xxhash64("term", level), 48)
    ranked = F.shiftleft(F.round(F.greatest(F.least(value, F.lit(500.0)), F.lit(-500.0)) * float(1 << 37)).cast("long"), 16) + sample
    bin = F.when(F.col("blank"), -1).otherwise(F.pmod(F.shiftright("term", 5), F.lit(bins)).cast("int"))
    least = drawn.select(*keys, bin.alias("bin"), ranked.alias("ranked")).groupBy(*keys, "bin").agg(F.min("ranked").alias("ranked"))
    found = least.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(
        "bin", F.lower(F.lpad(F.hex(F.col("ranked").bitwiseAND(0xFFFF)), 4, "0"))))).alias("by_bin"))
    digits = F.transform(F.sequence(F.lit(0), F.lit(bins - 1)), lambda k: F.coalesce(F.try_element_at("by_bin", k), F.lit(EMPTY)))
    return found.select(*keys, F.array_join(digits, "").alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins with words in which two fingerprints agree; 1 if neither has any."""
    pairs = F.filter(F.arrays_zip(F.regexp_extract_all(a, F.lit("(?s)....")  , F.lit(0)).alias("a"),
                                  F.regexp_extract_all(b, F.lit("(?s)...."), F.lit(0)).alias("b")),
                     lambda x: (x["a"] != EMPTY) | (x["b"] != EMPTY))
    alike = F.size(F.filter(pairs, lambda x: x["a"] == x["b"]))
    return F.when(a == b, 1.0).otherwise(alike / F.size(pairs))
