"""Names that are written in several ways: one canonical spelling for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_name(name: Column | str) -> Column:
    """Lower-cased, with each run of Unicode white space as one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(name), r"\p{IsWhite_Space}+", " "))


def canonical_names(df: DataFrame, name: str) -> DataFrame:
    """``(name, canonical_<name>, n_rows, n_spellings)`` for each distinct value.

    Values with the same plain name are spellings of one name; the canonical one is
    held by the most rows, of equally frequent ones it is the smallest.  Null values and
    those that are only white space give no row.  Rows are counted per value first, so a
    name that very many rows hold costs no more than a rare one.
    """
    counts = (df.groupBy(name).agg(F.count(F.lit(1)).alias("n_rows"))
              .withColumn("_plain", plain_name(name)).where("_plain != ''"))
    best = counts.groupBy("_plain").agg(
        F.min(F.struct((-F.col("n_rows")).alias("order"), F.col(name).alias("value"))).alias("_best"),
        F.count(F.lit(1)).alias("n_spellings"))
    return counts.join(best, "_plain").select(name, F.col("_best.value").alias(f"canonical_{name}"), "n_rows", "n_spellings")
