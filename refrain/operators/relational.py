"""Small relational operators the jobs compose: renames, unions, sorts, pair filters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.text import MIN_WORD_LENGTH


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep and rename columns: ``{"old": "new", ...}`` (for example before a self-join)."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def union_inputs(*dfs: DataFrame) -> DataFrame:
    """Several inputs as one bag (``UNION ALL`` by column name)."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Ascending global sort by ``key`` (range-partitioned; nulls first)."""
    return df.orderBy(F.col(key).asc_nulls_first())


def exclude_self_pairs(pairs: DataFrame, key: str = "song", key2: str = "song2") -> DataFrame:
    """Drop pairs whose two keys are equal, even when they come from different rows."""
    return pairs.where(F.col(key) != F.col(key2))


def threshold_pairs(pairs: DataFrame, threshold: float, score: str = "jaccard_similarity") -> DataFrame:
    """Keep pairs scoring strictly above ``threshold``."""
    return pairs.where(F.col(score) > threshold)


def remove_short_words(df: DataFrame, tokens: str = "tokens",
                       min_len: int = MIN_WORD_LENGTH) -> DataFrame:
    """Keep tokens of at least ``min_len`` characters, in order."""
    return df.withColumn(tokens, F.filter(tokens, lambda w: F.length(w) >= min_len))


def split_key(df: DataFrame, key: str = "key", group: str = "singer", word: str = "word") -> DataFrame:
    """Split a ``group|word`` key at its last ``|`` into two columns."""
    pattern = r"(?s)\A(.*)\|([^|]*)\z"
    return (df.withColumn(group, F.regexp_extract(key, pattern, 1))
            .withColumn(word, F.regexp_extract(key, pattern, 2)))


def word_count_label(df: DataFrame, word: str = "word", n: str = "n", out: str = "label") -> DataFrame:
    """Add ``word(n)``."""
    return df.withColumn(out, F.format_string("%s(%d)", F.col(word), F.col(n)))
