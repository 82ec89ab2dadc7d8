"""Prefix signatures of documents: shingles, hashes, dedupe and reports.

A signature is computed row by row with no shuffle; only ``dedupe`` and the
reports group rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.functions.signature import (SHINGLE_SIZE, SIGNATURE_LIMIT, running_hashes,
                                         shingles)
from refrain.functions.text import normalize, song_key, tokens_of_clean


def add_song_key(df: DataFrame, singer: str = "singer", song: str = "song",
                 out: str = "song_key") -> DataFrame:
    """Add ``singer|song`` (a null part read as '')."""
    return df.withColumn(out, song_key(singer, song))


def add_tokens(df: DataFrame, text: str = "lyrics", out: str = "tokens") -> DataFrame:
    return (df.withColumn("_clean", normalize(text))
            .withColumn(out, tokens_of_clean("_clean")).drop("_clean"))


def add_shingles(df: DataFrame, tokens: str = "tokens", out: str = "shingles",
                 size: int = SHINGLE_SIZE, limit: int = SIGNATURE_LIMIT) -> DataFrame:
    """The first ``limit`` shingles of ``size`` kept tokens, never the final one."""
    return df.withColumn(out, shingles(tokens, size, limit))


# Characters of text read before falling back to the whole text.
OPENING_CHARS = 2048


def _opening(text: str, opening: int) -> Column:
    t = F.col(text)
    return F.when(F.length(t) > opening,
                  F.regexp_extract(F.substring(t, 1, opening), r"(?s)^(.*)[ \t\r\n]", 1)
                  ).otherwise(t)


def add_signature_tokens(df: DataFrame, text: str = "lyrics", out: str = "tokens",
                         size: int = SHINGLE_SIZE, limit: int = SIGNATURE_LIMIT,
                         opening: int = OPENING_CHARS) -> DataFrame:
    """Add the kept tokens a signature needs, reading only a text's opening when it can.

    A signature uses at most the first ``size + limit - 1`` kept tokens, and
    only needs to know that there are at least ``size + limit``.  The opening
    is cut at its last whitespace, so every word in it is whole and its
    lower-casing (including a final sigma) is the same as in the full text;
    when it yields enough tokens they are exactly the full text's leading
    tokens, otherwise the whole text is tokenized.  The opening's tokens are
    bound to their own column so they are computed once.
    """
    needed = size + limit
    head = df.withColumn("_head", tokens_of_clean(normalize(_opening(text, opening))))
    # A text no longer than the opening was tokenized whole already.
    return (head.withColumn(out, F.when(F.size("_head") >= needed, F.slice("_head", 1, needed))
                            .when(F.length(text) <= opening, F.col("_head"))
                            .otherwise(tokens_of_clean(normalize(text))))
            .drop("_head"))


def add_signature(df: DataFrame, text: str = "lyrics", out: str = "hashes",
                  size: int = SHINGLE_SIZE, limit: int = SIGNATURE_LIMIT) -> DataFrame:
    """Add the prefix signature (``array<int>``) of ``text``; null text gives null.

    Tokens and shingles are bound to their own columns so each is computed
    once per row and the lambdas refer to plain columns.
    """
    return (add_signature_tokens(df, text, "_tokens", size, limit)
            .withColumn("_shingles", shingles("_tokens", size, limit))
            .withColumn(out, running_hashes("_shingles"))
            .drop("_tokens", "_shingles"))


def document_signatures(df: DataFrame, singer: str = "singer", song: str = "song",
                        text: str = "lyrics") -> DataFrame:
    """``(song_key, hashes)`` for every row, repeated rows kept."""
    return add_signature(add_song_key(df, singer, song), text).select("song_key", "hashes")


def smallest_per_key(sigs: DataFrame, key: str = "song_key", hashes: str = "hashes") -> DataFrame:
    """One signature per key: the smallest array (a proper prefix sorts first).

    Null signatures are ignored unless a key has only nulls.  ``min`` is a
    partial aggregate, so a key repeated many times is reduced map-side.
    """
    return sigs.groupBy(key).agg(F.min(hashes).alias(hashes))


def hot_hashes(sigs: DataFrame, key: str = "song_key", hashes: str = "hashes",
               min_rows: int = 2) -> DataFrame:
    """Hash values held by at least ``min_rows`` rows: a skew report for pairing.

    ``n_rows`` counts rows holding the hash at least once, ``n_keys`` their
    distinct keys and ``n_occurrences`` every array position holding it.
    """
    per_row = sigs.select(
        F.col(key),
        F.explode(F.transform(F.array_distinct(hashes),
                              lambda h: F.struct(h.alias("hash"),
                                                 F.size(F.filter(hashes, lambda x: x == h))
                                                 .alias("occ")))).alias("t"))
    return (per_row.groupBy(F.col("t.hash").alias("hash"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(key).alias("n_keys"),
                 F.sum(F.col("t.occ").cast("bigint")).alias("n_occurrences"))
            .where(F.col("n_rows") >= min_rows))
