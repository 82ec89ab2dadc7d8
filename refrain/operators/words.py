"""Word operators: normalization, tokens, counts and per-group rankings.

All of them keep the caller's grouping column (a singer, a source, an author)
as it is: groups compare exactly, and a null group is a group of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refrain.functions.text import (MIN_WORD_LENGTH, STOP_WORDS, normalize, stop_words_removed,
                                    tokens_of_clean)
from refrain.session import materialize


def normalize_text(df: DataFrame, text: str = "lyrics", out: str = "clean") -> DataFrame:
    """Add the normalized text column ``out``."""
    return df.withColumn(out, normalize(text))


def tokenize(df: DataFrame, text: str = "lyrics", out: str = "tokens",
             min_len: int = MIN_WORD_LENGTH,
             stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """Add kept tokens: normalized words of ``min_len``+ characters, stop words removed.

    The clean text is bound to its own column first so the array lambdas
    below refer to a column and do not repeat the normalization.
    """
    return (df.withColumn("_clean", normalize(text))
            .withColumn(out, tokens_of_clean("_clean", min_len, stop_words))
            .drop("_clean"))


def remove_stop_words(df: DataFrame, text: str = "lyrics", out: str = "tokens",
                      stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """Add the normalized words minus stop words, with no length filter."""
    return (df.withColumn("_clean", normalize(text))
            .withColumn(out, stop_words_removed("_clean", stop_words))
            .drop("_clean"))


def explode_tokens(df: DataFrame, group: str = "singer", tokens: str = "tokens",
                   word: str = "word") -> DataFrame:
    """One ``(group, word)`` row per token occurrence; empty or null lists give none."""
    return df.select(F.col(group), F.explode(tokens).alias(word))


def token_occurrences(df: DataFrame, group: str = "singer", text: str = "lyrics",
                      min_len: int = MIN_WORD_LENGTH, stop_words: Iterable[str] = STOP_WORDS,
                      word: str = "word") -> DataFrame:
    """One ``(group, word)`` row per kept token, straight from the text.

    The words are exploded first and filtered as rows: the length and
    stop-word tests then run in generated code (the stop list as a hash-set
    lookup) instead of an interpreted array lambda, and the explode's input
    is an expression, so the optimizer infers no extra filter that would
    normalize every text a second time before the scan's repartition.
    """
    stops = sorted({w for w in stop_words if len(w) >= max(min_len, 1)})
    w = F.col(word)
    cond = F.length(w) >= max(min_len, 1)
    if stops:
        cond = cond & ~w.isin(*stops)
    return (df.select(F.col(group), F.explode(F.split(normalize(text), " ")).alias(word))
            .where(cond))


def word_counts(words: DataFrame, group: str = "singer", word: str = "word") -> DataFrame:
    """Occurrences per ``(group, word)`` as ``n`` (partial counts combine map-side)."""
    return words.groupBy(group, word).agg(F.count(F.lit(1)).alias("n"))


def argmax_per_group(counts: DataFrame, group: str = "singer", word: str = "word",
                     n: str = "n") -> DataFrame:
    """The most frequent word per group; ties go to the smallest word.

    ``min(struct(-n, word))`` is an ordinary partial aggregate, so a group
    with a huge vocabulary is reduced map-side before its single shuffle row.
    """
    best = F.min(F.struct((-F.col(n)).alias("neg_n"), F.col(word).alias("w")))
    return (counts.groupBy(group).agg(best.alias("_best"))
            .select(F.col(group), F.col("_best.w").alias(word),
                    (-F.col("_best.neg_n")).alias(n)))


def rank_within_group(counts: DataFrame, group: str = "singer", word: str = "word",
                      n: str = "n", out: str = "rank") -> DataFrame:
    """1-based rank of each word in its group by count descending, then word."""
    w = Window.partitionBy(group).orderBy(F.col(n).desc(), F.col(word).asc())
    return counts.withColumn(out, F.row_number().over(w))


def rank_within_group_spread(counts: DataFrame, group: str = "singer", word: str = "word",
                             n: str = "n", out: str = "rank",
                             partitions: int | None = None) -> DataFrame:
    """Like ``rank_within_group``, but a group with a huge vocabulary is ranked by many tasks.

    Rows are range-partitioned in rank order, so a large group spans several
    partitions.  Each task ranks its own slice of a group (a window over
    (partition, group), which shuffles evenly), and a per-partition boundary
    table, one row per partition, gives each slice the number of the group's
    rows in earlier partitions.  Only a partition's first group can continue
    from earlier partitions, so the offsets table has at most one row per
    partition and is broadcast.
    """
    spark = counts.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    gkey = F.struct(F.col(group).isNotNull().alias("present"), F.col(group).alias("g"))
    # Written once: ranges are cut by sampling, and a second sample could cut them elsewhere.
    ordered = materialize(counts.repartitionByRange(parts, F.col(group).asc_nulls_first(), F.col(n).desc(),
                                                    F.col(word).asc())
                          .withColumn("_pid", F.spark_partition_id())
                          .withColumn("_gkey", gkey))
    local_w = Window.partitionBy("_pid", "_gkey").orderBy(F.col(n).desc(), F.col(word).asc())
    local = ordered.withColumn("_local", F.row_number().over(local_w))
    # One row per partition: its first group, and its last group with that
    # group's row count in the partition.
    bounds = local.groupBy("_pid").agg(
        F.min("_gkey").alias("_first"),
        F.max(F.struct("_gkey", "_local")).alias("_last"))
    spans = bounds.select("_pid", "_first", F.col("_last._gkey").alias("_lastkey"),
                          F.col("_last._local").alias("_lastn"))
    earlier = Window.partitionBy("_lastkey").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.withColumn("_before", F.coalesce(F.sum("_lastn").over(earlier), F.lit(0)))
    # Rows of group g carried into partition p: everything g held in the
    # partitions before p, which all end with g when g continues into p.
    prev_last = Window.orderBy("_pid")
    offsets = (carried.withColumn("_prev_key", F.lag("_lastkey").over(prev_last))
               .withColumn("_prev_total", F.lag(F.col("_before") + F.col("_lastn")).over(prev_last))
               .where(F.col("_prev_key") == F.col("_first"))
               .select("_pid", F.col("_first").alias("_gkey"), F.col("_prev_total").alias("_offset")))
    ranked = local.join(F.broadcast(offsets), ["_pid", "_gkey"], "left")
    return ranked.select(*counts.columns,
                         (F.col("_local") + F.coalesce("_offset", F.lit(0))).cast("int").alias(out))


def top_k_per_group(counts: DataFrame, k: int, group: str = "singer", word: str = "word",
                    n: str = "n", out: str = "rank") -> DataFrame:
    """The ``k`` best words per group with their ranks.

    The ``rank <= k`` filter over ``row_number`` lets Spark cut each group to
    ``k`` rows before the window's shuffle (window group limit).
    """
    return rank_within_group(counts, group, word, n, out).where(F.col(out) <= k)


def global_top_words(counts: DataFrame, k: int = 100, group: str = "singer",
                     word: str = "word", n: str = "n") -> DataFrame:
    """The ``k`` most used words overall with the number of groups using each.

    ``counts`` has one row per ``(group, word)``, so counting its rows per word
    counts distinct groups (a null group counts once).
    """
    per_word = counts.groupBy(word).agg(F.sum(n).alias(n), F.count(F.lit(1)).alias("n_singers"))
    top = per_word.orderBy(F.col(n).desc(), F.col(word).asc()).limit(k)
    w = Window.orderBy(F.col(n).desc(), F.col(word).asc())
    # At most k rows reach this window, so its single partition is bounded.
    return top.select(F.row_number().over(w).alias("rank"), word, n, "n_singers")


def vocabulary_size(counts: DataFrame, group: str = "singer", n: str = "n") -> DataFrame:
    """Distinct words and token occurrences per group."""
    return counts.groupBy(group).agg(F.count(F.lit(1)).alias("n_words"),
                                     F.sum(n).alias("n_tokens"))


def approx_vocabulary_size(words: DataFrame, group: str = "singer", word: str = "word",
                           rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct words per group.

    Each register that a group fills is a row, so a group costs no more than its words do,
    and registers are combined by an ordinary aggregation that can spill.
    """
    bits = math.ceil(2 * math.log2(1.04 / rsd))
    m = 1 << bits
    hashed = F.xxhash64(word)
    zeros = 63 - bits - F.floor(F.log2(F.shiftrightunsigned(hashed, bits).cast("double")))
    filled = (words.groupBy(group, hashed.bitwiseAND(m - 1).cast("int").alias("register"))
              .agg(F.max(F.coalesce(zeros, F.lit(64 - bits)) + 1).alias("rank")))
    sums = filled.groupBy(group).agg(F.count(F.lit(1)).alias("filled"), F.sum(F.pow(F.lit(2.0), -F.col("rank"))).alias("sum"))
    empty = m - F.col("filled")
    few = m * F.log(m / F.greatest(empty, F.lit(1)))  # linear counting, the better one while registers are empty
    many = 0.7213 / (1 + 1.079 / m) * m * m / (F.col("sum") + empty)
    return sums.select(group, F.round(F.when((empty > 0) & (few < 4 * m), few).otherwise(many)).cast("bigint").alias("n_words_est"))


def normalized_stop_list(stop_words: DataFrame, list_name: str,
                         name_col: str = "list_name", word_col: str = "word") -> DataFrame:
    """A user stop list normalized like lyrics: one-word entries only, deduplicated."""
    clean = normalize(word_col)
    return (stop_words.where(F.col(name_col) == list_name)
            .select(clean.alias("stop_word"))
            .where(F.col("stop_word").isNotNull() & (F.col("stop_word") != "")
                   & ~F.col("stop_word").contains(" "))
            .distinct())


def drop_listed_words(words: DataFrame, stop_list: DataFrame, word: str = "word") -> DataFrame:
    """Remove token rows whose word is in ``stop_list`` (column ``stop_word``).

    A left anti join: the list is shuffled with the tokens (or broadcast by
    Spark when its measured size is below the broadcast limit), so a list of
    any size works.
    """
    return words.join(stop_list, words[word] == stop_list["stop_word"], "left_anti")


def top_word_per_group(df: DataFrame, group: str = "singer", text: str = "lyrics") -> DataFrame:
    """Most used kept word per group over a table of texts: ``(group, word, n)``."""
    return argmax_per_group(word_counts(token_occurrences(df, group, text), group), group)
