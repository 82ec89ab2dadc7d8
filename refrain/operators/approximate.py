"""Approximate word frequencies and whole-document near duplicates.

``approx_top_words`` bounds the count error by ``eps * N`` (``N`` the group's
token count) while shuffling far less than exact counting: each block of rows
counts its own tokens and forwards only the words above ``eps`` of its local
group size (and always its local best word), in the manner of mergeable
frequent-item summaries (Agarwal et al., PODS 2012).  A dropped partial count
is at most ``eps`` of that block's share of the group, so the dropped
total of any word is at most ``eps * N``; reported counts never exceed the
truth and fall short by at most ``eps * N``.  Large partitions are summarized
in blocks of ``BLOCK_TOKENS``, so time follows the tokens and memory the block.

``minhash_pairs`` finds whole-document pairs above a Jaccard threshold with
MinHash signatures and LSH banding (Broder 1997; Indyk and Motwani 1998), then
verifies every candidate with the exact Jaccard of the shingle sets, so it
can miss pairs but never reports a false one or an estimated score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.operators import similarity as sim
from refrain.operators.words import argmax_per_group

TOP_WORD_EPS = 0.001
#: Tokens that a task counts before it passes on the frequent ones.
BLOCK_TOKENS = 1 << 20
MINHASH_BANDS = 15
MINHASH_ROWS = 4
_PRIME = 2147483647


def _local_frequent(eps: float, group: str, word: str, tokens: int):
    def frequent(table: pa.Table) -> list[pa.RecordBatch]:
        counts = table.group_by([group, word]).aggregate([([], "count_all")]).rename_columns({"count_all": "n"})
        n = counts["n"].to_numpy()
        of = counts[group].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        sizes, best = np.bincount(of, n), np.zeros(of.max() + 1, np.int64)
        np.maximum.at(best, of, n)
        keep = (n > eps * sizes[of]) | (n == best[of])
        return counts.filter(pa.array(keep)).select([group, word, "n"]).to_batches()

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            block.append(batch)
            size += batch.num_rows
            if size >= tokens:
                yield from frequent(pa.Table.from_batches(block))
                block, size = [], 0
        if size:
            yield from frequent(pa.Table.from_batches(block))
    return summarize


def approx_top_words(words: DataFrame, eps: float = TOP_WORD_EPS, group: str = "singer",
                     word: str = "word", block: int = BLOCK_TOKENS) -> DataFrame:
    """Top word per group from frequent-word summaries of token blocks (error <= eps * N)."""
    schema = f"{group} string, {word} string, n bigint"
    summaries = words.select(group, word).mapInArrow(_local_frequent(eps, group, word, block), schema)
    counts = summaries.groupBy(group, word).agg(F.sum("n").alias("n"))
    return argmax_per_group(counts, group, word)


def minhash(items: str, n_hashes: int) -> F.Column:
    """``n_hashes`` MinHash values of a string set (universal hashing of a 31-bit base hash)."""
    base = F.transform(items, lambda s: F.xxhash64(s).bitwiseAND(F.lit(_PRIME - 1)))
    params = [((2654435761 * (k + 1)) % _PRIME or 1, (40503 * (k + 7)) % _PRIME) for k in range(n_hashes)]

    def permuted(a: int, b: int):
        return lambda h: (h * a + b) % _PRIME

    return F.array(*[F.array_min(F.transform(base, permuted(a, b))) for a, b in params])


def minhash_pairs(rows: DataFrame, threshold: float, key: str = "song_key", items: str = "items",
                  bands: int = MINHASH_BANDS, rows_per_band: int = MINHASH_ROWS,
                  out_score: str = "jaccard") -> DataFrame:
    """Row pairs (both directions, different keys) with verified Jaccard above ``threshold``.

    Distinct sets are banded and matched on ``(band, band hash)``; equal sets
    always pair.  Candidates are verified exactly before rows are expanded.
    """
    groups = sim.materialize(sim.row_groups(rows, key, items))
    sets = (groups.where(F.size("hashes") > 0).groupBy("sid")
            .agg(F.any_value("hashes").alias("s")))
    signed = sets.withColumn("mh", minhash("s", bands * rows_per_band))
    banded = signed.select("sid", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice("mh", b * rows_per_band + 1, rows_per_band)))).alias("band", "bh"))
    a = banded.select(F.col("sid").alias("sid_l"), "band", "bh")
    b = banded.select(F.col("sid").alias("sid_r"), "band", "bh")
    cand = (a.join(b, ["band", "bh"]).where(F.col("sid_l") < F.col("sid_r"))
            .select("sid_l", "sid_r").distinct())
    l = sets.select(F.col("sid").alias("sid_l"), F.col("s").alias("sl"))
    r = sets.select(F.col("sid").alias("sid_r"), F.col("s").alias("sr"))
    m = F.size(F.array_intersect("sl", "sr")).cast("bigint")
    scored = (cand.join(l, "sid_l").join(r, "sid_r")
              .select("sid_l", "sid_r", sim.score_from_counts(
                  m, F.size("sl").cast("bigint"), F.size("sr").cast("bigint")).alias(sim.SCORE))
              .where(F.col(sim.SCORE) > threshold))
    pairs = (scored.unionByName(scored.select(F.col("sid_r").alias("sid_l"), F.col("sid_l").alias("sid_r"),
                                              sim.SCORE))
             .unionByName(sets.select(F.col("sid").alias("sid_l"), F.col("sid").alias("sid_r"),
                                      F.lit(1.0).alias(sim.SCORE))))
    out = sim._expand(pairs, groups, groups, key, [key], [key], ["song"], ["song2"])
    return out.withColumnRenamed(sim.SCORE, out_score)
