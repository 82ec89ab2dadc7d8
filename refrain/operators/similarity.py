"""Similarity joins over hash-list signatures, exact and without an N x N product.

The score of two lists counts equal index pairs ``m`` and is
``m / (n1 + n2 - m)`` (see ``refrain.functions.signature``).  A pair can only
score above a threshold ``t >= 0`` when it shares a hash, so pairs are found
through hashes instead of by scoring every pair.

Plan, for rows that carry a key and a signature:

1. **Row groups.**  Rows are grouped by ``(key, signature, payload)`` with a
   count, so exact copies are paired once and multiplied back at the end.
   Each distinct signature gets a 128-bit content id (two independently
   seeded 64-bit hashes of the array).  The grouped table is materialized.
2. **Candidates by prefix filtering** (Chaudhuri, Ganti and Kaushik, ICDE
   2006; Bayardo, Ma and Srikant, WWW 2007).  For signatures without repeated
   values the score is set Jaccard.  Hashes have a global order: by value, and
   after all others those that many signatures hold, rarest first.  A signature
   of ``n`` hashes indexes only its first ``n - floor(t*n)`` hashes in that order.
   Two signatures scoring above ``t`` must share an indexed hash, so the equi-join
   on indexed hashes loses no pair, and hashes that many signatures share (a
   popular opening) are rarely indexed at all.  Only the popular hashes are looked
   up, so a signature puts its hashes in order where it lies.  A length filter
   drops pairs whose sizes alone rule them out.  Candidates are verified with the
   exact score.
3. **Signatures with repeated values** can score above 1 and break the prefix
   argument, so pairs involving one are counted exactly instead: all their
   (hash, occurrences) rows join every signature's rows on the hash and
   ``m = sum(c1 * c2)``.  Such signatures are rare.
4. **Expansion.**  Signature pairs (and each signature with itself) join back
   to the row groups of both sides; pairs of equal keys are dropped and each
   surviving group pair is repeated ``count1 * count2`` times, because the
   result is a bag of row pairs.

Every step is a join or an aggregation that Spark shuffles by its key; the
only per-key work that cannot be split is the final expansion of a signature
shared by very many rows, whose output is that large by definition (adaptive
execution splits such skewed join partitions).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.functions.signature import SIMILARITY_THRESHOLD, pair_score, score_from_counts
from refrain.operators.signatures import add_signature
from refrain.session import materialize, stored

SCORE = "jaccard_similarity"


def content_id(hashes: Column | str) -> Column:
    """128-bit id of an array's content: two differently seeded 64-bit hashes."""
    h = F.col(hashes) if isinstance(hashes, str) else hashes
    return F.struct(F.xxhash64(h).alias("a"), F.xxhash64(F.lit(-1640531527), h).alias("b"))


def _check_threshold(threshold: float) -> None:
    if threshold < 0:
        raise ValueError("threshold must be >= 0: with a negative threshold every pair, "
                         "even one sharing no hash, would qualify")


def _prefix_length(n: Column, t: float) -> Column:
    # Any pair scoring above t shares at least floor(t*n) + 1 hashes of the
    # n-hash signature, so the first n - floor(t*n) in the global order must
    # meet.  The small epsilon only ever lengthens the prefix.
    return (n - F.floor(n.cast("double") * F.lit(t) - F.lit(1e-9))).cast("int")


def _sizes_compatible(n1: Column, n2: Column, t: float) -> Column:
    # score <= min(n1, n2) / max(n1, n2) for lists without repeats.
    return (F.least(n1, n2).cast("double")
            >= F.greatest(n1, n2).cast("double") * F.lit(t) - F.lit(1e-9))


def _distinct_signatures(groups: DataFrame) -> DataFrame:
    """``(sid, hashes, n, rep)`` for each distinct non-empty signature."""
    return (groups.where(F.size("hashes") > 0)
            .groupBy("sid").agg(F.any_value("hashes").alias("hashes"))
            .withColumn("n", F.size("hashes"))
            .withColumn("rep", F.size(F.array_distinct("hashes")) < F.col("n")))


def _value_counts(sigs: DataFrame) -> DataFrame:
    """``(sid, n, rep, h, c)``: each distinct hash of a signature with its occurrences.

    Only signatures with repeats need counting; the others hold each value once.
    """
    plain = sigs.where(~F.col("rep")).select("sid", "n", "rep", F.explode("hashes").alias("h"),
                                             F.lit(1).alias("c"))
    repeated = (sigs.where(F.col("rep")).select("sid", "n", "rep", F.explode(F.transform(
        F.array_distinct("hashes"),
        lambda v: F.struct(v.alias("h"),
                           F.size(F.filter("hashes", lambda x: x == v)).alias("c")))).alias("t"))
        .select("sid", "n", "rep", "t.h", "t.c"))
    return plain.unionByName(repeated)


#: Signatures that hold a hash from which on it counts as popular.
POPULAR = 64


def _popular_hashes(*sides: DataFrame) -> DataFrame:
    """``(h, df)`` of the hashes that at least ``POPULAR`` signatures hold; a small table.

    Any fixed order keeps prefix filtering exact, so a signature found on
    both sides may simply count twice.
    """
    held = [s.where(~F.col("rep")).select(F.explode("hashes").alias("h")) for s in sides]
    return stored(reduce(DataFrame.unionByName, held).groupBy("h").agg(F.count(F.lit(1)).alias("df"))
                  .where(F.col("df") >= POPULAR), "popular-hashes")


def _prefix_tokens(sigs: DataFrame, popular: DataFrame, t: float) -> DataFrame:
    """``(sid, n, h)`` for the first hashes, popular ones last, of each repeat-free signature."""
    plain = sigs.where(~F.col("rep")).select("sid", "n", "hashes")
    held = (plain.select("sid", F.explode("hashes").alias("h")).join(popular, "h")
            .groupBy("sid").agg(F.sort_array(F.collect_list(F.struct("df", "h")))["h"].alias("last")))
    order = F.when(F.col("last").isNull(), F.sort_array("hashes")).otherwise(
        F.concat(F.sort_array(F.array_except("hashes", "last")), "last"))
    return (plain.join(held, "sid", "left")
            .select("sid", "n", F.explode(F.slice(order, 1, _prefix_length(F.col("n"), t))).alias("h")))


def _verify(cand: DataFrame, left: DataFrame, right: DataFrame, t: float) -> DataFrame:
    """Exact scores of repeat-free candidate pairs ``(sid_l, sid_r)``."""
    l = left.select(F.col("sid").alias("sid_l"), F.col("hashes").alias("hl"))
    r = right.select(F.col("sid").alias("sid_r"), F.col("hashes").alias("hr"))
    m = F.size(F.array_intersect("hl", "hr")).cast("bigint")
    return (cand.join(l, "sid_l").join(r, "sid_r")
            .select("sid_l", "sid_r",
                    score_from_counts(m, F.size("hl").cast("bigint"),
                                      F.size("hr").cast("bigint")).alias(SCORE))
            .where(F.col(SCORE) > t))


def _count_pairs(lt: DataFrame, rt: DataFrame, cond: Column, t: float) -> DataFrame:
    """Exact scores from value-count rows: ``m = sum(c_l * c_r)`` per pair."""
    a = lt.select(F.col("sid").alias("sid_l"), F.col("n").alias("n_l"),
                  F.col("rep").alias("rep_l"), "h", F.col("c").alias("c_l"))
    b = rt.select(F.col("sid").alias("sid_r"), F.col("n").alias("n_r"),
                  F.col("rep").alias("rep_r"), "h", F.col("c").alias("c_r"))
    counted = (a.join(b, "h").where(cond)
               .groupBy("sid_l", "sid_r", "n_l", "n_r")
               .agg(F.sum(F.col("c_l") * F.col("c_r")).cast("bigint").alias("m")))
    return (counted.select("sid_l", "sid_r",
                           score_from_counts(F.col("m"), F.col("n_l").cast("bigint"),
                                             F.col("n_r").cast("bigint")).alias(SCORE))
            .where(F.col(SCORE) > t))


def _self_score() -> Column:
    """Score of a signature against itself: 1.0 without repeats, else counted."""
    return F.when(F.col("rep"), pair_score("hashes", "hashes")).otherwise(F.lit(1.0))


def _repeated_counts(sigs: DataFrame) -> DataFrame:
    """The value counts of signatures with repeats, stored so that joins know how few they are."""
    return stored(_value_counts(sigs.where(F.col("rep"))), "repeated-hashes")


def _has_repeats(sigs: DataFrame) -> bool:
    """Whether any signature repeats a value (a small job over the signatures).

    Plans for data without repeats then carry no exact-count branch.
    """
    return sigs.where(F.col("rep")).limit(1).count() > 0


def signature_pairs(sigs: DataFrame, threshold: float) -> DataFrame:
    """All ordered pairs ``(sid_l, sid_r, score)`` of distinct signatures above threshold.

    Both directions appear, and every signature is paired with itself when
    its self-score passes.
    """
    t = threshold
    sigs = materialize(sigs)
    prefix = _prefix_tokens(sigs, _popular_hashes(sigs), t)
    pa = prefix.select(F.col("sid").alias("sid_l"), F.col("n").alias("n_l"), "h")
    pb = prefix.select(F.col("sid").alias("sid_r"), F.col("n").alias("n_r"), "h")
    cand = (pa.join(pb, "h")
            .where((F.col("sid_l") < F.col("sid_r"))
                   & _sizes_compatible(F.col("n_l"), F.col("n_r"), t))
            .select("sid_l", "sid_r").distinct())
    one_way = _verify(cand, sigs, sigs, t)
    if _has_repeats(sigs):
        one_way = one_way.unionByName(_count_pairs(
            _repeated_counts(sigs), _value_counts(sigs),
            (F.col("sid_l") != F.col("sid_r")) & (~F.col("rep_r") | (F.col("sid_l") < F.col("sid_r"))), t))
    mirrored = one_way.select(F.col("sid_r").alias("sid_l"), F.col("sid_l").alias("sid_r"), SCORE)
    self_pairs = (sigs.select(F.col("sid").alias("sid_l"), F.col("sid").alias("sid_r"),
                              _self_score().alias(SCORE))
                  .where(F.col(SCORE) > t))
    return one_way.unionByName(mirrored).unionByName(self_pairs)


def signature_pairs_between(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(sid_l, sid_r, score)`` from ``left`` signatures to ``right`` ones."""
    left, right = materialize(left), materialize(right)
    popular = _popular_hashes(left, right)
    return _pairs_between(left, right, popular, _prefix_tokens(right, popular, threshold), _has_repeats(right), threshold)


def _pairs_between(left: DataFrame, right: DataFrame, popular: DataFrame, right_prefix: DataFrame,
                   right_repeats: bool, t: float) -> DataFrame:
    pl = _prefix_tokens(left, popular, t).select(F.col("sid").alias("sid_l"), F.col("n").alias("n_l"), "h")
    pr = right_prefix.select(F.col("sid").alias("sid_r"), F.col("n").alias("n_r"), "h")
    cand = (pl.join(pr, "h")
            .where((F.col("sid_l") != F.col("sid_r"))
                   & _sizes_compatible(F.col("n_l"), F.col("n_r"), t))
            .select("sid_l", "sid_r").distinct())
    pairs = _verify(cand, left, right, t)
    differ = F.col("sid_l") != F.col("sid_r")
    if _has_repeats(left):
        pairs = pairs.unionByName(_count_pairs(_repeated_counts(left), _value_counts(right), differ, t))
    if right_repeats:
        pairs = pairs.unionByName(_count_pairs(_value_counts(left.where(~F.col("rep"))), _repeated_counts(right), differ, t))
    same = (left.select("sid", "hashes", "rep").join(right.select("sid"), "sid")
            .select(F.col("sid").alias("sid_l"), F.col("sid").alias("sid_r"),
                    _self_score().alias(SCORE))
            .where(F.col(SCORE) > t))
    return pairs.unionByName(same)


def row_groups(rows: DataFrame, key: str, hashes: str, payload: Sequence[str] = ()) -> DataFrame:
    """Rows grouped by ``(key, hashes, payload)`` with a count and a signature id."""
    cols = [key, *[p for p in payload if p != key]]
    return (rows.groupBy(*cols, hashes).agg(F.count(F.lit(1)).alias("cnt"))
            .withColumnRenamed(hashes, "hashes")
            .withColumn("sid", content_id("hashes")))


#: Copies of a row that are expanded at once on each side of a pair.
COPIES = 1024


def _blocks(groups: DataFrame, side: str) -> DataFrame:
    """The groups in blocks of at most ``COPIES`` copies, ``_n_<side>`` in each."""
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("cnt") - 1) / COPIES)))
    return groups.withColumn(f"_block_{side}", block).withColumn(
        f"_n_{side}", F.least(F.lit(COPIES), F.col("cnt") - F.col(f"_block_{side}") * COPIES).cast("int"))


def _expand(pairs: DataFrame, lg: DataFrame, rg: DataFrame, key: str,
            left_cols: Sequence[str], right_cols: Sequence[str],
            left_names: Sequence[str], right_names: Sequence[str]) -> DataFrame:
    """One row per pair of input rows; large groups are dealt to many tasks in blocks."""
    l = _blocks(lg, "l").select(F.col("sid").alias("sid_l"), "_block_l", "_n_l",
                                F.col(key).alias("_key_l"),
                                *[F.col(c).alias(n) for c, n in zip(left_cols, left_names)])
    r = _blocks(rg, "r").select(F.col("sid").alias("sid_r"), "_block_r", "_n_r",
                                F.col(key).alias("_key_r"),
                                *[F.col(c).alias(n) for c, n in zip(right_cols, right_names)])
    joined = (pairs.join(l, "sid_l").join(r, "sid_r")
              .where(F.col("_key_l") != F.col("_key_r")))
    dealt = joined.repartition("sid_l", "sid_r", "_key_l", "_key_r", "_block_l", "_block_r")
    for side in ("l", "r"):
        dealt = dealt.withColumn(f"_copy_{side}", F.explode(F.array_repeat(F.lit(0), F.col(f"_n_{side}"))))
    return dealt.select(*left_names, *right_names, SCORE)


def similar_row_pairs(rows: DataFrame, threshold: float = SIMILARITY_THRESHOLD,
                      key: str = "song_key", hashes: str = "hashes",
                      payload: Sequence[str] = (), out_key: str = "song",
                      out_key2: str = "song2") -> DataFrame:
    """Ordered pairs of rows with different keys scoring strictly above ``threshold``.

    One output row per pair of input rows (a bag), both directions.  Columns:
    ``out_key``, the payload columns, ``out_key2``, the payload columns with
    suffix ``2``, and ``jaccard_similarity``.
    """
    _check_threshold(threshold)
    groups = materialize(row_groups(rows, key, hashes, payload))
    sigs = _distinct_signatures(groups)
    pairs = signature_pairs(sigs, threshold)
    extra = [p for p in payload if p != key]
    return _expand(pairs, groups, groups, key,
                   [key, *extra], [key, *extra],
                   [out_key, *extra], [out_key2, *[p + "2" for p in extra]])


def similar_pairs_between(probe: DataFrame, corpus: DataFrame,
                          threshold: float = SIMILARITY_THRESHOLD,
                          key: str = "song_key", hashes: str = "hashes",
                          probe_payload: Sequence[str] = (),
                          out_key: str = "song", out_key2: str = "song2") -> DataFrame:
    """Pairs from probe rows to corpus rows with different keys above ``threshold``.

    Only the probe-to-corpus direction appears; one row per row pair.
    """
    _check_threshold(threshold)
    pg = materialize(row_groups(probe, key, hashes, probe_payload))
    cg = materialize(row_groups(corpus, key, hashes))
    pairs = signature_pairs_between(_distinct_signatures(pg), _distinct_signatures(cg), threshold)
    extra = [p for p in probe_payload if p != key]
    return _expand(pairs, pg, cg, key, [*extra, key], [key], [*extra, out_key], [out_key2])


def similar_signature_pairs(rows: DataFrame, threshold: float = SIMILARITY_THRESHOLD,
                            key: str = "song_key", hashes: str = "hashes",
                            payload: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Materialized row groups and their signature pairs ``(sid_l, sid_r, score)``.

    For jobs that need the pair structure without expanding every row pair.
    """
    _check_threshold(threshold)
    groups = materialize(row_groups(rows, key, hashes, payload))
    return groups, signature_pairs(_distinct_signatures(groups), threshold)


def rows_with_partner(groups: DataFrame, pairs: DataFrame, key: str = "song_key",
                      group_col: str = "singer") -> DataFrame:
    """Row groups that pair with a row of another ``group_col`` value and another key.

    For a group ``g`` (value ``S``, key ``K``) and a partner signature ``p``,
    the holders of ``p`` that qualify number
    ``total(p) - with_value(p, S) - with_key(p, K) + with_both(p, S, K)``,
    all counted over distinct holders; ``g`` qualifies when that is positive
    for some partner.  Work grows with holders times partners, never with
    holders squared.  Returns the qualifying groups.
    """
    holders = groups.select("sid", F.col(group_col).alias("g"), F.col(key).alias("k")).distinct()
    total = holders.groupBy(F.col("sid").alias("p")).agg(F.count(F.lit(1)).alias("total"))
    by_value = holders.groupBy(F.col("sid").alias("pv"), F.col("g").alias("gv")).agg(
        F.count(F.lit(1)).alias("with_value"))
    by_key = holders.groupBy(F.col("sid").alias("pk"), F.col("k").alias("kk")).agg(
        F.count(F.lit(1)).alias("with_key"))
    both = holders.select(F.col("sid").alias("pb"), F.col("g").alias("gb"),
                          F.col("k").alias("kb"), F.lit(1).alias("with_both"))
    probe = (pairs.select("sid_l", F.col("sid_r").alias("p"))
             .join(holders.withColumnRenamed("sid", "sid_l"), "sid_l"))
    checked = (probe.join(total, "p")
               .join(by_value, (F.col("p") == F.col("pv")) & F.col("g").eqNullSafe(F.col("gv")), "left")
               .join(by_key, (F.col("p") == F.col("pk")) & (F.col("k") == F.col("kk")), "left")
               .join(both, (F.col("p") == F.col("pb")) & F.col("g").eqNullSafe(F.col("gb"))
                     & (F.col("k") == F.col("kb")), "left")
               .select("sid_l", "g", "k",
                       (F.col("total") - F.coalesce("with_value", F.lit(0))
                        - F.coalesce("with_key", F.lit(0))
                        + F.coalesce("with_both", F.lit(0))).alias("others")))
    shared = checked.where(F.col("others") > 0).select("sid_l", "g", "k").distinct()
    return groups.join(shared, (groups["sid"] == shared["sid_l"])
                       & groups[group_col].eqNullSafe(shared["g"])
                       & (groups[key] == shared["k"]), "left_semi")


class CorpusIndex:
    """A fixed corpus prepared once for repeated probe matching (for example per micro-batch).

    Holds the corpus row groups, distinct signatures, popular hashes and prefix
    tokens.  The corpus alone decides which hashes are popular; any fixed total order
    keeps prefix filtering exact, so probes never change the corpus side.
    """

    def __init__(self, corpus: DataFrame, threshold: float = SIMILARITY_THRESHOLD,
                 key: str = "song_key", hashes: str = "hashes") -> None:
        _check_threshold(threshold)
        self.threshold = threshold
        self.key = key
        self.groups = materialize(row_groups(corpus, key, hashes))
        self.sigs = materialize(_distinct_signatures(self.groups))
        self.popular = _popular_hashes(self.sigs)
        self.prefix = materialize(_prefix_tokens(self.sigs, self.popular, threshold))
        self.repeats = _has_repeats(self.sigs)

    def match(self, probe: DataFrame, hashes: str = "hashes", probe_payload: Sequence[str] = (),
              out_key: str = "song", out_key2: str = "song2") -> DataFrame:
        """Probe rows to corpus rows with different keys scoring above the threshold."""
        key = self.key
        pg = materialize(row_groups(probe, key, hashes, probe_payload))
        pairs = _pairs_between(materialize(_distinct_signatures(pg)), self.sigs, self.popular, self.prefix,
                               self.repeats, self.threshold)
        extra = [p for p in probe_payload if p != key]
        return _expand(pairs, pg, self.groups, key, [*extra, key], [key],
                       [*extra, out_key], [out_key2])


def near_duplicates(df: DataFrame, key: str = "song_key", text: str = "lyrics",
                    threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Texts to similar row pairs: prefix signatures, materialized, then the exact join."""
    rows = add_signature(df.select(key, text), text).select(key, "hashes")
    return similar_row_pairs(rows, threshold, key=key)
