"""Jobs over the song catalogue table (``songs``: singer, song, lyrics).

Each function takes a Spark session and the folder holding the tables
(``<folder>/songs.parquet`` and friends) and returns the result DataFrame.
Singers compare exactly as stored (case and spaces count; null is a group of
its own); a song key is ``singer|song`` with a null part read as ''.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.functions import layouts
from refrain.functions.sql import SIGNATURE_SQL, TOP_WORD_SQL, register_functions
from refrain.functions.signature import (SHINGLE_SIZE, SIGNATURE_LIMIT, SIMILARITY_THRESHOLD,
                                         all_shingles, shingles)
from refrain.functions.text import normalize, song_key, tokens_of_clean
from refrain.operators import approximate, clusters
from refrain.operators import signatures as sig_ops
from refrain.operators import similarity as sim_ops
from refrain.operators import words as word_ops
from refrain.session import materialize, read_table, scratch_path, spread
from refrain.sources import sinks

TOP_K = 3
GLOBAL_TOP_K = 100


def load_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue, spread over the cluster's cores when stored in few splits."""
    return spread(read_table(spark, tables_dir, "songs").select("singer", "song", "lyrics"))


def _tokens(songs: DataFrame, min_len: int = word_ops.MIN_WORD_LENGTH) -> DataFrame:
    return word_ops.tokenize(songs, "lyrics", "tokens", min_len)


def _occurrences(songs: DataFrame) -> DataFrame:
    return word_ops.token_occurrences(songs.select("singer", "lyrics"))


def normalize_lyrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased lyrics with each run of non-letters made one space, trimmed."""
    songs = load_songs(spark, tables_dir)
    return songs.select("singer", "song", normalize("lyrics").alias("clean"))


def tokenize_lyrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept tokens per row: 4+ letter words that are not stop words, in text order."""
    return _tokens(load_songs(spark, tables_dir)).select("singer", "song", "tokens")


def tokenize_lyrics_min_length_3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept tokens with the minimum word length lowered to three."""
    return _tokens(load_songs(spark, tables_dir), 3).select("singer", "song", "tokens")


def tokens_without_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized words minus the 127 stop words, with no length filter."""
    songs = load_songs(spark, tables_dir)
    return word_ops.remove_stop_words(songs).select("singer", "song", "tokens")


def singer_word_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (singer, word) row per kept token occurrence."""
    return _occurrences(load_songs(spark, tables_dir))


def singer_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every kept word per singer."""
    return word_ops.word_counts(_occurrences(load_songs(spark, tables_dir)))


def top_word_per_singer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each singer's most used kept word and its count; ties to the smallest word."""
    return word_ops.argmax_per_group(singer_word_counts(spark, tables_dir))


def word_rank_per_singer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every kept word within its singer by count descending, then word.

    Ranked by range slices, so a singer with a huge vocabulary is not ranked
    by a single task.
    """
    return word_ops.rank_within_group_spread(singer_word_counts(spark, tables_dir))


def top_k_words_per_singer(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most used kept words of each singer with counts and ranks."""
    return word_ops.top_k_per_group(singer_word_counts(spark, tables_dir), k)


def global_top_words(spark: SparkSession, tables_dir: str, k: int = GLOBAL_TOP_K) -> DataFrame:
    """The ``k`` most used kept words overall, with how many singers use each."""
    return word_ops.global_top_words(singer_word_counts(spark, tables_dir), k)


def singer_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct kept words and kept token occurrences per singer."""
    return word_ops.vocabulary_size(singer_word_counts(spark, tables_dir))


def approx_vocabulary_per_singer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of each singer's distinct kept words."""
    return word_ops.approx_vocabulary_size(_occurrences(load_songs(spark, tables_dir)))


def top_word_per_singer_custom_stop_list(spark: SparkSession, tables_dir: str,
                                         list_name: str = "fillers") -> DataFrame:
    """Top word per singer after also removing a user's stop list (normalized)."""
    stops = word_ops.normalized_stop_list(read_table(spark, tables_dir, "stop_words"), list_name)
    words = word_ops.drop_listed_words(_occurrences(load_songs(spark, tables_dir)), stops)
    return word_ops.argmax_per_group(word_ops.word_counts(words))


def song_shingles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first (up to 50) word 5-gram shingles per row, never the final one."""
    songs = _tokens(load_songs(spark, tables_dir))
    return songs.select(song_key("singer", "song").alias("song_key"),
                        shingles("tokens", SHINGLE_SIZE, SIGNATURE_LIMIT).alias("shingles"))


def song_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prefix signature of every catalogue row."""
    return sig_ops.document_signatures(load_songs(spark, tables_dir))


def song_signatures_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One signature per song key: the smallest of its rows' signatures."""
    return sig_ops.smallest_per_key(song_signatures(spark, tables_dir))


def hot_signature_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash values shared by at least two rows, with how widely each is shared."""
    return sig_ops.hot_hashes(song_signatures(spark, tables_dir))


def songs_without_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose lyrics are null or give at most five kept tokens (no hash)."""
    songs = load_songs(spark, tables_dir).withColumn("_clean", normalize("lyrics"))
    songs = songs.withColumn("_n", F.size(tokens_of_clean("_clean")).cast("bigint"))
    n_tokens = F.when(F.col("lyrics").isNotNull(), F.col("_n"))
    reason = (F.when(F.col("lyrics").isNull(), F.lit("null_lyrics"))
              .when(F.col("_clean") == "", F.lit("no_letters"))
              .otherwise(F.lit("short")))
    return (songs.where(F.col("lyrics").isNull() | (F.col("_n") <= SHINGLE_SIZE))
            .select("singer", "song", n_tokens.alias("n_tokens"), reason.alias("reason")))


def conflicting_song_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(singer, song) groups delivered with two or more distinct lyrics values.

    Null lyrics count as one value.  Lyrics are compared through their
    SHA-256 digests, so the distinct count shuffles 32 bytes per row instead
    of texts that can run to 100,000 characters; it is planned as a partial
    aggregation on (singer, song, digest), so a hot key is reduced before it
    is shuffled.
    """
    songs = read_table(spark, tables_dir, "songs")
    digest = F.sha2(F.col("lyrics"), 256)
    grouped = songs.groupBy("singer", "song").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct(digest)
         + F.max(F.col("lyrics").isNull().cast("int"))).cast("bigint").alias("n_lyrics"))
    return grouped.where(F.col("n_lyrics") >= 2)


def exact_duplicate_lyrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song keys whose kept-token list also occurs under another song key.

    Token lists are compared through the SHA-256 digest of the list joined by
    spaces (tokens hold no spaces, so the joined text identifies the list),
    which keeps long lists out of the shuffles.
    """
    songs = _tokens(load_songs(spark, tables_dir))
    keyed = (songs.where(F.size("tokens") > 0)
             .select(song_key("singer", "song").alias("song_key"),
                     F.sha2(F.array_join("tokens", " "), 256).alias("digest"),
                     F.size("tokens").cast("bigint").alias("n_tokens"))
             .distinct())
    shared = (keyed.groupBy("digest")
              .agg(F.count(F.lit(1)).alias("n_keys"), F.min("song_key").alias("canonical_key"))
              .where(F.col("n_keys") >= 2))
    return keyed.join(shared, "digest").select("song_key", "canonical_key", "n_keys", "n_tokens")


def _signed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows with their song key and signature."""
    return sig_ops.add_signature(sig_ops.add_song_key(load_songs(spark, tables_dir)))


def similar_song_pairs(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Ordered row pairs with different keys whose signatures score above ``threshold``.

    Signatures are materialized once before pairing.  The pairs are also
    written as ``song<TAB>song2`` lines to ``output_dir`` (a fresh folder under
    the checkpoint folder when none is given); the returned table carries
    the score as well.
    """
    rows = _signed_rows(spark, tables_dir).select("song_key", "hashes")
    pairs = materialize(sim_ops.similar_row_pairs(rows, threshold))
    sinks.write_lines(pairs.select(layouts.pair_line("song", "song2").alias("line")),
                      output_dir or scratch_path(spark, "similar-pairs"))
    return pairs


def cross_singer_similar_pairs(spark: SparkSession, tables_dir: str,
                               threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Similar row pairs whose singers differ (null equal to null, unlike '')."""
    rows = _signed_rows(spark, tables_dir).select("song_key", "hashes", "singer", "song")
    pairs = sim_ops.similar_row_pairs(rows, threshold, payload=("singer", "song"),
                                      out_key="_k", out_key2="_k2")
    return (pairs.where(~F.col("singer").eqNullSafe(F.col("singer2")))
            .select("singer", "song", "singer2", "song2", sim_ops.SCORE))


def singer_shared_songs(spark: SparkSession, tables_dir: str,
                        threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Per singer: its rows, and how many of them pair with a row of another singer."""
    rows = _signed_rows(spark, tables_dir).select("song_key", "hashes", "singer", "song")
    groups, pairs = sim_ops.similar_signature_pairs(rows, threshold, payload=("singer", "song"))
    return _rows_per_singer(groups, sim_ops.rows_with_partner(groups, pairs), "n_shared")


def _rows_per_singer(groups: DataFrame, chosen: DataFrame, name: str) -> DataFrame:
    """Per singer, the rows of all groups and those of the chosen ones, as ``name``."""
    n_chosen = chosen.groupBy("singer").agg(F.sum("cnt").alias(name))
    n_rows = groups.groupBy("singer").agg(F.sum("cnt").alias("n_rows"))
    return (n_rows.join(n_chosen, n_rows["singer"].eqNullSafe(n_chosen["singer"]), "left")
            .select(n_rows["singer"], "n_rows", F.coalesce(name, F.lit(0)).cast("bigint").alias(name)))


def singer_near_duplicate_rate(spark: SparkSession, tables_dir: str, history_dir: str | None = None,
                               threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Per singer, the share of its rows that have a near-duplicate under another song key.

    Each run adds its rates, with the run's time as ``run_at``, to the table in
    ``history_dir``, so that re-releases can be watched over time.
    """
    rows = _signed_rows(spark, tables_dir).select("song_key", "hashes", "singer", "song")
    groups, pairs = sim_ops.similar_signature_pairs(rows, threshold, payload=("singer", "song"))
    near = sim_ops.rows_with_partner(groups, pairs, group_col="song_key")
    rates = _rows_per_singer(groups, near, "n_near_duplicate").withColumn("rate", F.col("n_near_duplicate") / F.col("n_rows"))
    history, run_at = history_dir or scratch_path(spark, "near-duplicate-rates"), F.lit(datetime.now(timezone.utc))
    sinks.write_table(rates.withColumn("run_at", run_at), history, mode="append")
    return spark.read.parquet(history).where(F.col("run_at") == run_at).drop("run_at")


def near_duplicate_clusters(spark: SparkSession, tables_dir: str,
                            threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Connected components of song keys linked by similar pairs (two keys or more).

    Keys sharing one signature are linked as a star to the signature's
    smallest holder key instead of pairwise, and a signature pair links every
    holder of one side to the smallest holder of the other; both give the same
    components as the full pair graph with far fewer edges.
    """
    rows = _signed_rows(spark, tables_dir).select("song_key", "hashes")
    groups, pairs = sim_ops.similar_signature_pairs(rows, threshold)
    holders = groups.select("sid", "song_key").distinct()
    smallest = holders.groupBy("sid").agg(F.min("song_key").alias("hub"))
    edges = (pairs.join(holders.withColumnRenamed("sid", "sid_l"), "sid_l")
             .join(smallest.withColumnRenamed("sid", "sid_r"), "sid_r")
             .select(F.col("song_key").alias("src"), F.col("hub").alias("dst")))
    comps = clusters.connected_components(edges)
    return comps.select(F.col("node").alias("song_key"), F.col("label").alias("cluster_key"),
                        F.col("size").alias("cluster_size"))


def _write_and_read(spark: SparkSession, lines: DataFrame, output_dir: str | None,
                    name: str) -> DataFrame:
    """Write ``line`` rows as text part files and return the lines as written."""
    out = output_dir or scratch_path(spark, name)
    sinks.write_lines(lines, out)
    return spark.read.option("lineSep", "\n").text(out).withColumnRenamed("value", "line")


def word_count_tsv_lines(spark: SparkSession, tables_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Per-singer word counts as stored ``singer|word<TAB>n`` lines."""
    counts = singer_word_counts(spark, tables_dir)
    return _write_and_read(spark, counts.select(
        layouts.word_count_line("singer", "word", "n").alias("line")), output_dir, "word-counts")


def top_word_tsv_lines(spark: SparkSession, tables_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Top word per singer as stored ``singer<TAB>word(n)`` lines."""
    top = top_word_per_singer(spark, tables_dir)
    return _write_and_read(spark, top.select(
        layouts.top_word_line("singer", "word", "n").alias("line")), output_dir, "top-words")


def top_word_tuple_lines(spark: SparkSession, tables_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Top word per singer as ``(singer,word,n)`` lines."""
    top = top_word_per_singer(spark, tables_dir)
    return _write_and_read(spark, top.select(
        layouts.top_word_tuple("singer", "word", "n").alias("line")), output_dir, "top-word-tuples")


def top_word_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """``singer -> word(n)`` lines in singer order, written as ordered text parts.

    The sort is a range-partitioned global sort, so no single task or the
    driver gathers the report; the returned rows carry the same order.
    """
    top = top_word_per_singer(spark, tables_dir)
    report = materialize(top.select("singer", layouts.report_line("singer", "word", "n")
                                    .alias("line")).orderBy(F.col("singer").asc_nulls_first()))
    sinks.write_lines(report.select("line"), output_dir or scratch_path(spark, "top-word-report"))
    return report


def signature_tsv_lines(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Signatures as stored ``key<TAB>h1 h2 ...`` lines."""
    sigs = song_signatures(spark, tables_dir)
    return _write_and_read(spark, sigs.select(
        layouts.signature_line("song_key", "hashes").alias("line")), output_dir, "signatures")


def signature_tuple_lines(spark: SparkSession, tables_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Signatures as ``(key,h1 h2 ...)`` lines."""
    sigs = song_signatures(spark, tables_dir)
    return _write_and_read(spark, sigs.select(
        layouts.signature_tuple("song_key", "hashes").alias("line")), output_dir, "signature-tuples")


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _signed_rows(spark, tables_dir).select("song_key", "hashes")
    return sim_ops.similar_row_pairs(rows, SIMILARITY_THRESHOLD)


def pair_tsv_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Similar pairs as stored ``song<TAB>song2`` lines."""
    return _write_and_read(spark, _pairs(spark, tables_dir).select(
        layouts.pair_line("song", "song2").alias("line")), output_dir, "pairs")


def pair_tuple_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Similar pairs as ``(song,song2)`` lines."""
    return _write_and_read(spark, _pairs(spark, tables_dir).select(
        layouts.pair_tuple("song", "song2").alias("line")), output_dir, "pair-tuples")


def sql_top_word_per_singer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top word per singer in one SQL statement using the ``text_tokens`` function."""
    register_functions(spark)
    load_songs(spark, tables_dir).createOrReplaceTempView("songs")
    return spark.sql(TOP_WORD_SQL.format(table="songs"))


def sql_song_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text signatures in one SQL statement using the ``text_signature`` function."""
    register_functions(spark)
    load_songs(spark, tables_dir).createOrReplaceTempView("songs")
    return spark.sql(SIGNATURE_SQL.format(table="songs"))


def approx_top_word_per_singer(spark: SparkSession, tables_dir: str,
                               eps: float = approximate.TOP_WORD_EPS) -> DataFrame:
    """Top word per singer with count error at most ``eps`` of the singer's tokens."""
    return approximate.approx_top_words(_occurrences(load_songs(spark, tables_dir)), eps)


def _shingle_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    songs = _tokens(load_songs(spark, tables_dir))
    return songs.select(song_key("singer", "song").alias("song_key"),
                        F.array_distinct(all_shingles("tokens")).alias("items"))


def shingle_set_jaccard_pairs(spark: SparkSession, tables_dir: str,
                              threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Row pairs whose whole-document 5-gram shingle sets have Jaccard above ``threshold``.

    The exact prefix-filtered similarity join runs on the whole shingle sets (no cap, the
    last shingle included), in which 64-bit hashes stand for the shingles' texts.
    """
    sets = _shingle_sets(spark, tables_dir).withColumn("items", F.transform("items", lambda s: F.xxhash64(s)))
    pairs = sim_ops.similar_row_pairs(sets, threshold, hashes="items")
    return pairs.withColumnRenamed(sim_ops.SCORE, "jaccard")


def minhash_lsh_similar_pairs(spark: SparkSession, tables_dir: str,
                              threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Whole-document near-duplicate pairs found by MinHash LSH and verified exactly."""
    return approximate.minhash_pairs(_shingle_sets(spark, tables_dir), threshold)


def cluster_size_histogram(spark: SparkSession, tables_dir: str,
                           threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """How many near-duplicate clusters there are of each size, and the keys they hold.

    A catalogue-health summary: a long tail of large clusters points at
    songs delivered over and over under different keys.
    """
    clusters_df = near_duplicate_clusters(spark, tables_dir, threshold)
    per_cluster = clusters_df.groupBy("cluster_key").agg(F.first("cluster_size").alias("cluster_size"))
    return (per_cluster.groupBy("cluster_size")
            .agg(F.count(F.lit(1)).alias("n_clusters"))
            .select("cluster_size", "n_clusters",
                    (F.col("cluster_size") * F.col("n_clusters")).alias("n_keys")))
