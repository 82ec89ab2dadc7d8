"""SQL functions, so SQL users can tokenize, fingerprint and score table columns.

``register_functions(spark)`` creates session-scoped SQL functions whose bodies
are Spark SQL expressions (no Python worker is involved):

* ``text_tokens(text STRING) -> ARRAY<STRING>`` -- kept tokens of ``text``.
* ``text_signature(text STRING) -> STRING`` -- prefix signature as decimal
  hashes joined by spaces ('' when there is none, null for null text).
* ``signature_similarity(a STRING, b STRING) -> DOUBLE`` -- score of two
  space-separated hash lists, empty pieces dropped.

Helpers used by those bodies are registered too: ``token_shingles``,
``shingle_hashes``, ``hash_list`` (hash text to ``ARRAY<INT>``, so ``07``
and ``7`` are the same hash), ``hash_match_count``, ``pair_score`` and
``hash_similarity`` (the score of two ``ARRAY<INT>`` signatures).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from refrain.functions.signature import SHINGLE_SIZE, SIGNATURE_LIMIT
from refrain.functions.text import MIN_WORD_LENGTH, NON_LETTER_RUN, STOP_WORDS


def _quote(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _stop_in_list(min_len: int) -> str:
    return ", ".join(_quote(w) for w in sorted({w for w in STOP_WORDS if len(w) >= min_len}))


def function_statements() -> list[str]:
    """The CREATE TEMPORARY FUNCTION statements, in dependency order."""
    clean = f"trim(regexp_replace(lower(text), r'{NON_LETTER_RUN}', ' '))"
    tokens_body = (f"filter(split({clean}, ' '), w -> length(w) >= {MIN_WORD_LENGTH} "
                   f"AND NOT w IN ({_stop_in_list(MIN_WORD_LENGTH)}))")
    shingles_body = (
        f"transform(slice(tokens, 1, greatest(least(size(tokens) - {SHINGLE_SIZE}, "
        f"{SIGNATURE_LIMIT}), 0)), (w, i) -> array_join(slice(tokens, i + 1, {SHINGLE_SIZE}), ' '))")
    hashes_body = (
        "aggregate(shingles, CAST(array() AS ARRAY<BIGINT>), "
        "(acc, s) -> array_append(acc, aggregate(split(s, ''), "
        "coalesce(try_element_at(acc, -1), 0L), "
        "(h, c) -> (h * 31 + ascii(c)) & 4294967295L)), "
        "acc -> transform(acc, h -> CAST(IF(h >= 2147483648L, h - 4294967296L, h) AS INT)))")
    return [
        "CREATE OR REPLACE TEMPORARY FUNCTION text_tokens(text STRING) "
        f"RETURNS ARRAY<STRING> RETURN {tokens_body}",
        "CREATE OR REPLACE TEMPORARY FUNCTION token_shingles(tokens ARRAY<STRING>) "
        f"RETURNS ARRAY<STRING> RETURN {shingles_body}",
        "CREATE OR REPLACE TEMPORARY FUNCTION shingle_hashes(shingles ARRAY<STRING>) "
        f"RETURNS ARRAY<INT> RETURN {hashes_body}",
        "CREATE OR REPLACE TEMPORARY FUNCTION text_signature(text STRING) "
        "RETURNS STRING RETURN "
        "array_join(CAST(shingle_hashes(token_shingles(text_tokens(text))) AS ARRAY<STRING>), ' ')",
        "CREATE OR REPLACE TEMPORARY FUNCTION hash_list(s STRING) RETURNS ARRAY<INT> RETURN "
        "transform(filter(split(s, ' '), p -> p != ''), p -> try_cast(p AS INT))",
        "CREATE OR REPLACE TEMPORARY FUNCTION hash_match_count(x ARRAY<INT>, y ARRAY<INT>) "
        "RETURNS BIGINT RETURN IF(size(array_distinct(x)) = size(x) AND size(array_distinct(y)) = size(y), "
        "CAST(size(array_intersect(array_compact(x), y)) AS BIGINT), "
        "aggregate(x, 0L, (m, v) -> m + size(filter(y, w -> w = v))))",
        "CREATE OR REPLACE TEMPORARY FUNCTION pair_score(m BIGINT, n BIGINT) RETURNS DOUBLE "
        "RETURN CASE WHEN m = 0 THEN 0.0D WHEN n - m = 0 THEN double('+Infinity') "
        "ELSE CAST(m AS DOUBLE) / CAST(n - m AS DOUBLE) END",
        "CREATE OR REPLACE TEMPORARY FUNCTION hash_similarity(x ARRAY<INT>, y ARRAY<INT>) "
        "RETURNS DOUBLE RETURN pair_score(hash_match_count(x, y), size(x) + size(y))",
        "CREATE OR REPLACE TEMPORARY FUNCTION signature_similarity(a STRING, b STRING) "
        "RETURNS DOUBLE RETURN hash_similarity(hash_list(a), hash_list(b))",
    ]


def register_functions(spark: SparkSession) -> None:
    """Register the catalogue's SQL functions in this session."""
    for stmt in function_statements():
        spark.sql(stmt)


# One statement: the top word of every singer, ties to the smallest word.
TOP_WORD_SQL = """
SELECT singer, min_by(word, struct(-n, word)) AS word, max(n) AS n
FROM (
  SELECT singer, word, count(*) AS n
  FROM (SELECT singer, text_tokens(lyrics) AS tokens FROM {table}) t
  LATERAL VIEW explode(tokens) x AS word
  GROUP BY singer, word
) counts
GROUP BY singer
"""

# One statement: the text signature of every row.
SIGNATURE_SQL = """
SELECT concat(coalesce(singer, ''), '|', coalesce(song, '')) AS song_key,
       text_signature(lyrics) AS signature
FROM {table}
"""

# One statement: similar pairs among stored signature records (song_key,
# signature text).  Each distinct signature offers the first hashes of its
# prefix, those that many signatures hold last; signatures that meet at a hash are
# scored where they meet, once, at the first hash that they share.  Signatures
# with a repeated hash meet all others that share a hash.  Song keys join last.
SIMILAR_PAIRS_SQL = """
WITH recs AS (
  SELECT song_key, signature, hashes, struct(xxhash64(hashes) AS a, xxhash64(-1640531527, hashes) AS b) AS id
  FROM (SELECT song_key, signature, hash_list(signature) AS hashes FROM {table})
),
sig AS (
  SELECT id, signature, hashes, size(hashes) AS n, size(array_distinct(hashes)) < size(hashes) AS rep
  FROM (SELECT id, any_value(signature) AS signature, any_value(hashes) AS hashes
        FROM recs WHERE size(hashes) > 0 GROUP BY id)
),
tok AS (
  SELECT id, rep, h FROM sig LATERAL VIEW explode(array_distinct(hashes)) x AS h
),
popular AS (SELECT h, count(*) AS df FROM tok GROUP BY h HAVING count(*) >= 64),
late AS (
  SELECT t.id, sort_array(collect_list(struct(p.df, p.h))).h AS hashes
  FROM tok t JOIN popular p ON t.h = p.h WHERE NOT t.rep GROUP BY t.id
),
first AS (
  SELECT s.id, s.signature, s.n,
         slice(concat(sort_array(array_except(s.hashes, coalesce(late.hashes, array()))), coalesce(late.hashes, array())),
               1, CAST(s.n - floor(s.n * {threshold} - 1e-9) AS INT)) AS p
  FROM sig s LEFT JOIN late ON s.id = late.id WHERE NOT s.rep
),
prefix AS (SELECT * FROM first LATERAL VIEW explode(p) y AS h),
near AS (
  SELECT a.id AS ia, b.id AS ib, a.signature AS sa, b.signature AS sb
  FROM prefix a JOIN prefix b ON a.h = b.h
  WHERE a.id < b.id AND least(a.n, b.n) >= greatest(a.n, b.n) * {threshold} - 1e-9
    AND a.h = array_intersect(a.p, b.p)[0]
  UNION ALL
  SELECT a.id, b.id, a.signature, b.signature
  FROM (SELECT DISTINCT r.id AS ia, t.id AS ib FROM (SELECT * FROM tok WHERE rep) r JOIN tok t ON r.h = t.h
        WHERE r.id <> t.id AND (NOT t.rep OR r.id < t.id)) c
  JOIN sig a ON a.id = c.ia JOIN sig b ON b.id = c.ib
  UNION ALL
  SELECT id, id, signature, signature FROM sig
),
scored AS (SELECT ia, ib, signature_similarity(sa, sb) AS score FROM near),
pairs AS (
  SELECT e.l, e.r, score FROM (SELECT * FROM scored WHERE score > {threshold})
  LATERAL VIEW explode(IF(ia = ib, array(struct(ia AS l, ib AS r)), array(struct(ia AS l, ib AS r), struct(ib AS l, ia AS r)))) x AS e
)
SELECT r1.song_key AS song, r2.song_key AS song2, score AS jaccard_similarity
FROM pairs
JOIN recs r1 ON r1.id = l
JOIN recs r2 ON r2.id = r
WHERE r1.song_key <> r2.song_key
"""
