"""Reference SQL (DuckDB dialect) for the stored-file jobs, used to test them.

The line tables are registered as views under their own names.  Parsing is
restated with DuckDB string functions, and pairs by counting equal hash
positions of two records through an equi-join on the hash value.
"""

from __future__ import annotations

from refrain.plans.catalogue_sql import clean_sql

_FIELDS = "string_split(regexp_replace(line, '\\r$', ''), chr(9))"

PARSE_SONG_LINES_SQL = (
    f"SELECT path, line_no, coalesce(f[1], '') AS singer, f[2] AS song, "
    f"CASE WHEN f[3] = '' THEN NULL ELSE f[3] END AS lyrics "
    f"FROM (SELECT *, {_FIELDS} AS f FROM song_lines)")

SONG_LINE_REJECTS_SQL = (
    f"SELECT path, line_no, line, reason FROM (SELECT path, line_no, line, "
    f"CASE WHEN len(f) < 3 THEN 'short_line' WHEN f[3] = '' THEN 'empty_lyrics' "
    f"WHEN {clean_sql('f[3]')} = '' THEN 'no_letters' END AS reason "
    f"FROM (SELECT *, {_FIELDS} AS f FROM song_lines)) WHERE reason IS NOT NULL")

_WC = ("SELECT path, line_no, line, k, c, "
       "CASE WHEN regexp_full_match(c, '[0-9]+') THEN TRY_CAST(c AS BIGINT) END AS n, "
       "regexp_extract(k, '(?s)^(.*)\\|([^|]*)$', 1) AS singer, "
       "regexp_extract(k, '(?s)^(.*)\\|([^|]*)$', 2) AS word, t FROM "
       "(SELECT *, strpos(line, chr(9)) AS t, left(line, strpos(line, chr(9)) - 1) AS k, "
       "substr(line, strpos(line, chr(9)) + 1) AS c FROM word_count_lines)")

_WC_REASON = ("CASE WHEN t = 0 THEN 'no_tab' WHEN strpos(k, '|') = 0 THEN 'no_separator' "
              "WHEN n IS NULL THEN 'bad_count' END")

PARSE_WORD_COUNT_LINES_SQL = (
    f"SELECT path, line_no, singer, word, n FROM ({_WC}) WHERE {_WC_REASON} IS NULL")

WORD_COUNT_LINE_REJECTS_SQL = (
    f"SELECT path, line_no, line, {_WC_REASON} AS reason FROM ({_WC}) WHERE {_WC_REASON} IS NOT NULL")

TOP_WORD_RESUME_FROM_COUNTS_SQL = (
    f"SELECT singer, word, n FROM ({PARSE_WORD_COUNT_LINES_SQL}) "
    f"QUALIFY row_number() OVER (PARTITION BY singer ORDER BY n DESC, word) = 1")

_RECORDS = (
    "SELECT side, path, line_no, 1 AS pos, regexp_replace(line, '\\r$', '') AS record "
    "FROM signature_lines WHERE side = 'corpus' "
    "UNION ALL "
    "SELECT side, path, line_no, unnest(range(1, len(l) + 1)) AS pos, unnest(l) AS record FROM "
    "(SELECT side, path, line_no, string_split(regexp_replace(line, '\\r$', ''), 'SECTION_BREAK') AS l "
    "FROM signature_lines WHERE side = 'probe')")

_PARSED = (
    f"SELECT side, path, line_no, pos::INTEGER AS pos, record, "
    f"CASE WHEN t = 0 THEN NULL ELSE left(record, t - 1) END AS song_key, "
    f"CASE WHEN t = 0 THEN 'no_tab' WHEN NOT coalesce(list_bool_and(list_transform(pieces, "
    f"lambda p: regexp_full_match(p, '[+-]?[0-9]+') AND TRY_CAST(p AS INTEGER) IS NOT NULL)), true) "
    f"THEN 'bad_hash' END AS reason, pieces FROM "
    f"(SELECT *, strpos(record, chr(9)) AS t, list_filter(string_split(substr(record, "
    f"strpos(record, chr(9)) + 1), ' '), lambda p: p <> '') AS pieces FROM ({_RECORDS}))")

_ACCEPTED = (
    f"SELECT side, path, line_no, pos, song_key, "
    f"list_transform(pieces, lambda p: CAST(p AS INTEGER)) AS hashes FROM ({_PARSED}) WHERE reason IS NULL")

PARSE_SIGNATURE_LINES_SQL = (
    f"SELECT path, line_no, song_key, hashes FROM ({_ACCEPTED}) WHERE side = 'corpus'")

UNPACK_SIGNATURE_LINES_SQL = (
    f"SELECT path, line_no, pos, song_key, hashes FROM ({_ACCEPTED}) WHERE side = 'probe'")

SIGNATURE_LINE_REJECTS_SQL = (
    f"SELECT side, path, line_no, pos, record, reason FROM ({_PARSED}) WHERE reason IS NOT NULL")

COMPACT_SIGNATURE_FILES_SQL = f"SELECT song_key, hashes FROM ({_ACCEPTED})"


def _pairs(left_side: str, right_side: str) -> str:
    return (
        f"WITH a AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM ({_ACCEPTED})), "
        f"l AS (SELECT * FROM a WHERE side = '{left_side}'), r AS (SELECT * FROM a WHERE side = '{right_side}'), "
        f"pl AS (SELECT rid, unnest(hashes) AS h FROM l), pr AS (SELECT rid, unnest(hashes) AS h FROM r), "
        f"m AS (SELECT pl.rid AS r1, pr.rid AS r2, count(*) AS m FROM pl JOIN pr ON pl.h = pr.h "
        f"WHERE pl.rid <> pr.rid GROUP BY pl.rid, pr.rid), "
        f"sc AS (SELECT l.song_key AS song, r.song_key AS song2, "
        f"CASE WHEN len(l.hashes) + len(r.hashes) - m.m = 0 THEN 'Infinity'::DOUBLE "
        f"ELSE m.m::DOUBLE / (len(l.hashes) + len(r.hashes) - m.m) END AS jaccard_similarity "
        f"FROM m JOIN l ON m.r1 = l.rid JOIN r ON m.r2 = r.rid WHERE l.song_key <> r.song_key) "
        f"SELECT song, song2, jaccard_similarity FROM sc WHERE jaccard_similarity > 0.7")


SIMILAR_PAIRS_FROM_SIGNATURE_FILES_SQL = _pairs("corpus", "corpus")

SQL_SIMILAR_PAIRS_SQL = SIMILAR_PAIRS_FROM_SIGNATURE_FILES_SQL

SIMILAR_PAIRS_PROBE_CORPUS_SQL = _pairs("probe", "corpus")

SCORED_PAIR_TUPLE_LINES_SQL = (
    f"SELECT '(' || replace(replace(replace(song, chr(9), ' '), chr(13), ' '), chr(10), ' ') || ',' || "
    f"replace(replace(replace(song2, chr(9), ' '), chr(13), ' '), chr(10), ' ') || ',' || "
    f"CASE WHEN isinf(jaccard_similarity) THEN 'Infinity' ELSE jaccard_similarity::VARCHAR END || ')' AS line "
    f"FROM ({SIMILAR_PAIRS_FROM_SIGNATURE_FILES_SQL})")
