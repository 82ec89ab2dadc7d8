"""Reference SQL (DuckDB dialect) for the catalogue jobs, used to test them.

Each constant states, over tables registered as views under their own names
(``songs``, ``stop_words``, ...), what the job of the same name returns.  They
restate the rules independently of the Spark code: tokens are computed with
DuckDB's regular expressions and lists, hashes by hashing every running
concatenation of shingles in full, and pairs by counting equal hash
positions through an equi-join.

DuckDB's ``lower`` maps one character at a time, while Spark lower-cases
with the full Unicode rules; the expression below adds the two rules that
matter for lyrics: a capital sigma ending a word becomes a final sigma, and
a dotted capital I becomes ``i`` plus a combining dot.
"""

from __future__ import annotations

from refrain.functions.text import MIN_WORD_LENGTH, STOP_WORDS

_MARK = ""


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def clean_sql(x: str) -> str:
    """DuckDB expression for the normalized text of ``x``."""
    marked = f"regexp_replace(replace({x}, 'İ', 'i̇'), '(\\pL\\pM*)Σ', '\\1{_MARK}', 'g')"
    sigma = (f"regexp_replace(regexp_replace({marked}, '{_MARK}([\\pM''.:·’]*\\pL)', 'σ\\1', 'g'), "
             f"'{_MARK}', 'ς', 'g')")
    return (f"trim(regexp_replace(lower({sigma}), '[\\P{{L}}\\x{{10000}}-\\x{{10FFFF}}]+', ' ', 'g'), ' ')")


def _stop_list(min_len: int) -> str:
    return "[" + ", ".join(_quote(w) for w in STOP_WORDS if len(w) >= min_len) + "]"


def tokens_sql(x: str, min_len: int = MIN_WORD_LENGTH) -> str:
    """DuckDB expression for the kept tokens of ``x``."""
    return (f"list_filter(string_split({clean_sql(x)}, ' '), "
            f"lambda w: length(w) >= {min_len} AND NOT list_contains({_stop_list(max(min_len, 1))}, w))")


def _key(singer: str = "singer", song: str = "song") -> str:
    return f"(coalesce({singer}, '') || '|' || coalesce({song}, ''))"


def shingles_sql(tokens: str) -> str:
    """DuckDB expression: the first (up to 50) 5-token shingles, never the final one."""
    return (f"CASE WHEN {tokens} IS NULL THEN NULL ELSE "
            f"list_transform(range(least(greatest(len({tokens}) - 5, 0), 50)), "
            f"lambda i: array_to_string({tokens}[i + 1:i + 5], ' ')) END")


def hashes_sql(sh: str) -> str:
    """DuckDB expression: prefix signature from shingles, each hash from scratch."""
    running = f"list_transform(range(len({sh})), lambda i: array_to_string({sh}[1:i + 1], ''))"
    hash_of = ("list_reduce(list_transform(string_split(s, ''), lambda c: unicode(c)::BIGINT), "
               "lambda h, c: (h * 31 + c) % 4294967296, 0::BIGINT)")
    return (f"list_transform(list_transform({running}, lambda s: {hash_of}), "
            f"lambda h: CAST(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS INTEGER))")


_TOKENS = f"SELECT singer, song, lyrics, {tokens_sql('lyrics')} AS tokens FROM songs"
_COUNTS = (f"SELECT singer, word, count(*)::BIGINT AS n FROM "
           f"(SELECT singer, unnest(tokens) AS word FROM ({_TOKENS})) GROUP BY singer, word")
_SIGS = (f"SELECT song_key, {hashes_sql('sh')} AS hashes, singer, song FROM "
         f"(SELECT {_key()} AS song_key, {shingles_sql('tokens')} AS sh, singer, song FROM ({_TOKENS}))")

NORMALIZE_LYRICS_SQL = f"SELECT singer, song, {clean_sql('lyrics')} AS clean FROM songs"

TOKENIZE_LYRICS_SQL = f"SELECT singer, song, tokens FROM ({_TOKENS})"

TOKENIZE_LYRICS_MIN_LENGTH_3_SQL = f"SELECT singer, song, {tokens_sql('lyrics', 3)} AS tokens FROM songs"

TOKENS_WITHOUT_STOP_WORDS_SQL = (
    f"SELECT singer, song, list_filter(string_split({clean_sql('lyrics')}, ' '), "
    f"lambda w: w <> '' AND NOT list_contains({_stop_list(1)}, w)) AS tokens FROM songs")

SINGER_WORD_OCCURRENCES_SQL = f"SELECT singer, unnest(tokens) AS word FROM ({_TOKENS})"

SINGER_WORD_COUNTS_SQL = _COUNTS

TOP_WORD_PER_SINGER_SQL = (
    f"SELECT singer, word, n FROM ({_COUNTS}) "
    f"QUALIFY row_number() OVER (PARTITION BY singer ORDER BY n DESC, word) = 1")

WORD_RANK_PER_SINGER_SQL = (
    f"SELECT singer, word, n, (row_number() OVER (PARTITION BY singer ORDER BY n DESC, word))::INTEGER AS rank "
    f"FROM ({_COUNTS})")

TOP_K_WORDS_PER_SINGER_SQL = f"SELECT * FROM ({WORD_RANK_PER_SINGER_SQL}) WHERE rank <= 3"

GLOBAL_TOP_WORDS_SQL = (
    f"SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n, n_singers FROM "
    f"(SELECT word, sum(n)::BIGINT AS n, count(*)::BIGINT AS n_singers FROM ({_COUNTS}) GROUP BY word) "
    f"ORDER BY n DESC, word LIMIT 100")

SINGER_VOCABULARY_SIZE_SQL = (
    f"SELECT singer, count(*)::BIGINT AS n_words, sum(n)::BIGINT AS n_tokens FROM ({_COUNTS}) GROUP BY singer")

TOP_WORD_PER_SINGER_CUSTOM_STOP_LIST_SQL = (
    f"WITH stops AS (SELECT DISTINCT {clean_sql('word')} AS w FROM stop_words WHERE list_name = 'fillers'), "
    f"kept AS (SELECT w FROM stops WHERE w IS NOT NULL AND w <> '' AND position(' ' IN w) = 0), "
    f"occ AS (SELECT singer, unnest(tokens) AS word FROM ({_TOKENS})), "
    f"c AS (SELECT singer, word, count(*)::BIGINT AS n FROM occ WHERE word NOT IN (SELECT w FROM kept) "
    f"GROUP BY singer, word) "
    f"SELECT singer, word, n FROM c QUALIFY row_number() OVER (PARTITION BY singer ORDER BY n DESC, word) = 1")

SONG_SHINGLES_SQL = f"SELECT {_key()} AS song_key, {shingles_sql('tokens')} AS shingles FROM ({_TOKENS})"

SONG_SIGNATURES_SQL = f"SELECT song_key, hashes FROM ({_SIGS})"

SONG_SIGNATURES_DEDUP_SQL = (
    f"SELECT song_key, min(hashes) AS hashes FROM ({_SIGS}) GROUP BY song_key")

HOT_SIGNATURE_HASHES_SQL = (
    f"WITH s AS MATERIALIZED (SELECT row_number() OVER () AS rid, song_key, hashes FROM ({_SIGS})), "
    f"p AS (SELECT rid, song_key, unnest(hashes) AS hash FROM s) "
    f"SELECT hash, count(DISTINCT rid)::BIGINT AS n_rows, count(DISTINCT song_key)::BIGINT AS n_keys, "
    f"count(*)::BIGINT AS n_occurrences FROM p GROUP BY hash HAVING count(DISTINCT rid) >= 2")

SONGS_WITHOUT_SIGNATURE_SQL = (
    f"SELECT singer, song, CASE WHEN lyrics IS NULL THEN NULL ELSE len(tokens)::BIGINT END AS n_tokens, "
    f"CASE WHEN lyrics IS NULL THEN 'null_lyrics' WHEN {clean_sql('lyrics')} = '' THEN 'no_letters' "
    f"ELSE 'short' END AS reason FROM ({_TOKENS}) WHERE lyrics IS NULL OR len(tokens) <= 5")

CONFLICTING_SONG_KEYS_SQL = (
    "SELECT singer, song, count(*)::BIGINT AS n_rows, "
    "(count(DISTINCT lyrics) + max(CASE WHEN lyrics IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_lyrics "
    "FROM songs GROUP BY singer, song "
    "HAVING count(DISTINCT lyrics) + max(CASE WHEN lyrics IS NULL THEN 1 ELSE 0 END) >= 2")

EXACT_DUPLICATE_LYRICS_SQL = (
    f"WITH k AS (SELECT DISTINCT {_key()} AS song_key, tokens FROM ({_TOKENS}) WHERE len(tokens) > 0), "
    f"g AS (SELECT tokens, count(*)::BIGINT AS n_keys, min(song_key) AS canonical_key FROM k "
    f"GROUP BY tokens HAVING count(*) >= 2) "
    f"SELECT k.song_key, g.canonical_key, g.n_keys, len(k.tokens)::BIGINT AS n_tokens "
    f"FROM k JOIN g ON k.tokens = g.tokens")

# Row pairs through an equi-join on hash values: the number of joined
# positions of two rows is exactly their match count m.
_ROW_PAIRS = (
    f"WITH s AS MATERIALIZED (SELECT row_number() OVER () AS rid, song_key, hashes, singer, song FROM ({_SIGS})), "
    f"p AS (SELECT rid, unnest(hashes) AS h FROM s), "
    f"m AS (SELECT a.rid AS r1, b.rid AS r2, count(*) AS m FROM p a JOIN p b ON a.h = b.h "
    f"WHERE a.rid <> b.rid GROUP BY a.rid, b.rid), "
    f"sc AS (SELECT s1.song_key AS song, s2.song_key AS song2, s1.singer AS singer, s1.song AS title, "
    f"s2.singer AS singer2, s2.song AS title2, s1.rid AS rid, "
    f"CASE WHEN len(s1.hashes) + len(s2.hashes) - m.m = 0 THEN 'Infinity'::DOUBLE "
    f"ELSE m.m::DOUBLE / (len(s1.hashes) + len(s2.hashes) - m.m) END AS jaccard_similarity "
    f"FROM m JOIN s s1 ON m.r1 = s1.rid JOIN s s2 ON m.r2 = s2.rid "
    f"WHERE s1.song_key <> s2.song_key) ")

SIMILAR_SONG_PAIRS_SQL = (
    _ROW_PAIRS + "SELECT song, song2, jaccard_similarity FROM sc WHERE jaccard_similarity > 0.7")

CROSS_SINGER_SIMILAR_PAIRS_SQL = (
    _ROW_PAIRS + "SELECT singer, title AS song, singer2, title2 AS song2, jaccard_similarity FROM sc "
    "WHERE jaccard_similarity > 0.7 AND singer IS DISTINCT FROM singer2")

SINGER_SHARED_SONGS_SQL = (
    _ROW_PAIRS + ", shared AS (SELECT DISTINCT rid FROM sc WHERE jaccard_similarity > 0.7 "
    "AND singer IS DISTINCT FROM singer2) "
    "SELECT s.singer, count(*)::BIGINT AS n_rows, count(shared.rid)::BIGINT AS n_shared "
    "FROM s LEFT JOIN shared ON s.rid = shared.rid GROUP BY s.singer")

SINGER_NEAR_DUPLICATE_RATE_SQL = (
    _ROW_PAIRS + ", near AS (SELECT DISTINCT rid FROM sc WHERE jaccard_similarity > 0.7) "
    "SELECT s.singer, count(*)::BIGINT AS n_rows, count(near.rid)::BIGINT AS n_near_duplicate, "
    "count(near.rid) / count(*) AS rate FROM s LEFT JOIN near ON s.rid = near.rid GROUP BY s.singer")

# Whole-document shingle sets: every 5-token shingle, the last included, no cap.
_SETS = (f"SELECT row_number() OVER () AS rid, {_key()} AS song_key, "
         f"list_distinct(list_transform(range(greatest(len(tokens) - 4, 0)), "
         f"lambda i: array_to_string(tokens[i + 1:i + 5], ' '))) AS s FROM ({_TOKENS})")

SHINGLE_SET_JACCARD_PAIRS_SQL = (
    f"WITH s AS ({_SETS}), p AS (SELECT rid, unnest(s) AS x FROM s), "
    f"m AS (SELECT a.rid AS r1, b.rid AS r2, count(*) AS m FROM p a JOIN p b ON a.x = b.x "
    f"WHERE a.rid <> b.rid GROUP BY a.rid, b.rid) "
    f"SELECT s1.song_key AS song, s2.song_key AS song2, "
    f"m.m::DOUBLE / (len(s1.s) + len(s2.s) - m.m) AS jaccard "
    f"FROM m JOIN s s1 ON m.r1 = s1.rid JOIN s s2 ON m.r2 = s2.rid "
    f"WHERE s1.song_key <> s2.song_key AND m.m::DOUBLE / (len(s1.s) + len(s2.s) - m.m) > 0.7")


def _safe(x: str) -> str:
    return f"regexp_replace(coalesce({x}, ''), '[\\t\\r\\n]', ' ', 'g')"


def _hash_text(x: str) -> str:
    return f"coalesce(array_to_string(list_transform({x}, lambda v: v::VARCHAR), ' '), '')"


WORD_COUNT_TSV_LINES_SQL = (
    f"SELECT {_safe('singer')} || '|' || word || chr(9) || n::VARCHAR AS line FROM ({_COUNTS})")

TOP_WORD_TSV_LINES_SQL = (
    f"SELECT {_safe('singer')} || chr(9) || word || '(' || n::VARCHAR || ')' AS line "
    f"FROM ({TOP_WORD_PER_SINGER_SQL})")

TOP_WORD_TUPLE_LINES_SQL = (
    f"SELECT '(' || {_safe('singer')} || ',' || word || ',' || n::VARCHAR || ')' AS line "
    f"FROM ({TOP_WORD_PER_SINGER_SQL})")

TOP_WORD_REPORT_SQL = (
    f"SELECT singer, {_safe('singer')} || ' -> ' || word || '(' || n::VARCHAR || ')' AS line "
    f"FROM ({TOP_WORD_PER_SINGER_SQL}) ORDER BY singer NULLS FIRST")

SIGNATURE_TSV_LINES_SQL = (
    f"SELECT {_safe('song_key')} || chr(9) || {_hash_text('hashes')} AS line FROM ({SONG_SIGNATURES_SQL})")

SIGNATURE_TUPLE_LINES_SQL = (
    f"SELECT '(' || {_safe('song_key')} || ',' || {_hash_text('hashes')} || ')' AS line "
    f"FROM ({SONG_SIGNATURES_SQL})")

PAIR_TSV_LINES_SQL = (
    f"SELECT {_safe('song')} || chr(9) || {_safe('song2')} AS line FROM ({SIMILAR_SONG_PAIRS_SQL})")

PAIR_TUPLE_LINES_SQL = (
    f"SELECT '(' || {_safe('song')} || ',' || {_safe('song2')} || ')' AS line FROM ({SIMILAR_SONG_PAIRS_SQL})")

SQL_TOP_WORD_PER_SINGER_SQL = TOP_WORD_PER_SINGER_SQL

SQL_SONG_SIGNATURES_SQL = (
    f"SELECT song_key, CASE WHEN hashes IS NULL THEN NULL ELSE {_hash_text('hashes')} END AS signature "
    f"FROM ({SONG_SIGNATURES_SQL})")
