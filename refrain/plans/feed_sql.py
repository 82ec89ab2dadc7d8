"""Reference SQL (DuckDB dialect) for the feed jobs, used to test them."""

from __future__ import annotations

from refrain.plans.catalogue_sql import SONG_SIGNATURES_SQL, hashes_sql, shingles_sql, tokens_sql

FEED_DISTINCT_EVENTS_SQL = (
    "SELECT DISTINCT event_id, event_ts, ingest_ts, singer, song, lyrics FROM song_feed")

FEED_LATEST_VERSIONS_SQL = (
    "SELECT song_key, event_id, event_ts, singer, song, lyrics FROM "
    "(SELECT DISTINCT (coalesce(singer, '') || '|' || coalesce(song, '')) AS song_key, * FROM song_feed) "
    "QUALIFY row_number() OVER (PARTITION BY song_key ORDER BY event_ts DESC, event_id DESC) = 1")

SONG_VERSION_HISTORY_SQL = (
    "WITH e AS (SELECT *, (coalesce(singer, '') || '|' || coalesce(song, '')) AS song_key FROM song_feed "
    "QUALIFY row_number() OVER (PARTITION BY song_key, event_ts ORDER BY event_id DESC) = 1), "
    "v AS (SELECT * FROM e WINDOW w AS (PARTITION BY song_key ORDER BY event_ts) "
    "QUALIFY row_number() OVER w = 1 OR lyrics IS DISTINCT FROM lag(lyrics) OVER w) "
    "SELECT song_key, event_id, singer, song, lyrics, event_ts AS valid_from, "
    "lead(event_ts) OVER (PARTITION BY song_key ORDER BY event_ts) AS valid_to FROM v")

# Event-to-catalogue pairs through an equi-join on hash values.
NEW_SONG_MATCHES_SQL = (
    "WITH e AS MATERIALIZED (SELECT DISTINCT event_id, song_key, {hashes} AS hashes FROM ("
    + "SELECT event_id, song_key, {shingles} AS sh FROM ("
    + "SELECT event_id, (coalesce(singer, '') || '|' || coalesce(song, '')) AS song_key, "
    + "{tokens} AS tokens FROM song_feed))), "
    + "c AS MATERIALIZED (SELECT row_number() OVER () AS rid, song_key, hashes FROM ({catalogue})), "
    + "pe AS (SELECT event_id, unnest(hashes) AS h FROM e), pc AS (SELECT rid, unnest(hashes) AS h FROM c), "
    + "m AS (SELECT pe.event_id, pc.rid, count(*) AS m FROM pe JOIN pc ON pe.h = pc.h GROUP BY ALL), "
    + "sc AS (SELECT e.event_id, e.song_key AS song, c.song_key AS song2, "
    + "CASE WHEN len(e.hashes) + len(c.hashes) - m.m = 0 THEN 'Infinity'::DOUBLE "
    + "ELSE m.m::DOUBLE / (len(e.hashes) + len(c.hashes) - m.m) END AS jaccard_similarity "
    + "FROM m JOIN e ON m.event_id = e.event_id JOIN c ON m.rid = c.rid WHERE e.song_key <> c.song_key) "
    + "SELECT event_id, song, song2, jaccard_similarity FROM sc WHERE jaccard_similarity > 0.7"
).format(hashes=hashes_sql("sh"), shingles=shingles_sql("tokens"), tokens=tokens_sql("lyrics"),
         catalogue=SONG_SIGNATURES_SQL)

# Catalogue signatures with the feed's latest versions merged in by key.
CATALOGUE_SIGNATURE_UPSERT_SQL = (
    "WITH f AS MATERIALIZED (SELECT song_key, event_id, {hashes} AS hashes FROM ("
    + "SELECT song_key, event_id, {shingles} AS sh FROM ("
    + "SELECT song_key, event_id, {tokens} AS tokens FROM ({latest})))), "
    + "t AS (SELECT song_key, hashes, NULL::BIGINT AS event_id FROM ({catalogue})) "
    + "SELECT song_key, hashes, event_id FROM t WHERE song_key NOT IN (SELECT song_key FROM f) "
    + "UNION ALL SELECT song_key, hashes, event_id FROM f"
).format(hashes=hashes_sql("sh"), shingles=shingles_sql("tokens"), tokens=tokens_sql("lyrics"),
         latest=FEED_LATEST_VERSIONS_SQL, catalogue=SONG_SIGNATURES_SQL)

MONTHLY_WORD_TRENDS_SQL = (
    "WITH w AS (SELECT date_trunc('month', event_ts)::DATE AS month, unnest({tokens}) AS word FROM ({events})), "
    + "c AS (SELECT month, word, count(*) AS n FROM w GROUP BY ALL), t AS (SELECT month, sum(n) AS total FROM c GROUP BY month), "
    + "k AS (SELECT month, word FROM c UNION SELECT (month + INTERVAL 1 MONTH)::DATE, word FROM c) "
    + "SELECT k.month, k.word, coalesce(c.n, 0)::BIGINT AS n, coalesce(c.n, 0) / t.total AS share, "
    + "CASE WHEN p.total IS NOT NULL THEN coalesce(b.n, 0) / p.total END AS previous_share "
    + "FROM k JOIN t USING (month) LEFT JOIN c ON c.month = k.month AND c.word = k.word "
    + "LEFT JOIN t p ON p.month + INTERVAL 1 MONTH = k.month "
    + "LEFT JOIN c b ON b.month + INTERVAL 1 MONTH = k.month AND b.word = k.word"
).format(tokens=tokens_sql("lyrics"), events=FEED_DISTINCT_EVENTS_SQL)
