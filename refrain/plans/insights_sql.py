"""Reference SQL (DuckDB dialect) for the jobs that sum up the catalogue, used to test them."""

CANONICAL_SINGER_NAMES_SQL = (
    "WITH c AS (SELECT singer, count(*) AS n_rows, trim(regexp_replace(lower(replace(singer, 'İ', 'i̇')), "
    + "'[\\x{9}-\\x{D}\\x{85}\\pZ]+', ' ', 'g')) AS plain FROM songs WHERE singer IS NOT NULL GROUP BY singer) "
    + "SELECT singer, first_value(singer) OVER (PARTITION BY plain ORDER BY n_rows DESC, singer) AS canonical_singer, "
    + "n_rows, count(*) OVER (PARTITION BY plain) AS n_spellings FROM c WHERE plain <> ''")
