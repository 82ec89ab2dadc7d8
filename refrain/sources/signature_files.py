"""Stored signature files: ``key<TAB>h1 h2 ...`` records.

Plain files hold one record per line.  Packed files join up to 500 records
per line with the literal ``SECTION_BREAK``; a line without it is a pack of
one.  One trailing carriage return is removed from each line.  A record is
accepted when it holds a tab and every space-separated piece after the first
tab (empty pieces dropped) is an optionally signed decimal that fits 32 bits;
leading zeros are allowed.  Rejected records go to a quarantine with the
reason ``no_tab`` or ``bad_hash``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.functions.signature import hash_pieces, piece_is_int32
from refrain.sources.text_files import read_text_lines

PACK_SEPARATOR = "SECTION_BREAK"


def records(lines: DataFrame, packed: bool, line: str = "line") -> DataFrame:
    """``(path, line_no, pos, record)``: one row per record, ``pos`` 1-based."""
    text = F.regexp_replace(F.col(line), "\r\\z", "")
    if packed:
        return (lines.select("path", "line_no",
                             F.posexplode(F.split(text, PACK_SEPARATOR, -1)).alias("p", "record"))
                .select("path", "line_no", (F.col("p") + 1).cast("int").alias("pos"), "record"))
    return lines.select("path", "line_no", F.lit(1).alias("pos"), text.alias("record"))


def parse_records(recs: DataFrame) -> DataFrame:
    """Add ``song_key``, ``hashes`` and ``reason`` (null when accepted)."""
    tab = F.instr("record", "\t")
    rest = F.substring("record", tab + 1, 1 << 30)
    parsed = recs.select(
        "*",
        F.when(tab > 0, F.substring("record", 1, tab - 1)).alias("song_key"),
        F.when(tab > 0, hash_pieces(rest)).alias("_pieces"))
    ok = F.forall("_pieces", piece_is_int32)
    return parsed.select(
        *recs.columns, "song_key",
        F.when(ok, F.col("_pieces").cast("array<int>")).alias("hashes"),
        F.when(F.col("_pieces").isNull(), F.lit("no_tab"))
        .when(~ok, F.lit("bad_hash")).alias("reason"))


def parse_signature_lines(lines: DataFrame) -> DataFrame:
    """Accepted records of plain files: ``(path, line_no, song_key, hashes)``."""
    return (parse_records(records(lines, packed=False)).where(F.col("reason").isNull())
            .select("path", "line_no", "song_key", "hashes"))


def unpack_signature_lines(lines: DataFrame) -> DataFrame:
    """Accepted records of packed files: ``(path, line_no, pos, song_key, hashes)``."""
    return (parse_records(records(lines, packed=True)).where(F.col("reason").isNull())
            .select("path", "line_no", "pos", "song_key", "hashes"))


def signature_rejects(lines: DataFrame, packed: bool) -> DataFrame:
    """Rejected records: ``(path, line_no, pos, record, reason)``."""
    return (parse_records(records(lines, packed)).where(F.col("reason").isNotNull())
            .select("path", "line_no", "pos", "record", "reason"))


def read_signature_files(spark: SparkSession, paths: str | Sequence[str],
                         packed: bool = False) -> DataFrame:
    """Parse all records under ``paths``, accepted and rejected (see ``reason``)."""
    return parse_records(records(read_text_lines(spark, paths), packed))
