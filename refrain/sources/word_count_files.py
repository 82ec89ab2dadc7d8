"""Stored word-count files: ``singer|word<TAB>count`` lines.

A line splits at its first tab into key and count text.  The count must be
decimal digits only (no sign, space or other character) and below 2^63; the
key splits at its last ``|``, so a singer holding ``|`` stays whole.  Rejects
carry the first reason that applies: ``no_tab``, ``no_separator`` (no ``|``
before the first tab) or ``bad_count``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.sources.text_files import read_text_lines


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``singer``, ``word``, ``n`` and ``reason`` (null when accepted)."""
    tab = F.instr(line, "\t")
    key = F.substring(line, 1, tab - 1)
    count_text = F.substring(line, tab + 1, 1 << 30)
    count = F.when(count_text.rlike("\\A[0-9]+\\z"), count_text.try_cast("bigint"))
    reason = (F.when(tab == 0, F.lit("no_tab"))
              .when(~key.contains("|"), F.lit("no_separator"))
              .when(count.isNull(), F.lit("bad_count")))
    return lines.select(
        "*",
        F.regexp_extract(key, r"(?s)\A(.*)\|([^|]*)\z", 1).alias("singer"),
        F.regexp_extract(key, r"(?s)\A(.*)\|([^|]*)\z", 2).alias("word"),
        count.alias("n"), reason.alias("reason"))


def parse_word_count_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines: ``(path, line_no, singer, word, n)``; repeated keys stay separate."""
    return (parse_lines(lines).where(F.col("reason").isNull())
            .select("path", "line_no", "singer", "word", "n"))


def word_count_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines: ``(path, line_no, line, reason)``."""
    return (parse_lines(lines).where(F.col("reason").isNotNull())
            .select("path", "line_no", "line", "reason"))


def read_word_count_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Parse every stored count file under ``paths``, accepted and rejected."""
    return parse_lines(read_text_lines(spark, paths))
