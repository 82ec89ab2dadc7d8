"""Sinks: text part files and tables.

Text sinks refuse to overwrite: writing into an existing folder fails, so a
rerun never mixes old and new part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as text part files; fail if ``path`` exists."""
    lines.write.mode("errorifexists").text(path)


def write_sorted_lines(lines: DataFrame, path: str, order_col: str) -> None:
    """Write lines in global order of ``order_col`` (range-partitioned, no single task).

    Each part file holds one contiguous range, and part files are numbered in
    range order, so reading the folder's parts in name order gives the lines
    in order.
    """
    (lines.orderBy(order_col).select(lines.columns[0])
     .write.mode("errorifexists").text(path))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a Parquet table."""
    df.write.mode(mode).parquet(path)


def write_batches(df: DataFrame, path: str, batch: int) -> None:
    """Write a table whose files each hold at most ``batch`` records."""
    df.write.mode("errorifexists").option("maxRecordsPerFile", batch).parquet(path)
