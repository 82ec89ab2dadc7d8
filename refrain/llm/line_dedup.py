"""Removal of repeated lines by overlapping three-line windows.

Every three lines in a row that aren't blank form a window.  A window that an
earlier document has, or the same document further up, is a repeat; the lines of all
repeated windows of a document are merged and removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.llm.repeats import later_pieces, pieces, with_spans

WINDOW = 3


def line_windows(text: str, size: int = WINDOW) -> Iterator[tuple[bytes, int, int]]:
    """Digest, first line and line after the last of each window; blank lines aren't counted in."""
    lines = [(at, line.strip()) for at, line in enumerate(text.split("\n")) if line.strip()]
    for k in range(len(lines) - size + 1):
        some = lines[k:k + size]
        yield xxhash.xxh3_128_digest("\n".join(x for _, x in some)), some[0][0], some[-1][0] + 1


def _without_lines(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, covered in zip(texts, spans):
        if text is not None:
            gone = {at for x in covered for at in range(x["start"], x["stop"])}
            text = "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone)
        out.append(text)
    return pd.Series(out, dtype=object)


def remove_repeated_lines(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """The documents with repeated three-line windows removed from their text.

    The occurrence in the smallest id stays, and in one document the first.  Lines
    compare without the white space around them.  All rows and columns are kept; a
    text may become empty.  Null and empty texts, texts of fewer than three lines and
    rows without an id stay as they are; rows that share an id count as one document.
    Returns the columns of ``docs`` in their order.
    """
    found = with_spans(docs, later_pieces(pieces(docs, text, id, line_windows)), id)
    old = F.col("row")[text]
    new = F.coalesce(F.pandas_udf(_without_lines, "string")(F.when(F.col("spans").isNotNull(), old),
                                                               F.coalesce("spans", F.expr("array()"))), old)
    return found.select(*[new.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
