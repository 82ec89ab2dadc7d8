"""Pieces of documents that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = "digest binary, id {id}, start int, stop int, again boolean"


def pieces(docs: DataFrame, text: str, id: str, cut: Callable[[str], Iterator[tuple[bytes, int, int]]]) -> DataFrame:
    """Each document's ``(digest, id, start, stop, again)`` pieces as ``cut`` finds them.

    ``again`` marks a piece that the same text holds before.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, value in zip(batch["id"], batch["text"]):
                met = set()
                for digest, start, stop in cut(value):
                    rows.append((digest, key, start, stop, digest in met))
                    met.add(digest)
                if len(rows) > 200_000:
                    yield pd.DataFrame(rows, columns=["digest", "id", "start", "stop", "again"])
                    rows = []
            yield pd.DataFrame(rows, columns=["digest", "id", "start", "stop", "again"])

    some = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("id is not null and text != ''")
    return some.mapInPandas(run, PIECES.format(id=docs.schema[id].dataType.simpleString()))


def later_pieces(found: DataFrame) -> DataFrame:
    """``(id, spans, first_ids)``: the pieces of each document that an earlier one has, or itself before."""
    first = (found.groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    return (found.join(first, "digest").where("again or id > first_id").groupBy("id")
            .agg(F.collect_list(F.struct("start", "stop")).alias("spans"),
                 F.collect_set("first_id").alias("first_ids")))


def with_spans(docs: DataFrame, spans: DataFrame, id: str) -> DataFrame:
    """``(row, spans, first_ids)``: every document, whole, with its own later pieces or null."""
    rows = docs.select(F.struct("*").alias("row"), F.col(id).alias("id"))
    return rows.join(spans, "id", "left").drop("id")
