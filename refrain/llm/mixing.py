"""Mixing of sources to target weights, scheduled fairly block by block.

The stream of documents is a row of slots, one block of text each.  A source with
weight w may place its block i from slot floor(i / w) on and must have placed it
before slot ceil((i + 1) / w).  In each slot the block whose deadline comes first
goes next.  At any slot, every source is then less than one block from its share.
With weights in whole parts of a period the timetable repeats after each period, so
one period is worked out and every block of every source finds its slot by division.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots in a period: weights are met to a thousandth.
PERIOD = 1000

#: Characters in a block.
BLOCK_CHARS = 100_000

#: Parts in which each source's documents are counted, so that no task takes a whole source.
PARTS = 1024


def whole_shares(weights: dict[str | None, float], period: int = PERIOD) -> dict[str | None, int]:
    """Blocks per period for each source: at least one, together the period."""
    if not weights:
        return {}
    period = max(period, 4 * len(weights))
    total = sum(weights.values())
    exact = {k: w / total * period for k, w in weights.items()}
    shares = {k: max(1, int(x)) for k, x in exact.items()}
    order = sorted(exact, key=lambda k: (shares[k] - exact[k], str(k)))
    while (short := period - sum(shares.values())) > 0:
        for k in order[:short]:
            shares[k] += 1
    while sum(shares.values()) > period:
        shares[max(shares, key=lambda k: (shares[k] - exact[k] if shares[k] > 1 else -period, str(k)))] -= 1
    return shares


def timetable(shares: dict[str | None, int]) -> list[tuple[str | None, int, int]]:
    """``(source, block, slot)`` for one period, the earliest deadline first."""
    period = sum(shares.values())
    waiting = [(0, str(k), 0, k) for k in shares]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int, str | None]] = []
    slots = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, name, block, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * period // shares[k]), name, block, k))
        deadline, name, block, k = heapq.heappop(ready)
        assert slot < deadline
        slots.append((k, block, slot))
        if block + 1 < shares[k]:
            heapq.heappush(waiting, ((block + 1) * period // shares[k], name, block + 1, k))
    return slots


def _literal_table(docs: DataFrame, rows: list[dict], schema: str) -> DataFrame:
    """A small table from values that are part of the plan."""
    return docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def tempered_weights(docs: DataFrame, text: str = "text", source: str = "source", power: float = 0.5) -> dict:
    """Target weights from the characters of each source, raised to a power under 1 to lift small sources."""
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.coalesce(F.length(text), F.lit(0))).alias("n"))
    return {r.source: max(1, r.n) ** power for r in sizes.collect()}


def mix_sources(docs: DataFrame, weights: dict[str | None, float], text: str = "text", source: str = "source",
                id: str = "doc_id", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All documents in mixed order, with their ``slot``, and ``slot_order`` within it.

    ``weights`` gives every source its share of the characters; null is a source of
    its own, and a source without a weight is an error.  Within a source the order is
    a fixed shuffle by id.  A document over a block long takes the following blocks
    of its source too.  The shares hold until a source has no more documents; the
    others then go on in their own proportion, so every row stays.  Rows that repeat
    an id stand side by side.  The two added columns replace columns with those names.
    """
    shares = whole_shares(weights)
    period = sum(shares.values())
    table = F.broadcast(_literal_table(  # a row for each slot of a period
        docs, [{"source": k, "turn": b, "period_slot": s, "share": shares[k]} for k, b, s in timetable(shares)],
        "source string, turn long, period_slot long, share long"))

    drawn = F.xxhash64(F.col(id).cast("string"), F.lit("mix"))
    rows = docs.select(F.struct("*").alias("row"), F.col(source).cast("string").alias("source"), drawn.alias("drawn"),
                       F.coalesce(F.length(text), F.lit(0)).cast("long").alias("chars"))
    part: Column = F.shiftrightunsigned(F.col("drawn"), 54)
    rows = rows.withColumn("part", part)
    in_order = "partition by source, part order by drawn, chars rows between unbounded preceding and 1 preceding"
    placed = rows.withColumn("within", F.expr(f"coalesce(sum(chars) over ({in_order}), 0)"))
    # At most PARTS rows for each source.
    before = (rows.groupBy("source", "part").agg(F.sum("chars").alias("part_chars"))
              .select(F.col("source").alias("of"), F.col("part").alias("of_part"),
                      F.expr("coalesce(sum(part_chars) over (partition by source order by part "
                             "rows between unbounded preceding and 1 preceding), 0)").alias("before")))
    placed = placed.join(F.broadcast(before), F.expr("source <=> of and part = of_part"))
    at = F.col("before") + F.col("within")
    placed = placed.withColumn("block", F.floor(at / block_chars)).withColumn("slot_order", at % block_chars)
    missing = F.raise_error(F.concat(F.lit("no weight for source "), F.coalesce("source", F.lit("null"))))
    sized = F.broadcast(table.groupBy("source").agg(F.first("share").alias("size")).withColumnRenamed("source", "sized"))
    placed = (placed.join(sized, F.expr("source <=> sized"), "left")
              .withColumn("size", F.coalesce("size", missing))
              .withColumn("turn_of", F.col("block") % F.col("size"))
              .join(table.withColumnRenamed("source", "planned"), F.expr("source <=> planned and turn_of = turn")))
    slot = F.floor(F.col("block") / F.col("size")) * period + F.col("period_slot")
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("slot", "slot_order")]
    return placed.select(*own, slot.alias("slot"), "slot_order").orderBy("slot", "slot_order")
