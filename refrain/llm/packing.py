"""Packing of tokenized documents into sequences of a fixed length.

Only how many pieces there are of each length matters for how well they pack.  A
linear program over that histogram asks how often to use each configuration, a set of
lengths that fits one sequence.  Multiplicative weights solve it in fractions.  Each
length has a price, and a knapsack table finds for every length the dearest
configuration that holds it.  A round serves all pieces by such configurations; then
the prices of lengths whose configurations were cheap rise by a factor, so that the next
round places those lengths first.  Prices also bound the number of sequences from
below, which tells when a solution is good enough.  The best one is rounded to whole
sequences, and the pieces that rounding leaves are packed best fit.  Rounding less of the
solution, or none, is tried too and taken where it needs fewer sequences.  Each piece
finds its sequence by its rank among those of its length.  The program's size depends on the
sequence length, not on the corpus.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.llm.word_tokens import encoder
from refrain.session import stored

#: Rounds at most, and the relative distance from the lower bound that ends them sooner.
ROUNDS, GAP = 6, 0.0005

#: How strongly prices rise between rounds, how far below the highest price a configuration
#: may be.
RISE, NEAR = 0.5, 0.002

#: Share of a length's pieces that a round may leave to the rounding.
TOLERANCE = 0.001

#: Shares of the solution that are rounded, the rest being packed best fit; the best is kept.
ROUNDED = (1.0, 0.98, 0.9, 0.0)

Configuration = tuple[int, ...]


def knapsack(prices: np.ndarray, offered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each room: the highest total price of lengths that fit it, and one of these lengths or 0."""
    value, last = np.zeros(len(prices)), np.zeros(len(prices), int)
    price, fits = prices[offered], np.searchsorted(offered, np.arange(len(prices)), "right")
    for room in range(1, len(prices)):
        value[room] = value[room - 1]
        if fits[room]:
            got = price[:fits[room]] + value[room - offered[:fits[room]]]
            best = int(got.argmax())
            if got[best] > value[room]:
                value[room], last[room] = got[best], offered[best]
    return value, last


def _filled(n: int, last: np.ndarray) -> Configuration:
    """The dearest configuration that holds length ``n``."""
    chosen, room = [n], len(last) - 1 - n
    while room > 0:
        if last[room]:
            chosen.append(int(last[room]))
        room -= int(last[room]) or 1
    return tuple(sorted(chosen, reverse=True))


def _round(counts: np.ndarray, prices: np.ndarray) -> tuple[dict[Configuration, float], np.ndarray]:
    """Serve all pieces, the dearest configurations first.

    Returns how often each configuration is used, and for each length by how much the
    configurations of its pieces stay below the price of a sequence, which is 1.
    """
    left, few, room = counts.astype(float), TOLERANCE * counts, len(counts) - 1
    plan, below = defaultdict(float), np.zeros(len(counts))
    while len(offered := np.flatnonzero(left > few)):
        value, last = knapsack(prices, offered)
        worth = prices[offered] + value[room - offered]
        for at in np.argsort(-worth, kind="stable"):
            if worth[at] < (1 - NEAR) * value[-1]:
                break
            config = _filled(int(offered[at]), last)
            need = Counter(config)
            if any(left[n] <= few[n] for n in need):
                continue  # served within this pass
            times = min(left[n] / k for n, k in need.items())
            plan[config] += times
            for n, k in need.items():
                left[n] -= k * times
                below[n] += (1 - worth[at]) * k * times / counts[n]
    return plan, below


def fractional_plan(counts: np.ndarray, rounds: int = ROUNDS) -> tuple[dict[Configuration, float], float]:
    """How often to use each configuration, in fractions, and a lower bound for any plan's sequences."""
    lengths, prices = np.flatnonzero(counts), np.arange(len(counts)) / (len(counts) - 1)
    best, size, bound = {}, np.inf, 0.0
    for _ in range(rounds if len(lengths) else 0):
        prices = prices / knapsack(prices, lengths)[0][-1]
        bound = max(bound, float(prices @ counts))
        plan, below = _round(counts, prices)
        if sum(plan.values()) < size:
            best, size = plan, sum(plan.values())
        if size <= (1 + GAP) * bound:
            break
        prices = prices * np.exp(RISE * below)
    return best, bound


def rounded_plan(plan: dict[Configuration, float], counts: np.ndarray,
                 share: float = 1.0) -> tuple[Counter[Configuration], np.ndarray]:
    """Whole uses of each configuration, and the pieces of each length that are left.

    A use in part becomes a whole one as long as there are pieces for it.  The fullest
    configurations come first, of these the ones with fewest pieces.  The work ends at
    ``share`` of the solution's size, which leaves short pieces that fill gaps well.
    """
    left, whole, most = counts.astype(np.int64), Counter(), share * sum(plan.values())
    for config, times in sorted(plan.items(), key=lambda x: (-sum(x[0]), len(x[0]), -x[1], x[0])):
        if share < 1 and whole.total() >= most:
            break
        need = Counter(config)
        if uses := min(math.ceil(times - 1e-6), *(int(left[n]) // k for n, k in need.items())):
            whole[config] = uses
            for n, k in need.items():
                left[n] -= k * uses
    return whole, left


def _best_fit(counts: dict[int, int], capacity: int) -> Counter[Configuration]:
    """Best fit from the longest length down, many equal sequences at a time."""
    by_room: dict[int, Counter[Configuration]] = defaultdict(Counter)
    for n in sorted(counts, reverse=True):
        left = counts[n]
        while left:
            room = min((r for r, x in by_room.items() if r >= n and x), default=None)
            if room is None:
                per = capacity // n
                times = max(1, left // per)
                per = min(per, left)
                by_room[capacity - per * n][(n,) * per] += times
                left -= per * times
                continue
            config, there = next(iter(by_room[room].items()))
            times = min(there, left)
            by_room[room][config] -= times
            by_room[room] += Counter()
            by_room[room - n][(*config, n)] += times
            left -= times
    return sum(by_room.values(), Counter())


def whole_plan(counts: np.ndarray, rounds: int = ROUNDS) -> Counter[Configuration]:
    """Configurations and how often each is used, together exactly the pieces in ``counts``."""
    solution, plans = fractional_plan(counts, rounds)[0], []
    for share in ROUNDED:
        plan, left = rounded_plan(solution, counts, share)
        plans.append(plan + _best_fit({int(n): int(left[n]) for n in np.flatnonzero(left)}, len(counts) - 1))
    return min(plans, key=Counter.total)  # of equally good ones, the most of the solution


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Each document's pieces, with their rank among those of one length in one task.

    Returns ``(id, piece, start, length, ids_crc32, task, rank)``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, ranks, end = TaskContext.get().partitionId(), Counter(), np.uint32(end_id).tobytes()
        for batch in batches:
            rows = []
            for key, ids in zip(batch["id"], encoder(tokenizer).encoded(batch["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    n = len(part) // 4
                    rows.append((key, piece, at // 4, n, zlib.crc32(part), task, ranks[n]))
                    ranks[n] += 1
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32", "task", "rank"])

    key = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInPandas(
        run, f"id {key}, piece int, start long, length long, ids_crc32 long, task int, rank long")


def _places(plan: Counter[Configuration]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length: first ranks, first sequence and offset of each run of equal places."""
    runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    ranks: Counter[int] = Counter()
    first = 0
    for config, times in sorted(plan.items(), reverse=True):
        at = 0
        for n in config:
            runs[n].append((ranks[n], first, at))
            ranks[n] += times
            at += n
        first += times
    return {n: tuple(np.array(x, np.int64) for x in zip(*some)) for n, some in runs.items()}


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, text: str = "text",
                   id: str = "doc_id", rounds: int = ROUNDS) -> DataFrame:
    """Where each piece of each document goes: sequences of at most ``capacity`` tokens, nearly as few as can be.

    A document is its ids and then ``end_id``; only longer ones are cut, into full
    pieces and a rest.  Null and empty texts are the end id alone.  Rows that repeat
    an id are packed each; null ids are packed too.  Returns the id, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``; other
    columns of ``docs`` are not read.  An empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id, text, id), "pieces")
    in_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = in_task.withColumn("before", F.expr("sum(n) over (partition by length order by task) - n"))
    counts = np.zeros(capacity + 1, np.int64)
    for r in in_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        counts[r.length] = r.n
    places = _places(whole_plan(counts, rounds))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), np.int64)
        for n, at in lengths.groupby(lengths).indices.items():
            first_rank, first_sequence, offset = places[n]
            own = ranks.to_numpy()[at]
            run = np.searchsorted(first_rank, own, "right") - 1
            out[at, 0], out[at, 1] = first_sequence[run] + own - first_rank[run], offset[run]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    ranked = pieces.join(before.drop("n"), ["length", "task"]).withColumn(
        "place", place("length", F.col("rank") + F.col("before")))
    return ranked.select(F.col("id").alias(id), "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
