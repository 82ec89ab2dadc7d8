"""Near copies by SimHash fingerprints, compared exactly.

A fingerprint has 64 bits; each is set when most of the text's word n-grams have it set
in their hash.  Texts link when their fingerprints differ in few bits.

Two fingerprints that differ in at most ``radius`` bits agree fully in one of
``radius + 1`` bands of bits, so only those that agree in a band meet.  What meets is
compared in tiles, by exclusive-or and bit counts.  Fingerprints stand in order of their
population count there, which differs by no more than their bits do: tiles whose
counts are further apart than the radius are skipped.  A band that very many share is
dealt in blocks, and each pair of blocks is a row of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.operators.clusters import component_labels
from refrain.session import stored

#: Fingerprints in a block, and in a side of a tile.
BLOCK, TILE = 16_384, 512

_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, words: int) -> int:
    """The signed 64-bit fingerprint; A to Z lower-cased, words split at ASCII white space.

    Repeated n-grams count each time.  A text of fewer words has its whole sequence as
    its one n-gram; one without words has fingerprint 0.
    """
    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return 0
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
    size = min(words, len(ends))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1:].tolist())], np.uint64)
    # Eight counters of a byte each in a number, so 255 hashes at most are summed at a time.
    lanes = np.stack([(hashes >> np.uint64(k)) & _LANES for k in range(8)])
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=1)
    counts = sums.view(np.uint8).reshape(8, -1, 8).sum(1, dtype=np.int64)  # by bit of the byte, then byte
    bits = (2 * counts > len(hashes)).T.ravel()
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``(id, fingerprint)`` of each document of ``(id, text)``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "fingerprint": [fingerprint(x, words) for x in batch["text"]]})

    return docs.mapInPandas(run, f"id {docs.schema['id'].dataType.simpleString()}, fingerprint long")


def _spanning(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few rows and columns that connect all that the matches in ``near`` connect."""
    rows, columns, left = [], [], near.any(1)
    while left.any():
        seed = int(left.argmax())
        along, across = np.arange(len(near)) == seed, near[seed]
        while ((more := near[:, across].any(1)) & ~along).any():
            along, across = more, near[more].any(0)
        own, its = np.flatnonzero(along), np.flatnonzero(across)
        rows += [np.full(len(its), seed), own]
        columns += [its, np.full(len(own), its[0])]
        left &= ~along
    return np.concatenate(rows), np.concatenate(columns)


def near_links(a: np.ndarray, b: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that differ in at most ``radius`` bits.

    Between ``a`` and ``b``, or within ``a`` where ``b`` is None.  A tile with more
    matches than fingerprints gives links that connect the same ones instead of all.
    """
    order = lambda x: x[np.argsort(np.bitwise_count(x), kind="stable")]
    a = order(a)
    within, b = b is None, a if b is None else order(b)
    ones_a, ones_b = np.bitwise_count(a).astype(int), np.bitwise_count(b).astype(int)
    src, dst = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for at in range(0, len(a), TILE):
        tile = a[at:at + TILE]
        first, last = np.searchsorted(ones_b, [ones_a[at] - radius, ones_a[at + len(tile) - 1] + radius + 1])
        for other in range(max(first, at if within else 0), last, TILE):
            beside = b[other:min(other + TILE, last)]
            near = np.bitwise_count(tile[:, None] ^ beside) <= radius
            if within and other == at:
                np.fill_diagonal(near, False)
            if np.count_nonzero(near) <= len(tile) + len(beside):
                i, j = np.nonzero(near)
            else:
                i, j = _spanning(near)
            src.append(tile[i])
            dst.append(beside[j])
    return np.concatenate(src), np.concatenate(dst)


def _bands(fingerprint: Column, radius: int) -> Column:
    """``radius + 1`` numbers, each for some of the bits and their place."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*(F.shiftrightunsigned(fingerprint, low).bitwiseAND((1 << high - low) - 1) + F.lit(k << 48)
                     for k, (low, high) in enumerate(zip(edges, edges[1:]))))


def links(distinct: DataFrame, radius: int) -> DataFrame:
    """``(src, dst)``: links that connect all fingerprints which differ in at most ``radius`` bits."""
    rows = distinct.select("fingerprint", F.explode(_bands(F.col("fingerprint"), radius)).alias("band"))
    sizes = (rows.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("band", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    own = F.expr("pmod(xxhash64(fingerprint), blocks)")
    dealt = (rows.join(sizes, "band").withColumn("own", own)
             .select("band", "fingerprint", "own", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other")))
    side = lambda first: F.collect_list(F.when(first, F.col("fingerprint")))
    met = (dealt.groupBy("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
           .agg(side(F.col("own") == F.least("own", "other")).alias("a"), side(F.col("own") > F.col("other")).alias("b"))
           .select("a", "b", (F.col("low") == F.col("high")).alias("alone")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = lambda x: np.asarray(x, np.int64).view(np.uint64)
        for batch in batches:
            found = [near_links(number(a), None if alone else number(b), radius)
                     for a, b, alone in zip(batch["a"], batch["b"], batch["alone"])]
            if found:
                src, dst = (np.concatenate(x).view(np.int64) for x in zip(*found))
                yield pd.DataFrame({"src": src, "dst": dst})

    return met.mapInPandas(run, "src long, dst long")


def similar_fingerprints(docs: DataFrame, words: int = 5, radius: int = 3, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``(id, fingerprint, component_id)`` for each document.

    Documents link when their fingerprints over n-grams of ``words`` words differ in at
    most ``radius`` bits, 1 or more; ``component_id`` is the smallest id that links reach, itself
    included.  Null and empty texts have fingerprint 0 and link like others.  Rows that
    repeat an id are returned each; a null id never names a group of others.  Other
    columns aren't read, and an empty table gives no rows.  ``fingerprint`` is in
    hexadecimal digits.
    """
    found = stored(fingerprints(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), words), "fingerprints")
    first = stored(found.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct")
    labels = component_labels(links(first, radius)).withColumnRenamed("node", "fingerprint")
    grouped = first.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    least = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    components = grouped.join(least, "label").select("fingerprint", "component_id")
    return found.join(components, "fingerprint").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
