"""Token ids in word-aligned binary files.

Ids are packed Simple-8b: each 64-bit word starts with a 4-bit selector that says how
many ids of which width fill the other 60 bits.  An id of 15 bits or more would waste
a whole word's width, so its place holds an escape, all 15 bits set, and the id itself
stands in a list beside the words.  A block holds the ids of neighbouring documents with
each document's offset, and can be decoded by itself, all words of one selector at once.
A file set is a Parquet table with one row per block, in ascending document order, that
also says how many ids of the same file part stand before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.llm.word_tokens import encoder

#: Ids per word, by selector; each has 60 // n bits.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.int64)

ESCAPE = (1 << 15) - 1

#: A block is closed once it has this many ids; a longer document makes a longer block.
BLOCK_IDS = 65_536


def pack(ids: np.ndarray) -> tuple[bytes, bytes]:
    """64-bit words and the escaped ids, both little-endian."""
    escaped = ids >= ESCAPE
    values = np.where(escaped, ESCAPE, ids).astype(np.uint64)
    n = len(values)
    width = np.zeros(n + 60, np.uint8)
    np.ceil(np.log2(values + 1.0), out=width[:n], casting="unsafe")
    most, selector, reach = width[:n].copy(), np.zeros(n, np.uint8), 1
    for s, count in enumerate(COUNTS.tolist()):
        for ahead in range(reach, count):
            np.maximum(most, width[ahead:ahead + n], out=most)
        reach = count
        selector[most <= 60 // count] = s
    steps, starts, at = COUNTS[selector].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    first = np.array(starts, np.int64)
    used = selector[first]
    values = np.append(values, np.zeros(60, np.uint64))
    words = used.astype(np.uint64) << np.uint64(60)
    for s in np.unique(used).tolist():
        own, bits = np.flatnonzero(used == s), 60 // int(COUNTS[s])
        for k in range(int(COUNTS[s])):
            words[own] |= values[first[own] + k] << np.uint64(k * bits)
    return words.astype("<u8").tobytes(), ids[escaped].astype("<u4").tobytes()


def unpack(words: bytes, escapes: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    packed = np.frombuffer(words, "<u8")
    selector = (packed >> np.uint64(60)).astype(np.int64)
    first = np.cumsum(COUNTS[selector]) - COUNTS[selector]
    ids = np.zeros(n + 60, np.uint32)
    for s in np.unique(selector).tolist():
        own, bits = np.flatnonzero(selector == s), 60 // int(COUNTS[s])
        for k in range(int(COUNTS[s])):
            ids[first[own] + k] = (packed[own] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    ids = ids[:n]
    ids[ids == ESCAPE] = np.frombuffer(escapes, "<u4")
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, text: str = "text", id: str = "doc_id",
                      block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of every document, each followed by ``end_id``, in ascending id order.

    ``path`` must not exist.  Null and empty texts are the end id alone; null ids come
    first, and rows that repeat an id stand side by side.  An empty table gives files
    without blocks.  Other columns are not read.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end, keys, parts, size, start = np.uint32(end_id).tobytes(), [], [], 0, 0

        def closed() -> pd.DataFrame:
            words, escapes = pack(np.frombuffer(b"".join(parts), "<u4"))
            sizes = [len(x) // 4 for x in parts]
            return pd.DataFrame({"start": [start], "ids": [keys], "offsets": [np.cumsum([0, *sizes]).tolist()],
                                 "words": [words], "escapes": [escapes]})

        for batch in batches:
            for key, ids in zip(batch["id"].astype(object), encoder(tokenizer).encoded(batch["text"])):
                keys.append(None if pd.isna(key) else key)
                parts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= block_ids:
                    yield closed()
                    keys, parts, size, start = [], [], 0, start + size
        if keys:
            yield closed()

    key = docs.schema[id].dataType.simpleString()
    ordered = (docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    (ordered.mapInPandas(run, f"start long, ids array<{key}>, offsets array<long>, words binary, escapes binary")
     .withColumn("part", F.spark_partition_id()).write.parquet(path))


def read_token_files(spark: SparkSession, path: str, id: str = "doc_id") -> DataFrame:
    """One row per stored document, with its ids and how many ids stand before it.

    Returns the id, ``start``, and ``tokens`` as little-endian unsigned 32-bit ids.
    """
    blocks = spark.read.parquet(path)
    key = blocks.schema["ids"].dataType.elementType.simpleString()
    # One row per file part; a block knows how many ids of its part stand before it.
    parts = blocks.groupBy("part").agg(F.max(F.col("start") + F.element_at("offsets", -1)).alias("n")).select(
        "part", F.expr("sum(n) over (order by part) - n").alias("part_start"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for x in batch.itertuples():
                ids = unpack(x.words, x.escapes, int(x.offsets[-1])).astype("<u4")
                raw, at = ids.tobytes(), [int(k) for k in x.offsets]
                yield pd.DataFrame({"id": list(x.ids), "start": [x.start + k for k in at[:-1]],
                                    "tokens": [raw[4 * a:4 * b] for a, b in zip(at, at[1:])]})

    rows = blocks.join(F.broadcast(parts), "part").select(
        "ids", "offsets", "words", "escapes", (F.col("part_start") + F.col("start")).alias("start"))
    return rows.mapInPandas(run, f"id {key}, start long, tokens binary").withColumnRenamed("id", id)
