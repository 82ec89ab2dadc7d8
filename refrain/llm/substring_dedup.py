"""Removal of repeated passages by content-defined chunks.

A gear hash rolls over the bytes of each text and cuts where its top bits are zero,
so equal passages are cut alike wherever they stand, whatever was inserted before
them.  Chunks that an earlier document has, or the same text before, are repeats;
runs of neighbouring repeats that are long enough are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.llm.repeats import later_pieces, pieces, with_spans

#: One random 32-bit number for each byte value.
GEAR = np.random.Generator(np.random.PCG64(20_24)).integers(0, 2**32, 256, np.uint32)

#: A cut needs so many zero top bits, and no other such place in the bytes before it.
CUT_BITS, LEAST_BYTES = 4, 16

#: Shorter runs of repeated chunks stay: common phrases, not copied passages.
LEAST_RUN = 120


def chunk_ends(raw: bytes) -> list[int]:
    """Where the chunks of a text's UTF-8 bytes end; never within a character."""
    data = np.frombuffer(raw, np.uint8)
    gear = GEAR[data]
    for step in (1, 2, 4, 8, 16):
        gear[step:] = gear[step:] + (gear[:-step] << np.uint32(step))
    cuts = np.flatnonzero(gear[:-1] >> np.uint32(32 - CUT_BITS) == 0) + 1
    cuts = cuts[(data[cuts] & 0xC0) != 0x80]
    cuts = cuts[np.diff(cuts, prepend=0) >= LEAST_BYTES]
    return [*cuts.tolist(), len(raw)]


def chunks(text: str) -> Iterator[tuple[bytes, int, int]]:
    """Digest, first byte and byte after the last of each chunk."""
    raw, start = text.encode(), 0
    for stop in chunk_ends(raw):
        yield xxhash.xxh3_128_digest(raw[start:stop]), start, stop
        start = stop


def _runs(spans: list[dict], least: int) -> list[tuple[int, int]]:
    """Neighbouring spans merged, without runs under ``least`` bytes."""
    runs: list[list[int]] = []
    for start, stop in sorted((x["start"], x["stop"]) for x in spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(stop, runs[-1][1])
        else:
            runs.append([start, stop])
    return [(a, b) for a, b in runs if b - a >= least]


def remove_repeated_passages(docs: DataFrame, text: str = "text", id: str = "doc_id",
                             least_run: int = LEAST_RUN) -> DataFrame:
    """The documents without passages that an earlier document, or the same one before, holds.

    Adds two columns: ``removed_bytes``, and ``repeats_of`` with the ids where removed
    or shorter repeated chunks stand first, null where nothing was removed.  These
    names replace columns of ``docs`` that have them.  All rows stay; a full copy's
    text becomes empty.  Null and empty texts and rows without an id stay as they
    are; rows that share an id count as one document.
    """
    @F.pandas_udf("text string, removed long")
    def cut_out(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for value, found in zip(texts, spans):
            if value is None:
                out.append((None, 0))
                continue
            raw, left, at = value.encode(), [], 0
            for start, stop in _runs(found, least_run):
                left.append(raw[at:start])
                at = stop
            rest = b"".join([*left, raw[at:]])
            out.append((rest.decode(), len(raw) - len(rest)))
        return pd.DataFrame(out, columns=["text", "removed"])

    old = F.col("row")[text]
    found = with_spans(docs, later_pieces(pieces(docs, text, id, chunks)), id).withColumn(
        "cut", cut_out(F.when(F.col("spans").isNotNull(), old), F.coalesce("spans", F.expr("array()"))))
    new = F.coalesce("cut.text", old)
    added = {"removed_bytes": F.col("cut.removed"),
             "repeats_of": F.when(F.col("cut.removed") > 0, F.array_sort("first_ids"))}
    return found.select(*[new.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c not in added],
                        *[v.alias(k) for k, v in added.items()])
