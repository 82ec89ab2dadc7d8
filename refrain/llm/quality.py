"""Text quality from compressed sizes.

Two zstandard dictionaries are built, one from texts labelled good and one from texts
labelled bad.  A text that the good dictionary compresses better than the bad one is
likelier good: the difference of the two compressed sizes, divided by the text's own
size, goes through a logistic curve fitted on labelled texts that neither dictionary
has seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts are compressed in blocks, so that a long text's own words don't stand in for the dictionary.
BLOCK_BYTES = 4096

DICTIONARY_BYTES = 32_768

#: Labelled rows that a fit takes at most, for each label.
FIT_ROWS = 4000

#: Blocks for each dictionary that reach the driver at most: 16 MB.
DICTIONARY_BLOCKS = 4000


def _blocks(text: str | None) -> list[bytes]:
    raw = (text or "").encode()
    return [raw[at:at + BLOCK_BYTES] for at in range(0, len(raw), BLOCK_BYTES)]


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and the logistic curve over the size difference."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(x), write_content_size=False,
                                         write_dict_id=False) for x in (self.good, self.bad)]

    def difference(self, text: Column) -> Column:
        """How many bytes the good dictionary saves over the bad one, for each byte of text; 0 without text."""
        def run(texts: pd.Series) -> pd.Series:
            good, bad = self._compressors()
            out = []
            for value in texts:
                blocks = _blocks(value)
                saved = sum(len(bad.compress(b)) - len(good.compress(b)) for b in blocks)
                out.append(saved / max(1, sum(map(len, blocks))))
            return pd.Series(out, dtype=float)

        return F.pandas_udf(run, "double")(text)

    def score(self, text: Column) -> Column:
        """Probability of the good label."""
        return 1 / (1 + F.exp(-(F.lit(self.slope) * self.difference(text) + F.lit(self.offset))))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's steps, with a slight pull to 0."""
    scale = x.std() or 1.0
    a = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w += np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.01 * np.eye(2), a.T @ (y - p) - 0.01 * w)
    return float(w[0] / scale), float(w[1])


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", id: str = "doc_id", label: str = "quality",
                rows: int = FIT_ROWS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents of each label, 1 good and 0 bad.

    The rows are a fixed random choice by id.  Two thirds of them give the
    dictionaries and the rest the curve.  Other labels and null ids are ignored.
    Without documents of both labels every score is 0.5.
    """
    known = labels.select(F.col(id).alias("id"), F.col(label).alias("label"), F.xxhash64(F.col(id).cast("string")).alias("drawn"))
    chosen = None
    for value in (0, 1):
        some = known.where(f"label = {value} and id is not null").orderBy("drawn", "id").limit(rows)
        chosen = some if chosen is None else chosen.unionAll(some)
    texts = (docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("text != ''")
             .join(F.broadcast(chosen), "id"))  # at most 2 * rows ids
    to_curve = F.pmod(F.shiftright("drawn", 8), F.lit(3)) == 0

    as_blocks = F.udf(_blocks, "array<binary>")
    samples: dict[int, list[bytes]] = {}
    for value in (0, 1):
        blocks = (texts.where(~to_curve & (F.col("label") == value)).select("drawn", F.posexplode(as_blocks("text")).alias("at", "block"))
                  .orderBy(F.xxhash64("drawn", "at")).limit(DICTIONARY_BLOCKS))
        samples[value] = [bytes(r.block) for r in blocks.select("block").collect()]
    model = QualityModel(_dictionary(samples[1]), _dictionary(samples[0]))
    if not samples[0] or not samples[1]:
        return QualityModel(b"", b"")
    seen = texts.where(to_curve).select("label", model.difference(F.col("text")).alias("x")).toPandas()
    if seen["label"].nunique() < 2:
        seen = texts.select("label", model.difference(F.col("text")).alias("x")).toPandas()
    return QualityModel(model.good, model.bad, *_logistic(seen["x"].to_numpy(float), seen["label"].to_numpy(float)))
