"""Prefix signatures, their text form and pair scores as column expressions.

A prefix signature lists up to ``limit`` signed 32-bit string hashes.  For
kept tokens ``t[0..T-1]`` there are ``n = min(max(T - size, 0), limit)``
shingles (so the final shingle is never used); shingle ``i`` is
``t[i..i+size-1]`` joined by spaces, and hash ``i`` is the string hash
(``h = 31*h + u`` over UTF-16 units, wrapped to 32 bits) of
``shingle[0] + ... + shingle[i]`` with nothing between shingles.  Hash ``i``
therefore resumes from hash ``i-1``, and the long strings are never built.

The score of two hash lists counts index pairs with equal values,
``m = #{(i, j): a[i] = b[j]}``, and is ``m / (len(a) + len(b) - m)`` in double
arithmetic: it equals set Jaccard when neither list repeats a value, 0.0 when
nothing matches, and +Infinity for a zero denominator with ``m > 0``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from refrain.functions.text import as_column

# Words per shingle and the most hashes a signature keeps.
SHINGLE_SIZE = 5
SIGNATURE_LIMIT = 50
# Pairs must score strictly above this to count as similar.
SIMILARITY_THRESHOLD = 0.7


def shingles(tokens: Column | str, size: int = SHINGLE_SIZE,
             limit: int | None = SIGNATURE_LIMIT) -> Column:
    """The first ``limit`` word shingles of ``size`` tokens, never the final one."""
    t = as_column(tokens)
    n = F.greatest(F.size(t) - F.lit(size), F.lit(0))
    if limit is not None:
        n = F.least(n, F.lit(limit))
    return F.transform(F.slice(t, 1, n),
                       lambda _w, i: F.array_join(F.slice(t, i + 1, size), " "))


def all_shingles(tokens: Column | str, size: int = SHINGLE_SIZE) -> Column:
    """Every word shingle of ``size`` tokens, the final one included, no cap."""
    t = as_column(tokens)
    n = F.greatest(F.size(t) - F.lit(size - 1), F.lit(0))
    return F.transform(F.slice(t, 1, n),
                       lambda _w, i: F.array_join(F.slice(t, i + 1, size), " "))


@F.pandas_udf(ArrayType(IntegerType()))
def running_hashes(shingle_array: pd.Series) -> pd.Series:
    """Signed 32-bit string hashes of the running concatenation of shingles.

    A string's hash is a number to the base 31 whose digits are the characters, so each
    distinct shingle is hashed once and hash ``i`` is put together from hash ``i-1``.
    """
    def powers(n: np.ndarray) -> np.ndarray:
        """``31 ** n``, wrapped to 32 bits."""
        power = np.ones(int(n.max(initial=0)) + 1, np.uint32)
        power[1:] = 31
        return np.multiply.accumulate(power, dtype=np.uint32)[n]

    known = shingle_array.notna().to_numpy()
    lists = shingle_array[known]
    sizes = lists.map(len).to_numpy(int)
    of, texts = pd.factorize(np.concatenate([*lists, np.array([], object)]))
    lengths = np.fromiter(map(len, texts), int, len(texts))
    ends = lengths.cumsum()
    # An element that is no longer read follows the digits, as a sum needs a place to start at.
    digits = np.append(np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), np.uint32(0))
    digits[:-1] *= powers(np.repeat(ends, lengths) - 1 - np.arange(len(digits) - 1))
    own = np.add.reduceat(digits, ends - lengths, dtype=np.uint32) if len(texts) else digits[:0]
    own[lengths == 0] = 0
    own, shift = own[of], powers(lengths)[of]
    starts = sizes.cumsum() - sizes
    for i in range(1, sizes.max(initial=0)):
        at = starts[sizes > i] + i
        own[at] += own[at - 1] * shift[at]
    out = pd.Series([None] * len(shingle_array), dtype=object)
    out[known] = pd.Series([own[a:a + n].view(np.int32) for a, n in zip(starts, sizes)], dtype=object, index=np.flatnonzero(known))
    return out


def format_hashes(hashes: Column | str) -> Column:
    """Hashes as decimal numbers joined by single spaces; null or [] gives ''."""
    return F.coalesce(F.array_join(as_column(hashes).cast("array<string>"), " "), F.lit(""))


def match_count(a: Column | str, b: Column | str) -> Column:
    """Index pairs ``(i, j)`` with ``a[i] = b[j]``, repeats included."""
    bb = as_column(b)
    return F.aggregate(as_column(a), F.lit(0).cast("bigint"),
                       lambda m, x: m + F.size(F.filter(bb, lambda y: y == x)))


def score_from_counts(m: Column, n1: Column, n2: Column) -> Column:
    """``m / (n1 + n2 - m)`` with 0.0 for no match and +Infinity for 0 denominators."""
    denom = n1 + n2 - m
    return (F.when(m == 0, F.lit(0.0))
            .when(denom == 0, F.lit(float("inf")))
            .otherwise(m.cast("double") / denom.cast("double")))


def pair_score(a: Column | str, b: Column | str) -> Column:
    """Score of two hash arrays, computed row by row (quadratic in length)."""
    a, b = as_column(a), as_column(b)
    return score_from_counts(match_count(a, b), F.size(a).cast("bigint"),
                             F.size(b).cast("bigint"))


# A signed 32-bit decimal: optional sign, digits (leading zeros allowed).
INT32_TEXT = r"\A[+-]?[0-9]+\z"


def hash_pieces(text: Column | str) -> Column:
    """Split hash text on spaces, dropping empty pieces."""
    return F.filter(F.split(as_column(text), " "), lambda p: p != "")


def piece_is_int32(piece: Column) -> Column:
    """True when ``piece`` is a signed decimal that fits 32 bits."""
    return piece.rlike(INT32_TEXT) & piece.try_cast("int").isNotNull()


def parse_hashes(text: Column | str) -> Column:
    """Hash text to ``array<int>``; null when any piece is not a 32-bit decimal."""
    pieces = hash_pieces(text)
    return F.when(F.forall(pieces, piece_is_int32), pieces.cast("array<int>"))
