"""Spelling variants: rare words that are one edit away from a much more frequent one.

Two words one edit apart agree in a half of their letters.  A word is looked up twice:
its first half exactly, then letter by letter to the right with one error allowed, and
its second half exactly, then to the left.  Each direction has its own FM-index over the
delimited words: a pattern is an interval of suffix ranks, and one more letter narrows
it.  All words of one length take each step together.

Words that agree in a half also agree in their first or last few letters, so the
vocabulary is dealt by those, and each part has an index of its own.  A part that has
too many words is cut into blocks, and its words are looked up in each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.llm.columns import ascii_lower, whole_text
from refrain.session import stored

#: Words that one index holds, about.
INDEXED = 40_000

Interval = tuple[np.ndarray, np.ndarray, np.ndarray]


def suffix_order(values: np.ndarray) -> np.ndarray:
    """Start of each suffix in ascending order, by doubling the length that is compared."""
    rank, reach, n = np.unique(values, return_inverse=True)[1].astype(np.int64), 1, len(values)
    while True:
        key = rank * (n + 1)
        key[:n - reach] += rank[reach:] + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        if n == 0 or rank[order[-1]] == n - 1:
            return order
        reach *= 2


class WordIndex:
    """FM-index over delimited words.  Letters are numbers from 1; 0 ends a word."""

    def __init__(self, letters: np.ndarray, sizes: np.ndarray, symbols: int) -> None:
        """``letters`` of all words in a row, in the order in which a search takes them."""
        ends, n = np.cumsum(sizes + 1) - 1, len(sizes)
        text = np.zeros(len(letters) + n, np.int64)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        # A search takes letters from the last to the first, so the text runs backwards.
        text[::-1][inside] = letters
        text = np.roll(text, -1)
        word = np.roll(np.repeat(np.arange(n), sizes + 1)[::-1], -1)
        values = text + n
        values[text == 0] = np.arange(n)  # ends differ, so no two suffixes are equal
        order = suffix_order(values)
        before = text[order - 1]
        self.n, self.symbols = n, symbols
        self.whole = word[order[before == 0]]
        self.first = np.searchsorted(text[order], np.arange(symbols))
        self.bits = np.zeros((symbols, len(text) // 64 + 1), np.uint64)
        place = np.arange(len(text))
        np.bitwise_or.at(self.bits, (before, place >> 6), np.uint64(1) << (place & 63).astype(np.uint64))
        ones = np.bitwise_count(self.bits).astype(np.int64)
        self.counts = np.cumsum(ones, 1) - ones

    def rank(self, symbol: np.ndarray | int, at: np.ndarray) -> np.ndarray:
        """How often the symbol stands before suffixes of lower rank than ``at``."""
        block = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.counts[symbol, block] + np.bitwise_count(self.bits[symbol, block] & below)

    def narrow(self, found: Interval, symbol: np.ndarray | int) -> Interval:
        """The intervals after one more letter, without the empty ones."""
        query, low, high = found
        low, high = self.first[symbol] + self.rank(symbol, low), self.first[symbol] + self.rank(symbol, high)
        some = low < high
        return query[some], low[some], high[some]

    def one_error(self, queries: np.ndarray, exact: int) -> tuple[np.ndarray, np.ndarray]:
        """``(query, word)`` where the word is one edit behind the first ``exact`` letters away.

        ``queries`` has a row of letters for each query, all of one length.
        """
        n, size = queries.shape
        right = np.arange(n), np.zeros(n, np.int64), np.full(n, self.n)
        wrong: list[Interval] = []
        for at in range(size + 1):
            if at >= exact:
                next_wrong: list[Interval] = []
                for symbol in range(1, self.symbols):
                    more = self.narrow(right, symbol)
                    if len(more[0]):
                        wrong.append(more)  # the word has a letter more
                        if at < size:
                            other = queries[more[0], at] != symbol
                            next_wrong.append(tuple(x[other] for x in more))
                if at < size:
                    next_wrong.append(right)  # the word lacks this letter
                    wrong = [self.narrow(x, queries[x[0], at]) for x in self._joined(wrong)] + next_wrong
            if at < size:
                right = self.narrow(right, queries[right[0], at])
        for query, low, high in self._joined(wrong):
            there = self.rank(0, low)
            some = self.rank(0, high) > there
            pairs = np.unique(query[some] * self.n + self.whole[there[some]])
            return pairs // self.n, pairs % self.n
        return np.empty(0, np.int64), np.empty(0, np.int64)

    @staticmethod
    def _joined(found: list[Interval]) -> list[Interval]:
        return [tuple(np.concatenate(x) for x in zip(*found))] if found else []


def _letters(words: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words in a row, and each word's length and start."""
    sizes = words.str.len().to_numpy(np.int64)
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4"), sizes, np.cumsum(sizes) - sizes


def near_words(part: pd.DataFrame, forward: bool) -> pd.DataFrame:
    """For each word to look up: how many indexed words are near, and the most frequent of them.

    ``part`` has ``word``, ``n`` and ``indexed``, false for the words to look up.
    ``forward`` finds words that share the first half, else those that share the second
    half and not the first, so that no pair is found both ways.
    """
    known, asked = (part[part["indexed"] == x].reset_index(drop=True) for x in (True, False))
    out = pd.DataFrame({"word": asked["word"], "n": asked["n"], "n_near": 0, "form_n": None, "form": None})
    if known.empty or asked.empty:
        return out
    letters, sizes, starts = _letters(known["word"])
    own, own_sizes, own_starts = _letters(asked["word"])
    alphabet = np.unique(np.concatenate([letters, own]))
    letters, own = np.searchsorted(alphabet, letters) + 1, np.searchsorted(alphabet, own) + 1
    taken = letters if forward else letters[np.repeat(2 * starts + sizes - 1, sizes) - np.arange(len(letters))]
    index = WordIndex(taken, sizes, len(alphabet) + 1)
    query, word = [], []
    for size in np.unique(own_sizes).tolist():
        some = np.flatnonzero(own_sizes == size)
        rows, half = own[own_starts[some][:, None] + np.arange(size)], size // 2
        q, w = index.one_error(rows, half) if forward else index.one_error(rows[:, ::-1], size - half)
        if not forward:
            other = (rows[q, :half] != letters[starts[w][:, None] + np.arange(half)]).any(1)
            q, w = q[other], w[other]
        query.append(some[q])
        word.append(w)
    query, word, often = np.concatenate(query), np.concatenate(word), known["n"].to_numpy()
    alphabetic = np.empty(len(known), np.int64)
    alphabetic[np.argsort(known["word"].to_numpy(object), kind="stable")] = np.arange(len(known))
    order = np.lexsort((alphabetic[word], -often[word], query))
    at, first, near = np.unique(query[order], return_index=True, return_counts=True)
    best = word[order][first]
    out.loc[at, "n_near"] = near
    out.loc[at, "form_n"] = often[best]
    out.loc[at, "form"] = known["word"].to_numpy(object)[best]
    return out


def word_runs(docs: DataFrame, letters: str, least_length: int, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``(id, word)`` for each run of ``letters``, a set of characters, of at least that length; A to Z lower-cased."""
    runs = F.regexp_extract_all(whole_text(text), F.lit(f"[{letters}]{{{least_length},}}"), 0)
    return docs.select(F.col(id).alias(id), F.explode(runs).alias("word")).withColumn("word", ascii_lower(F.col("word")))


def _looked_up(vocabulary: DataFrame, least_length: int) -> DataFrame:
    """``(word, n, n_near, best)`` over the whole vocabulary; ``best`` is ``(order, form)``."""
    parts = -(-vocabulary.count() // INDEXED)
    shared = max(1, least_length // 2)
    ends = F.array(*(F.struct(F.lit(forward).alias("forward"), F.pmod(F.xxhash64(key), F.lit(max(1, parts))).alias("part"))
                     for forward, key in ((True, F.substring("word", 1, shared)), (False, F.substring("word", -shared, shared)))))
    rows = vocabulary.select("word", "n", F.inline(ends))
    sizes = rows.groupBy("forward", "part").agg(F.ceil(F.count(F.lit(1)) / (3 * INDEXED)).alias("blocks"))
    own, each = F.expr("pmod(xxhash64(word, 1), blocks)"), F.expr("sequence(0L, blocks - 1)")
    place = lambda index, lookup, indexed: F.struct(index.alias("index"), lookup.alias("lookup"), F.lit(indexed).alias("indexed"))
    both = F.flatten(F.transform(each, lambda k: F.array(place(F.col("own"), k, True), place(k, F.col("own"), False))))
    dealt = rows.join(sizes, ["forward", "part"]).withColumn("own", own).select("forward", "part", "word", "n", F.inline(both))

    def run(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        return near_words(part, bool(key[0]))

    found = dealt.groupBy("forward", "part", "index", "lookup").applyInPandas(
        run, "word string, n long, n_near long, form_n long, form string")
    best = F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("order"), "form"))
    return found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), F.min(best).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the end of each chain of forms; chains are short, as each form is far more frequent."""
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not roots.where("moved").isEmpty():
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return roots.select("word", "root")


def spelling_forms(words: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10, word: str = "word") -> DataFrame:
    """Each word with the frequent word that it is likely a variant of.

    ``words`` has a row for each occurrence.  Words of at least ``least_length`` characters
    and ``least_count`` occurrences are near when one inserted, deleted or replaced
    character makes them equal.  Returns ``word``; ``form``, the most frequent near
    word (of equally frequent ones the smallest) if it occurs at least ``times`` as often, else
    null; ``root``, the end of the chain of forms, or the word itself; ``n``
    occurrences; ``n_near`` near words; and ``form_n``, the form's occurrences.
    Null words don't count; other columns aren't read; an empty table gives no rows.
    """
    counted = words.select(F.col(word).alias("word")).where(F.length("word") >= least_length).groupBy("word")
    vocabulary = stored(counted.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count), "vocabulary")
    frequent = -F.col("best.order") >= F.lit(times) * F.col("n")
    found = stored(_looked_up(vocabulary, least_length).select(
        "word", "n", "n_near", F.when(frequent, F.col("best.form")).alias("form"),
        F.when(frequent, -F.col("best.order")).alias("form_n")), "forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
