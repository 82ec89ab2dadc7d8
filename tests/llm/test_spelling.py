"""Spelling forms against a comparison of all words, on small vocabularies made up here."""

import random
from collections import Counter

import pytest

from refrain.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def plain_forms(counts, times=10):
    """``word: (form, root, n, n_near, form_n)`` by comparing every word with every other."""
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = form[w], root, counts[w], len(near[w]), counts.get(form[w])
    return out


@pytest.mark.parametrize("indexed", [spelling.INDEXED, 30])
def test_forms_equal_all_pairs(spark, monkeypatch, indexed):
    monkeypatch.setattr(spelling, "INDEXED", indexed)
    rnd = random.Random(8)
    vocabulary = Counter()
    for _ in range(60):
        word = rnd.choice(["", "aaaa", "ablé"]) + "".join(rnd.choice("abcé") for _ in range(rnd.randint(4, 9)))
        vocabulary[word] += rnd.choice([1, 2, 30, 400])
        for _ in range(4):  # variants, some of them of variants
            at, c = rnd.randrange(len(word)), rnd.choice("abcé")
            word = rnd.choice([word[:at] + word[at + 1:], word[:at] + c + word[at:], word[:at] + c + word[at + 1:]])
            vocabulary[word] += rnd.choice([1, 2, 3, 25])
    vocabulary["b" * 3000] += 2
    vocabulary["b" * 3001] += 20
    rows = [(w, 1, "x") for w, n in vocabulary.items() for _ in range(n)] + [(None, 1, "x"), ("", 1, "x")]
    words = spark.createDataFrame(rows, "term string, n int, form string").repartition(4)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_forms(words, word="term").collect()}
    want = plain_forms({w: n for w, n in vocabulary.items() if n >= 2 and len(w) >= 7})
    assert got == want
    assert any(x[1] != x[0] and x[0] for x in want.values())


def test_no_words(spark):
    words = spark.createDataFrame([], "word string")
    assert spelling.spelling_forms(words).collect() == []


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Straße ABENTEUER-abenteuer2x"), (2, None), (3, "ÀBENTEUER")], "doc_id long, text string")
    got = spelling.word_runs(docs, "A-Za-zÀ-ÿ", 7).collect()
    assert sorted(map(tuple, got)) == [(1, "abenteuer"), (1, "abenteuer"), (3, "Àbenteuer")]
