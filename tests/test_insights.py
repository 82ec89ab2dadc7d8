"""Names, works, similar singers, themes, refreshed pairs and trends, on small tables and on rows made up here."""

import math
import os
import random
from collections import Counter, defaultdict

from refrain.operators import similarity
from refrain.operators.names import canonical_names


def test_canonical_names(spark):
    rows = ["Ann  Lee", "ann lee", "ann lee", "ANN LEE ", "Ånn Lee", "Bo", " Bo", None, "", "  "]
    got = canonical_names(spark.createDataFrame([(x, 1) for x in rows], "singer string, n_rows int"), "singer").collect()
    assert sorted(map(tuple, got)) == sorted([
        ("Ann  Lee", "ann lee", 1, 3), ("ann lee", "ann lee", 2, 3), ("ANN LEE ", "ann lee", 1, 3),
        ("Ånn Lee", "Ånn Lee", 1, 1), ("Bo", " Bo", 1, 2), (" Bo", " Bo", 1, 2)])


def exact_similarities(counts):
    """Cosine of word weights for every two groups."""
    holders, groups = Counter(w for _, w, _ in counts), {g for g, _, _ in counts}
    weights = defaultdict(dict)
    for g, w, n in counts:
        weights[g][w] = n * math.log(len(groups) / holders[w])
    length = {g: math.sqrt(sum(x * x for x in v.values())) for g, v in weights.items()}
    out = {}
    for a in groups:
        for b in groups - {a}:
            dot = sum(x * weights[b].get(w, 0) for w, x in weights[a].items())
            out[a, b] = dot / (length[a] * length[b]) if dot else 0.0
    return out


def check_neighbours(got, counts, k):
    exact, lists = exact_similarities(counts), defaultdict(list)
    for r in sorted(got, key=lambda r: r[1]):
        assert math.isclose(r.similarity, exact[r[0], r[2]], abs_tol=1e-9) and r.similarity > 0
        lists[r[0]].append(r)
    good = 0
    for g in {g for g, _, _ in counts}:
        found = [r.similarity for r in lists[g]]
        assert [r.rank for r in lists[g]] == list(range(1, len(found) + 1)) and found == sorted(found, reverse=True)
        assert len({r[2] for r in lists[g]}) == len(found) <= k
        best = sorted((x for (a, _), x in exact.items() if a == g), reverse=True)[:k]
        good += all(have >= want - 0.05 for have, want in zip(found + [0.0] * k, best))
    return good / len({g for g, _, _ in counts})
