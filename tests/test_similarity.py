"""Similarity joins against brute force, including repeats and duplicate keys."""

import itertools
import random

from pyspark.sql import functions as F

from refrain.operators import similarity as sim
from refrain.operators import signatures as sig_ops
from refrain.plans import catalogue
from tests.helpers import bag


def brute_pairs(rows, t):
    def score(a, b):
        m = sum(1 for x in a for y in b if x == y)
        if m == 0:
            return 0.0
        d = len(a) + len(b) - m
        return float("inf") if d == 0 else m / d
    out = []
    for (i, (k1, a)), (j, (k2, b)) in itertools.product(enumerate(rows), repeat=2):
        if i != j and k1 != k2 and a is not None and b is not None:
            s = score(a, b)
            if s > t:
                out.append((k1, k2, s))
    return out


def made_up_signatures(seed=7, n=60):
    rnd = random.Random(seed)
    base = list(range(100, 160))
    rows = []
    for i in range(n):
        kind = rnd.random()
        if kind < 0.5:
            cut = rnd.randint(30, 50)
            sig = base[:cut] + [1000 * i + k for k in range(rnd.randint(0, 20))]
        elif kind < 0.7:
            sig = [rnd.randint(1, 40) for _ in range(rnd.randint(0, 6))]
        else:
            sig = [rnd.randint(100, 170) for _ in range(rnd.randint(1, 30))]
        rows.append((f"k{rnd.randint(0, 40)}", sig))
    rows += [("dup", [1, 1]), ("dup2", [1, 1]), ("dup", [1, 1]), ("e1", []), ("e2", []),
             ("n1", None), ("r", [5, 5, 5]), ("r2", [5, 5, 5])]
    return rows


def test_self_join_equals_brute_force(spark):
    rows = made_up_signatures()
    df = spark.createDataFrame(rows, "song_key string, hashes array<int>")
    for t in (0.0, 0.5, 0.7, 0.9):
        got = bag(sim.similar_row_pairs(df, t).collect())
        assert got == bag(brute_pairs(rows, t)), t


def test_popular_hashes_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(sim, "POPULAR", 3)
    rows = made_up_signatures(5)
    df = spark.createDataFrame(rows, "song_key string, hashes array<int>")
    for t in (0.3, 0.7):
        want = bag(brute_pairs(rows, t))
        assert bag(sim.similar_row_pairs(df, t).collect()) == want, t
        assert bag(sim.similar_pairs_between(df, df, t).collect()) == bag(_between(rows, rows, t)), t


def _between(probe, corpus, t):
    return [x for a in probe for b in corpus if a[0] != b[0] for x in brute_pairs([a, b], t) if x[0] == a[0]]


def test_rare_hashes_are_not_looked_up(spark):
    rows = [(f"k{i}", [100 * i + j for j in range(10)]) for i in range(9)]
    groups = sim.row_groups(spark.createDataFrame(rows, "song_key string, hashes array<int>"), "song_key", "hashes")
    assert sim._popular_hashes(sim._distinct_signatures(groups)).count() == 0


def test_sql_pairs_with_popular_hashes_equal_brute_force(spark):
    from refrain.functions.sql import SIMILAR_PAIRS_SQL, register_functions
    rnd = random.Random(4)
    # Made-up records: more than 64 share an opening, some repeat a hash.
    rows = [(f"k{i}", list(range(1, rnd.randint(8, 14))) + [1000 * i + k for k in range(rnd.randint(0, 3))]) for i in range(90)]
    rows += [("r", [1, 1, 2]), ("r2", [1, 1, 2]), ("r3", [1, 2, 2]), ("e", [])]
    register_functions(spark)
    spark.createDataFrame([(k, " ".join(map(str, h))) for k, h in rows], "song_key string, signature string").createOrReplaceTempView("made_up_records")
    got = spark.sql(SIMILAR_PAIRS_SQL.format(table="made_up_records", threshold="0.7"))
    assert bag(got.collect()) == bag(brute_pairs(rows, 0.7))


def test_pairs_of_very_many_copies_expand(spark):
    groups = spark.createDataFrame([("a", 1, 50_000), ("b", 1, 50_000)], "song_key string, sid int, cnt long")
    pairs = spark.createDataFrame([(1, 1, 1.0)], f"sid_l int, sid_r int, {sim.SCORE} double")
    got = sim._expand(pairs, groups, groups, "song_key", ["song_key"], ["song_key"], ["song"], ["song2"]).take(3)
    assert len(got) == 3 and all(r.song != r.song2 for r in got)
    few = groups.withColumn("cnt", F.when(F.col("song_key") == "a", 1025).otherwise(3).cast("long"))
    assert sim._expand(pairs, few, few, "song_key", ["song_key"], ["song_key"], ["song"], ["song2"]).count() == 2 * 3 * 1025


def test_probe_corpus_equals_brute_force(spark):
    rows = made_up_signatures(11)
    probe, corpus = rows[::3], rows
    p = spark.createDataFrame(probe, "song_key string, hashes array<int>")
    c = spark.createDataFrame(corpus, "song_key string, hashes array<int>")
    want = []
    for k1, a in probe:
        for k2, b in corpus:
            if k1 != k2 and a and b:
                want += [x for x in brute_pairs([(k1, a), (k2, b)], 0.7) if x[0] == k1 and x[1] == k2]
    assert bag(sim.similar_pairs_between(p, c, 0.7).collect()) == bag(want)
    index = sim.CorpusIndex(c, 0.7)
    assert bag(index.match(p).collect()) == bag(want)


def test_negative_threshold_is_refused(spark):
    df = spark.createDataFrame([("a", [1])], "song_key string, hashes array<int>")
    try:
        sim.similar_row_pairs(df, -0.1)
    except ValueError:
        return
    raise AssertionError("negative threshold accepted")


def _near_duplicates():
    base = ["word" + chr(97 + i // 26) + chr(97 + i % 26) for i in range(60)]

    def replace(idx):
        return " ".join("x" + w if i in idx else w for i, w in enumerate(base))
    return base, {
        "base": " ".join(base), "copy": " ".join(base), "tail": replace(range(54, 60)),
        "edit46": replace([46]), "edit45": replace([45]), "head": replace([0]),
        "cut41": " ".join(base[:41]), "cut40": " ".join(base[:40]),
    }


def test_near_duplicate_fixture(spark):
    _, texts = _near_duplicates()
    df = spark.createDataFrame(list(texts.items()), "song_key string, lyrics string")
    rows = sig_ops.add_signature(df).select("song_key", "hashes")
    pairs = sim.similar_row_pairs(rows, 0.7)
    with_base = {r.song2 for r in pairs.where(F.col("song") == "base").collect()}
    assert with_base == {"copy", "tail", "edit46", "cut41"}
    probe = rows.where(F.col("song_key") == "base")
    assert {r.song2 for r in sim.similar_pairs_between(probe, rows, 0.7).collect()} == with_base


def test_pair_plan_has_no_cartesian_product_or_python(spark):
    rows = spark.createDataFrame(made_up_signatures(), "song_key string, hashes array<int>")
    plan = sim.similar_row_pairs(rows, 0.7)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_connected_components_equal_union_find(spark):
    from refrain.operators.clusters import connected_components
    rnd = random.Random(3)
    # A made-up graph: a long chain, a star and random edges.
    edges = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    edges += [("hub", f"s{i}") for i in range(10)]
    edges += [(f"r{rnd.randint(0, 30)}", f"r{rnd.randint(0, 30)}") for _ in range(25)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges if e[0] != e[1] for n in e}
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    want = {(n, min(members), len(members)) for members in comp.values() for n in members}
    got = connected_components(spark.createDataFrame(edges, "src string, dst string"))
    assert {(r.node, r.label, r.size) for r in got.collect()} == want


def test_long_shuffled_chain_is_one_component_in_few_steps(spark, monkeypatch):
    from refrain.operators import clusters
    steps = []
    written = clusters.stored
    monkeypatch.setattr(clusters, "stored", lambda df: steps.append(1) or written(df))
    names = list(range(1000))
    random.Random(7).shuffle(names)
    labels = clusters.component_labels(spark.createDataFrame(list(zip(names, names[1:])), "src long, dst long"))
    assert {(r.node, r.label) for r in labels.collect()} == {(n, 0) for n in names}
    assert len(steps) <= 60


def test_cluster_histogram_adds_up(spark, small_dir):
    from refrain.plans import catalogue
    clusters = catalogue.near_duplicate_clusters(spark, small_dir)
    hist = catalogue.cluster_size_histogram(spark, small_dir).collect()
    assert sum(r.n_keys for r in hist) == clusters.count()
    assert all(r.cluster_size >= 2 for r in hist)


def test_each_run_adds_its_near_duplicate_rates_to_the_history(spark, small_dir, out_dir):
    first = catalogue.singer_near_duplicate_rate(spark, small_dir, f"{out_dir}/rates").collect()
    second = catalogue.singer_near_duplicate_rate(spark, small_dir, f"{out_dir}/rates").collect()
    assert bag(first) == bag(second)
    history = spark.read.parquet(f"{out_dir}/rates")
    assert history.count() == 2 * len(first) and history.select("run_at").distinct().count() == 2
