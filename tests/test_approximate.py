"""Approximate jobs stay within their stated error bounds on the small tables."""

from refrain.operators.approximate import approx_top_words
from refrain.operators.words import approx_vocabulary_size
from refrain.plans import catalogue


def test_approx_top_word_bounds(spark, small_dir):
    eps = 0.001
    counts = catalogue.singer_word_counts(spark, small_dir)
    exact = {}
    for r in counts.collect():
        exact.setdefault(r.singer, {})[r.word] = r.n
    got = {r.singer: (r.word, r.n) for r in catalogue.approx_top_word_per_singer(spark, small_dir, eps).collect()}
    assert set(got) == set(exact)
    for singer, (word, n) in got.items():
        words = exact[singer]
        total, best = sum(words.values()), max(words.values())
        c = words.get(word, 0)
        assert c >= best - eps * total and abs(n - c) <= eps * total


def test_top_words_of_many_blocks(spark):
    """Each block keeps its frequent words and its best one; groups may be null."""
    words = spark.range(0, 40_000, 1, 2).selectExpr(
        "if(id % 4 = 0, null, 'a') as singer", "if(id % 3 = 0, 'river', concat('w', id)) as word")
    got = {r.singer: (r.word, r.n) for r in approx_top_words(words, eps=0.01, block=3000).collect()}
    assert got == {None: ("river", 3334), "a": ("river", 10_000)}


def test_vocabulary_of_small_and_large_groups(spark):
    """Groups take rows for the registers they fill, not a full sketch each."""
    words = spark.range(300_000).selectExpr("if(id < 3, null, if(id < 500, 'a', 'b')) as singer", "concat('w', id) as word")
    sizes = approx_vocabulary_size(words.unionAll(words))
    got = {r.singer: r.n_words_est for r in sizes.collect()}
    assert got[None] == 3 and abs(got["a"] - 497) <= 5 and abs(got["b"] - 299_500) <= 6000
    assert "approx_count_distinct" not in sizes._jdf.queryExecution().toString()


def test_approx_vocabulary_bounds(spark, small_dir):
    exact = {r.singer: r.n_words for r in catalogue.singer_vocabulary_size(spark, small_dir).collect()}
    est = {r.singer: r.n_words_est for r in catalogue.approx_vocabulary_per_singer(spark, small_dir).collect()}
    assert set(est) == set(exact)
    errors = sorted(abs(est[k] - v) / v for k, v in exact.items())
    assert errors[-1] <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_minhash_pairs_are_true_pairs_with_recall(spark, small_dir):
    exact = [tuple(r) for r in catalogue.shingle_set_jaccard_pairs(spark, small_dir).collect()]
    approx = [tuple(r) for r in catalogue.minhash_lsh_similar_pairs(spark, small_dir).collect()]
    truth = {(a, b): j for a, b, j in exact}
    assert all((a, b) in truth and abs(truth[(a, b)] - j) < 1e-12 for a, b, j in approx)
    found = {(a, b) for a, b, _ in approx}
    for floor, need in ((0.8, 0.95), (0.9, 0.99)):
        wanted = [k for k, j in truth.items() if j >= floor]
        if wanted:
            assert sum(k in found for k in wanted) >= need * len(wanted)
    assert found == {(b, a) for a, b in found}
