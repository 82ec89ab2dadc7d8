"""Property checks with generated text and signatures."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from refrain.functions.signature import pair_score
from refrain.functions.text import kept_tokens, normalize
from refrain.operators import signatures as sig_ops
from refrain.operators import similarity as sim
from tests.helpers import bag

# Made-up text drawn from letters of several scripts, digits, punctuation,
# apostrophes, combining marks and characters outside the BMP.
ALPHABET = "abcdeéüßΣσςαβγабвқәİI'’-0123 \t\n!?ﬂ́\U0001D400"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=80), min_size=1, max_size=15)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(texts)
def test_normalize_idempotent_and_tokens_of_clean(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string").select(
        "t", normalize("t").alias("c"))
    rows = df.select("c", normalize("c").alias("cc"), kept_tokens("t").alias("k"),
                     kept_tokens("c").alias("kc")).collect()
    for r in rows:
        assert r.c == r.cc
        assert "  " not in r.c and r.c == r.c.strip(" ")
        assert r.k == r.kc
        assert all(len(w) >= 4 and " " not in w for w in r.k)


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=80), min_size=1, max_size=10))
def test_signature_length_formula(spark, lengths):
    docs = [(t, " ".join(f"tok{chr(97 + i % 26)}{chr(97 + (i // 26) % 26)}" for i in range(t)))
            for t in lengths]
    out = sig_ops.add_signature(spark.createDataFrame(docs, "t int, text string"), "text").collect()
    for r in out:
        assert len(r.hashes) == min(max(r.t - 5, 0), 50)


sigs = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]),
                          st.lists(st.integers(min_value=1, max_value=8), max_size=6)),
                min_size=1, max_size=12)


@SETTINGS
@given(sigs)
def test_scores_symmetric_and_pairs_independent_of_partitioning(spark, rows):
    df = spark.createDataFrame(rows, "song_key string, hashes array<int>")
    both = spark.createDataFrame([(a, b) for _, a in rows for _, b in rows], "a array<int>, b array<int>")
    s = both.select(pair_score("a", "b").alias("ab"), pair_score("b", "a").alias("ba"))
    assert all(r.ab == r.ba for r in s.collect())
    one = bag(sim.similar_row_pairs(df.coalesce(1), 0.5).collect())
    many = bag(sim.similar_row_pairs(df.repartition(5), 0.5).collect())
    assert one == many
    assert sorted((a, b) for a, b, _ in one) == sorted((b, a) for a, b, _ in one)
