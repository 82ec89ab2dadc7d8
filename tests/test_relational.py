"""Small operators used by the jobs."""

from pyspark.sql import functions as F

from refrain.operators import relational as rel
from refrain.operators import similarity as sim
from refrain.operators import words as w


def test_relational_helpers(spark):
    df = spark.createDataFrame([("A|B|love", 2), ("Ann|rain", 3)], "key string, n bigint")
    split = rel.split_key(df).select("singer", "word", "n").collect()
    assert [tuple(r) for r in split] == [("A|B", "love", 2), ("Ann", "rain", 3)]
    labels = rel.word_count_label(rel.split_key(df)).select("label").collect()
    assert [r.label for r in labels] == ["love(2)", "rain(3)"]
    assert rel.project_rename(df, {"key": "k"}).columns == ["k"]
    assert rel.union_inputs(df, df).count() == 4
    keys = [r.k for r in rel.sort_by_key(spark.createDataFrame([("b",), (None,), ("a",)], "k string"), "k")
            .collect()]
    assert keys == [None, "a", "b"]
    pairs = spark.createDataFrame([("a", "a", 1.0), ("a", "b", 0.7), ("b", "a", 0.9)],
                                  "song string, song2 string, jaccard_similarity double")
    kept = rel.threshold_pairs(rel.exclude_self_pairs(pairs), 0.7).collect()
    assert [(r.song, r.song2) for r in kept] == [("b", "a")]
    toks = spark.createDataFrame([(["abc", "abcd", "ab"],)], "tokens array<string>")
    assert rel.remove_short_words(toks, min_len=3).first().tokens == ["abc", "abcd"]


def test_text_level_entry_points(spark):
    # Made-up lyrics: two rows share their first fifty-five kept words.
    words = " ".join(f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60))
    df = spark.createDataFrame([("Ann", "a", words), ("Bob", "b", words), ("Ann", "c", "love love rain")],
                               "singer string, song string, lyrics string")
    top = {r.singer: (r.word, r.n) for r in w.top_word_per_group(df).collect()}
    assert top["Ann"] == ("love", 2)
    keyed = df.withColumn("song_key", F.concat_ws("|", "singer", "song"))
    pairs = {(r.song, r.song2) for r in sim.near_duplicates(keyed).collect()}
    assert pairs == {("Ann|a", "Bob|b"), ("Bob|b", "Ann|a")}
