"""Golden cases for normalization, tokens, top word, signatures and scores."""

from pyspark.sql import functions as F

from refrain.functions.signature import pair_score, running_hashes, shingles
from refrain.functions.text import kept_tokens, normalize
from refrain.operators import signatures as sig_ops
from refrain.operators import words as word_ops

# Made-up songs, including rows that have no kept token at all.
SONGS = [
    ("Ann", "One", "Love, LOVE me; love the rain!"),
    ("Ann", "Two", "Rain would fall"),
    ("Bob", "Tie", "wind fire wind fire"),
    ("Cat", "Stop", "I am over there"),
    ("Dee", "Accents", "Été ÜBER über don't 42nd"),
    ("Eve", "Digits", "123 !!"),
    ("Fay", "Null", None),
    (None, "NoSinger", "moonlight moonlight"),
]


def songs_df(spark):
    return spark.createDataFrame(SONGS, "singer string, song string, lyrics string")


def test_tokens_follow_the_rules(spark):
    got = {r.song: r.t for r in songs_df(spark).select("song", kept_tokens("lyrics").alias("t")).collect()}
    assert got["One"] == ["love", "love", "love", "rain"]
    assert got["Two"] == ["rain", "would", "fall"]
    assert got["Tie"] == ["wind", "fire", "wind", "fire"]
    assert got["Stop"] == []
    assert got["Accents"] == ["über", "über"]
    assert got["Digits"] == []
    assert got["Null"] is None


def test_normalize_edge_cases(spark):
    df = spark.createDataFrame([("ΟΔΟΣ İx don't",), ("  ♪ ♪ ",), ("a\U0001D400b",)], "t string")
    got = [r.c for r in df.select(normalize("t").alias("c")).collect()]
    assert got == ["οδος i x don t", "", "a b"]
    assert got[0][3] == "ς"


def test_normalize_is_idempotent(spark):
    df = songs_df(spark).select(normalize("lyrics").alias("c"))
    rows = df.select("c", normalize("c").alias("cc")).collect()
    assert all(r.c == r.cc for r in rows)


def test_top_word_per_singer_with_ties(spark):
    words = word_ops.explode_tokens(word_ops.tokenize(songs_df(spark)))
    top = word_ops.argmax_per_group(word_ops.word_counts(words))
    got = {(r.singer, r.word, r.n) for r in top.collect()}
    assert got == {("Ann", "love", 3), ("Bob", "fire", 2), ("Dee", "über", 2), (None, "moonlight", 2)}


def test_top_k_with_k_one_equals_top_word(spark):
    counts = word_ops.word_counts(word_ops.explode_tokens(word_ops.tokenize(songs_df(spark))))
    top1 = word_ops.top_k_per_group(counts, 1).select("singer", "word", "n")
    assert sorted(map(tuple, top1.collect()), key=repr) == sorted(
        map(tuple, word_ops.argmax_per_group(counts).collect()), key=repr)


WORDS = "alpha bravo charlie delta echo foxtrot golf hotel".split()
EXPECTED = {5: [], 6: [1645614803], 7: [1645614803, -262125002],
            8: [1645614803, -262125002, -156850785]}


def test_prefix_signature_hashes(spark):
    df = spark.createDataFrame([(t, " ".join(WORDS[:t])) for t in EXPECTED], "t int, text string")
    got = {r.t: r.hashes for r in sig_ops.add_signature(df, "text").collect()}
    assert got == EXPECTED


def test_signature_length_formula(spark):
    df = spark.createDataFrame([(t, " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(t)))
                                for t in (0, 4, 5, 6, 30, 54, 55, 56, 80)], "t int, text string")
    for r in sig_ops.add_signature(df, "text").collect():
        assert len(r.hashes) == min(max(r.t - 5, 0), 50)


def test_shingles_never_include_the_last(spark):
    df = spark.createDataFrame([(["a", "b", "c", "d", "e", "f", "g"],)], "tokens array<string>")
    assert df.select(shingles("tokens").alias("s")).first().s == ["a b c d e", "b c d e f"]


def test_running_hashes_match_java_string_hash(spark):
    def java_hash(s):
        h = 0
        for ch in s.encode("utf-16-le").decode("utf-16-le"):
            h = (31 * h + ord(ch)) & 0xFFFFFFFF
        return h - (1 << 32) if h >= (1 << 31) else h
    sh = ["über straße", "été ﬂame", "ωμέγα", "q" * 1500 + " tail", "end"]
    got = spark.createDataFrame([(sh,)], "s array<string>").select(running_hashes("s").alias("h")).first().h
    assert got == [java_hash("".join(sh[:i + 1])) for i in range(len(sh))]


SCORES = [([1, 2, 3], [3, 2, 1], 1.0), ([1, 2, 3], [2, 3, 4], 0.5),
          ([1, 2, 3, 4, 5, 6, 7], list(range(1, 11)), 0.7), ([1, 1], [1], 2.0),
          ([1, 1], [1, 1], float("inf")), ([1, 1, 1], [1, 1, 1], -3.0), ([], [], 0.0)]


def test_scores(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in SCORES], "a array<int>, b array<int>")
    got = [r.s for r in df.select(pair_score("a", "b").alias("s")).collect()]
    assert got == [s for _, _, s in SCORES]


def test_spread_rank_equals_window_rank(spark):
    import random
    rnd = random.Random(5)
    # Made-up counts: one group far larger than the rest, a null and an empty group.
    rows = [("hot", f"w{i}", rnd.randint(1, 40)) for i in range(1500)]
    rows += [(f"g{j}", f"w{i}", rnd.randint(1, 4)) for j in range(20) for i in range(rnd.randint(1, 30))]
    rows += [(None, "a", 3), (None, "b", 3), ("", "c", 1)]
    counts = spark.createDataFrame(rows, "singer string, word string, n bigint")
    want = sorted(map(tuple, word_ops.rank_within_group(counts).collect()), key=repr)
    for parts in (1, 4, 9):
        got = sorted(map(tuple, word_ops.rank_within_group_spread(counts, partitions=parts).collect()),
                     key=repr)
        assert got == want


def test_opening_shortcut_equals_full_tokenization(spark):
    import random
    from refrain.functions.text import kept_tokens
    rnd = random.Random(9)
    # Made-up long texts: Greek capitals ending in sigma, apostrophes and
    # stop words, placed so that words straddle the 2048-character opening.
    vocab = ["ΟΔΟΣ", "ΚΟΣΜΟΣ'", "the", "and", "über", "don't", "ΣΑΣ.", "word", "ab", "ΑΣ'Β"]
    docs = []
    for i in range(12):
        pad = "x " * rnd.randint(900, 1030)
        words = " ".join(rnd.choice(vocab) for _ in range(rnd.randint(5, 400)))
        docs.append((i, pad + words if i % 2 else words + " " + pad))
    docs.append((99, "the " * 700 + "ΟΔΟΣ " * 60))
    df = spark.createDataFrame(docs, "i int, text string")
    got = {r.i: r.hashes for r in sig_ops.add_signature(df, "text").collect()}
    full = df.select("i", running_hashes(shingles(kept_tokens("text"))).alias("h"))
    want = {r.i: r.h for r in full.collect()}
    assert got == want
