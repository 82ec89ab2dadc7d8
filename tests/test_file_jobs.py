"""Jobs over song files whose names, singers and lyrics are awkward; all files are made up here."""

import os

from pyspark.sql import functions as F

from refrain.operators import words


def written(folder, **files):
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    return folder


def test_ranks_do_not_rest_on_reused_exchanges(spark):
    counts = spark.range(60_000).select(F.concat(F.lit("s"), F.pmod("id", F.lit(3))).alias("singer"), F.hex("id").alias("word"),
                                        F.pmod(F.hash("id"), F.lit(50)).cast("long").alias("n"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = words.rank_within_group_spread(counts, partitions=7)
        assert got.exceptAll(words.rank_within_group(counts)).isEmpty() and got.count() == 60_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
