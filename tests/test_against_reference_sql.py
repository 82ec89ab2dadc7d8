"""Each job equals its reference SQL (run in DuckDB) on the small table folder."""

import pytest

from refrain.plans import catalogue
from tests.helpers import bag


def test_sql_jobs_equal_dataframe_jobs(spark, small_dir):
    assert bag(catalogue.sql_top_word_per_singer(spark, small_dir).collect()) == \
        bag(catalogue.top_word_per_singer(spark, small_dir).collect())
    sigs = {(r.song_key, " ".join(map(str, r.hashes or []))) for r in
            catalogue.song_signatures(spark, small_dir).collect()}
    sql = {(r.song_key, r.signature or "") for r in catalogue.sql_song_signatures(spark, small_dir).collect()}
    assert sigs == sql


def test_word_rank_rank_one_is_top_word(spark, small_dir):
    ranks = catalogue.word_rank_per_singer(spark, small_dir).where("rank = 1").select("singer", "word", "n")
    assert bag(ranks.collect()) == bag(catalogue.top_word_per_singer(spark, small_dir).collect())
