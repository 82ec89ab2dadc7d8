"""The text operators over whole tables, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.llm import (exact_dedup, fingerprints, line_dedup, mixing, packing, personal_data, quality,
                         simhash, substring_dedup, token_files, word_tokens)
from refrain.llm.columns import whole_text
from refrain.session import read_table, scratch_path

#: Documents whose score is lower count as bad.
LEAST_QUALITY = 0.3


def line_deduplication(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the three-line windows that earlier documents hold."""
    return line_dedup.remove_repeated_lines(read_table(spark, tables, "documents"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each tokenized document stands in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables, "documents"), word_tokens.default_tokenizer())


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in an order that mixes the sources by the square root of their size."""
    docs = read_table(spark, tables, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def passage_deduplication(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the passages that earlier documents hold."""
    return substring_dedup.remove_repeated_passages(read_table(spark, tables, "documents"))


def token_file_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to token files, read them back, and give each one's place and checksum."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(read_table(spark, tables, "documents"), path, word_tokens.default_tokenizer(), end_id=2)

    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def with_quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``held_out`` and ``score``; a fifth of the ids never takes part in a fit."""
    held_out = lambda: F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = quality.fit_quality(docs, labels.where(~held_out()))
    return docs.withColumn("held_out", held_out()).withColumn("score", model.score(F.col("text")))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's probability of good quality, and whether it is good enough to keep."""
    scored = with_quality_scores(read_table(spark, tables, "documents").select("doc_id", "text"), read_table(spark, tables, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's personal data: counts by kind, and where the spans are."""
    found = personal_data.find_personal_data(read_table(spark, tables, "documents").select("doc_id", "text"), name="found")
    base = F.filter("found", lambda x: x["kind"].isin(*personal_data.BASE))
    kinds = F.transform("found", lambda x: x["kind"])
    counts = [F.size(kinds).cast("long") - F.size(F.array_remove(kinds, k)) for k in personal_data.BASE]
    counts = [n.cast("long").alias(f"n_{k}") for n, k in zip(counts, personal_data.BASE)]
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_as_text(base), 256).alias("base_sha256"),
                        personal_data.spans_as_text(F.col("found")).alias("spans"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For each document, the one that stays for its text."""
    return exact_dedup.exact_duplicates(spark, f"{tables.rstrip('/')}/documents.parquet")


#: Documents in a range of ids, about, and ranges at most.
RANGE_DOCUMENTS, MOST_RANGES = 256, 65_536


def _with_next(docs: DataFrame) -> DataFrame:
    """``(range, copy, doc_id, text, next_text)``: each document beside the next by falling id.

    After the last comes the first.  Ids are cut into ranges; each range also gets a
    copy of the document that follows its own last one, so no range needs another.
    """
    span = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("doc_id").alias("n")).first()
    ranges = min(MOST_RANGES, max(1, span.n // RANGE_DOCUMENTS))
    width = ((span.high or 0) - (span.low or 0)) // ranges + 1
    ranged = docs.withColumn("range", F.floor((F.col("doc_id") - (span.low or 0)) / width))
    tops = ranged.groupBy("range").agg(F.max("doc_id").alias("top"))  # at most MOST_RANGES rows
    targets = tops.select("top", F.expr("coalesce(lead(range) over (order by range), min(range) over ())").alias("above"))
    rows = ranged.join(F.broadcast(targets), F.col("doc_id") == F.col("top"), "left").select(
        "doc_id", "text", F.explode(F.filter(F.array(F.struct("range", F.lit(0).alias("copy")),
                                                     F.struct(F.col("above").alias("range"), F.lit(1).alias("copy"))),
                                             lambda x: x["range"].isNotNull())).alias("at"))
    return rows.select("at.range", "at.copy", "doc_id", "text").withColumn(
        "next_text", F.expr("lead(text) over (partition by range order by copy, doc_id desc)"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of each document and of a copy whose last third comes from the next document.

    ``near_edited`` and ``near_next`` tell how alike the document's fingerprint is to
    those of its edited copy and of the next document.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", whole_text("text").alias("text"))
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - third), F.substr("next_text", F.lit(1), third))
    rows = _with_next(docs).select("range", "copy", "doc_id", "text", edited.alias("edited"))
    texts = rows.select("range", "copy", "doc_id", F.posexplode(
        F.when(F.col("copy") == 0, F.array("text", "edited")).otherwise(F.array("text"))).alias("which", "text"))
    found = fingerprints.fingerprints(texts, ["range", "copy", "doc_id", "which"])
    pairs = (found.groupBy("range", "copy", "doc_id")
             .agg(F.max(F.when(F.col("which") == 0, F.col("fingerprint"))).alias("fingerprint"),
                  F.max(F.when(F.col("which") == 1, F.col("fingerprint"))).alias("edited_fingerprint"))
             .withColumn("next", F.expr("lead(fingerprint) over (partition by range order by copy, doc_id desc)"))
             .where("copy = 0"))
    facts = rows.where("copy = 0").select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    return facts.join(pairs, "doc_id").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next")).alias("near_next"))


def fingerprint_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's group of near copies: SimHash over 4-word shingles, 4 differing bits at most."""
    return simhash.similar_fingerprints(read_table(spark, tables, "documents"), words=4, radius=4)
