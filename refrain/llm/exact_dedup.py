"""Exact deduplication with keyed state that a stream keeps on disk.

A stream over the document files keeps, for each text digest it has met, the
largest document id and that row's place (file and row number), and how many rows
had the digest.  The state lives in RocksDB under the shared checkpoint folder and
never expires, so a later run with the same state folder takes only new files.  The
digests only propose copies: the full bytes of each proposed copy are compared with
those of the row that stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.llm.columns import ascii_lower, whole_text
from refrain.session import scratch_path

#: Where a row was read: the content locator kept in the state.
PLACE = "struct(_metadata.file_path as file, _metadata.row_index as row)"

ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Else each store reserves about 4 MB of local disk, however few keys it has.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def update_digest_state(spark: SparkSession, path: str, state: str, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Take the files under ``path`` that ``state`` hasn't met into it, and return its rows.

    Returns ``(digest, last, group_size)``; ``last`` holds the largest id with the
    digest and the file and row number where it was read.
    """
    before = {k: spark.conf.get(k, None) for k in ROCKSDB}
    for k, v in ROCKSDB.items():
        spark.conf.set(k, v)
    try:
        place = F.struct(F.col(id).alias("id"), F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.row_index").alias("row"))
        # As a pattern, the path may name a single file as well as a folder.
        pattern = f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]"
        rows = (spark.readStream.schema(spark.read.parquet(path).schema).parquet(pattern)
                .select(F.unhex(F.sha2(ascii_lower(whole_text(text)), 256)).alias("digest"), place.alias("place")))
        (rows.groupBy("digest").agg(F.max("place").alias("last"), F.count(F.lit(1)).alias("group_size"))
         .writeStream.outputMode("update").format("noop").option("checkpointLocation", state)
         .trigger(availableNow=True).start().awaitTermination())
        kept = spark.read.format("statestore").load(state)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    names = kept.schema["value"].dataType.names
    return kept.select(F.col("key.digest").alias("digest"), F.col("value")[names[0]].alias("last"),
                       F.col("value")[names[1]].alias("group_size"))


def exact_duplicates(spark: SparkSession, path: str, text: str = "text", id: str = "doc_id",
                     state: str | None = None) -> DataFrame:
    """One row per document of the Parquet files under ``path``, with the row that stays for its text.

    Texts are equal when identical after lower-casing A to Z; null counts as empty.
    The row with the largest id stays, of rows that repeat its id the last one read;
    a null id stays only where no other row has its text.  Returns the id,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.  Other columns are not
    read.  An empty table gives no rows.  ``state`` names the folder of the stream's
    state; without one it is a new folder under the checkpoint folder.
    """
    last = update_digest_state(spark, path, state or scratch_path(spark, "digests"), text, id)
    rows = spark.read.parquet(path).select(F.col(id).alias("id"), F.expr(PLACE).alias("place"),
                                           ascii_lower(whole_text(text)).alias("text"))
    found = (rows.select("id", "place", F.unhex(F.sha2("text", 256)).alias("digest"))
             .join(last, "digest")
             .select("digest", "id", "place", F.col("last.id").alias("keep_id"),
                     F.struct("last.file", "last.row").alias("keep"), "group_size"))
    hits = (found.where("group_size > 1").join(rows.select("place", "text"), "place"))
    stays = hits.where("place = keep").select("keep", F.col("text").alias("kept_text"))
    same = hits.join(stays, "keep").withColumn(
        "digest", F.when(F.col("text") == F.col("kept_text"), F.col("digest"))
        .otherwise(F.raise_error(F.lit("two different texts have one SHA-256 digest"))))
    columns = [F.col("id").alias(id), "keep_id", "group_size", (F.col("place") == F.col("keep")).alias("kept"),
               F.lower(F.hex("digest")).alias("text_sha256")]
    return found.where("group_size = 1").select(columns).unionAll(same.select(columns))
