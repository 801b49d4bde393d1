"""Authorisation feeds as Structured Streaming sources, merged into curated tables.

Both brands' feeds are read as file streams and unioned into one query.
Each micro-batch (``foreachBatch``) is merged idempotently:

* rows missing id, customer or event time go to a quarantine folder written
  per batch id (a replayed batch overwrites its own folder);
* the curated table keeps the latest load of each (brand, transaction); only
  the event days that the batch touches, or moves a transaction away from, are
  rewritten (dynamic partition overwrite), recomputed from existing and new
  rows together;
* the daily spend table is recomputed for those same days from the curated
  table and overwritten per day partition.

Offsets and batch ids live in the query checkpoint, so after a stop the query
resumes from the last committed batch; a batch that ran partly before the
stop is replayed and, the merges being idempotent, neither loses nor
double-counts rows. Late rows (loads weeks after the event) land in their
event day whenever they arrive.

Feeds must grow by new files: a file that was read once is not read again, even if it is
replaced under the same name. A new ``base`` reads everything from the start.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardpulse.session import state_folder
from cardpulse.sources.authorizations import (CURATED_SCHEMA, merge_new_loads, normalise_brand_a, normalise_brand_b,
                                              quarantined, stored_transactions)
from cardpulse.sources.schemas import AUTH_BRAND_A, AUTH_BRAND_B
from cardpulse.sources.tables import path_status, read_or_empty, table_path

DAILY_SCHEMA = T.StructType([
    T.StructField("brand", T.StringType()), T.StructField("transacoes", T.LongType()),
    T.StructField("spending", T.DoubleType()), T.StructField("clientes", T.LongType()),
    T.StructField("dia", T.DateType())])


def feed_stream(spark: SparkSession, location: str, schema: T.StructType, max_files: int = 1000) -> DataFrame:
    """File stream of one feed: a folder of Parquet files, or one file (its folder filtered to it)."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if path_status(spark, location) == "folder":
        return reader.parquet(location)
    return reader.option("pathGlobFilter", os.path.basename(location)).parquet(os.path.dirname(location))


def authorization_streams(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds as one stream in the common row layout."""
    a = normalise_brand_a(feed_stream(spark, table_path(root, "auth_brand_a"), AUTH_BRAND_A))
    b = normalise_brand_b(feed_stream(spark, table_path(root, "auth_brand_b"), AUTH_BRAND_B))
    return a.unionByName(b)


class StreamLayout:
    """Folders of one streaming pipeline: query checkpoint, curated, daily and quarantine tables.

    Without a ``base``, a pipeline over the feeds in ``root`` has its own folder in the configured checkpoint
    folder, the same in every session, so a later run resumes where the last one stopped.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None, name: str = "authorizations"):
        if base is None:
            feeds = hashlib.sha256(root.encode()).hexdigest()[:16]
            base = state_folder(spark, "streams", f"{name}-{feeds}")
        self.base = base
        self.checkpoint = os.path.join(base, "checkpoint")
        self.curated = os.path.join(base, "curated")
        self.daily = os.path.join(base, "daily")
        self.quarantine = os.path.join(base, "quarantine")


def merge_batch(spark: SparkSession, layout: StreamLayout, rows: DataFrame, batch_id: int,
                with_daily: bool) -> None:
    """Idempotent merge of one micro-batch into the curated (and daily) tables."""
    quarantined(rows).write.mode("overwrite").parquet(os.path.join(layout.quarantine, f"batch={batch_id}"))
    merged = merge_new_loads(read_or_empty(spark, layout.curated, CURATED_SCHEMA), layout.curated, rows)
    if with_daily:
        daily = merged.filter(F.col("is_valid")).groupBy("brand", F.col("day").alias("dia")).agg(
            F.count(F.lit(1)).alias("transacoes"), F.sum("vl_real").alias("spending"),
            F.count_distinct("nr_cpf").alias("clientes"))
        touched = merged.select(F.col("day").alias("dia")).distinct()
        # days whose every transaction became invalid must be emptied, not left stale
        empty_days = touched.join(daily.select("dia").distinct(), "dia", "left_anti")
        placeholder = empty_days.select(F.lit(None).cast("string").alias("brand"), F.lit(0).cast("long").alias("transacoes"),
                                        F.lit(None).cast("double").alias("spending"),
                                        F.lit(0).cast("long").alias("clientes"), "dia")
        out = daily.select("brand", "transacoes", "spending", "clientes", "dia").unionByName(placeholder)
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dia").parquet(layout.daily))


def run_authorization_stream(spark: SparkSession, root: str, layout: StreamLayout, with_daily: bool) -> None:
    """Consume everything available in both feeds (``availableNow``) and stop."""
    stream = authorization_streams(spark, root)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: merge_batch(spark, layout, df, bid, with_daily))
             .option("checkpointLocation", layout.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def streaming_transaction_upsert(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Curated table after streaming both feeds: latest version of each transaction."""
    layout = StreamLayout(spark, root, base, "upsert")
    run_authorization_stream(spark, root, layout, with_daily=False)
    cur = stored_transactions(read_or_empty(spark, layout.curated, CURATED_SCHEMA))
    return cur.select("brand", "id_transaction", "nr_cpf", "conta_cartao", "dt_autorizacao", "dt_carga",
                      "vl_real", "vl_limite_disp", "is_valid")


def streaming_daily_spend(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Daily valid spend, transactions and customers per brand, maintained from the streams."""
    layout = StreamLayout(spark, root, base, "daily")
    run_authorization_stream(spark, root, layout, with_daily=True)
    d = read_or_empty(spark, layout.daily, DAILY_SCHEMA).filter(F.col("brand").isNotNull())
    return d.select("brand", "dia", "transacoes", "spending", "clientes")
