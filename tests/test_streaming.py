"""Streaming merges equal the batch results, including after a restart with new files."""

import os

from pyspark.sql import functions as F

from cardpulse.sources.authorizations import CURATED_SCHEMA, merge_new_loads, stored_transactions, valid_transactions
from cardpulse.sources.curated import load_authorizations
from cardpulse.sources.tables import path_status, read_or_empty
from cardpulse.streaming import feeds
from tests.conftest import assert_rows_equal


def _batch_daily(spark, root):
    tx = valid_transactions(spark, root)
    return tx.groupBy("brand", F.col("day").alias("dia")).agg(
        F.count(F.lit(1)).alias("transacoes"), F.sum("vl_real").alias("spending"),
        F.count_distinct("nr_cpf").alias("clientes"))


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def test_stream_upsert_equals_batch(spark, odd_root, tmp_path):
    got = feeds.streaming_transaction_upsert(spark, odd_root, base=str(tmp_path / "s"))
    want = load_authorizations(spark, odd_root).drop("day", "ds_mcc")
    cols = want.columns
    assert_rows_equal(_rows(got, cols), _rows(want, cols))


def test_stream_daily_survives_restart(spark, odd_root, tmp_path):
    # feeds split by load time into two deliveries; the second arrives after a stop
    feed_root = tmp_path / "feeds"
    parts = {}
    for name in ("auth_brand_a", "auth_brand_b"):
        df = spark.read.parquet(os.path.join(odd_root, f"{name}.parquet"))
        ordered = df.withColumn("_t", F.unix_micros(F.col("dt_carga").cast("timestamp")))
        mid = ordered.approxQuantile("_t", [0.6], 0.0)[0]
        parts[name] = (ordered.filter(F.col("_t") <= mid).drop("_t"), ordered.filter(F.col("_t") > mid).drop("_t"))
        os.makedirs(feed_root / f"{name}.parquet", exist_ok=True)
    base = str(tmp_path / "state")
    for name, (first, _) in parts.items():
        first.coalesce(1).write.mode("append").parquet(str(feed_root / f"{name}.parquet"))
    feeds.streaming_daily_spend(spark, str(feed_root), base=base)
    for name, (_, second) in parts.items():
        second.coalesce(1).write.mode("append").parquet(str(feed_root / f"{name}.parquet"))
    got = feeds.streaming_daily_spend(spark, str(feed_root), base=base)
    # a second run with nothing new changes nothing
    again = feeds.streaming_daily_spend(spark, str(feed_root), base=base)
    want = _batch_daily(spark, odd_root)
    cols = ["brand", "dia", "transacoes", "spending", "clientes"]
    assert_rows_equal(_rows(got, cols), _rows(want, cols))
    assert_rows_equal(_rows(again, cols), _rows(want, cols))


def test_correction_moves_a_transaction_to_another_day(spark, tmp_path):
    path = str(tmp_path / "curated")

    def merge(*loads):
        rows = spark.createDataFrame(
            [("A", i, "1", "c", event, load, value, 1.0, "m", "shop", True) for i, event, load, value in loads],
            "brand string, id_transaction string, nr_cpf string, conta_cartao string, dt_autorizacao string, "
            "dt_carga string, vl_real double, vl_limite_disp double, ds_mcc string, ds_nome_estabelecimento string, "
            "is_valid boolean").withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("dt_autorizacao", "dt_carga")})
        merge_new_loads(read_or_empty(spark, path, CURATED_SCHEMA), path, rows)
        table = stored_transactions(spark.read.schema(CURATED_SCHEMA).parquet(path))
        return sorted((r["id_transaction"], str(r["day"]), r["vl_real"]) for r in table.collect())

    merge(("t1", "2024-03-01 10:00:00", "2024-03-02", 5.0), ("t2", "2024-03-05 10:00:00", "2024-03-06", 7.0))
    moved = [("t1", "2024-03-03", 6.0), ("t2", "2024-03-05", 7.0)]
    assert merge(("t1", "2024-03-03 09:00:00", "2024-03-04", 6.0)) == moved
    assert merge(("t1", "2024-03-01 10:00:00", "2024-03-02", 5.0)) == moved  # an older load changes nothing


def test_stored_folders_are_found_by_their_uri(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "feed.parquet"))
    assert feeds.feed_stream(spark, f"file://{tmp_path}/feed.parquet", spark.range(1).schema).isStreaming
    assert path_status(spark, f"file://{tmp_path}/feed.parquet") == "folder"
    assert path_status(spark, f"file://{tmp_path}/none") is None
    assert read_or_empty(spark, f"file://{tmp_path}/none", spark.range(1).schema).isEmpty()
