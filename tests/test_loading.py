"""How the curated table is loaded: each row is sorted and computed no more often than needed."""

import pytest
from pyspark.sql import functions as F

from cardpulse.sources import authorizations as A
from cardpulse.sources import curated as C


@pytest.fixture
def versions(spark):
    """Made-up transactions of 40 days; every tenth was corrected an hour after its first load."""
    rows = spark.range(440).select(
        F.lit("A").alias("brand"), (F.col("id") % 400).cast("string").alias("id_transaction"), F.lit("00000000001").alias("nr_cpf"),
        F.lit("K1").alias("conta_cartao"), F.expr("timestamp_ntz'2024-01-01 10:00:00' + make_interval(0, 0, 0, int(id % 400 % 40))").alias("dt_autorizacao"),
        F.expr("timestamp_ntz'2024-03-01 10:00:00' + make_interval(0, 0, 0, 0, int(id div 400))").alias("dt_carga"),
        F.col("id").cast("double").alias("vl_real"), F.lit(1.0).alias("vl_limite_disp"), F.lit("HOTEIS").alias("ds_mcc"),
        F.lit(True).alias("is_valid"))
    return rows


def test_rows_are_not_sorted_before_they_are_dealt_out(versions):
    latest = A.latest_versions(versions)
    plan = latest._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange"):]
    assert {r["id_transaction"]: r["vl_real"] for r in latest.collect()} == {str(i): i + 400.0 * (i < 40) for i in range(400)}


def test_writing_computes_rows_once(spark, versions, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(x: float) -> float:
        seen.add(1)
        return x

    rows = A.latest_versions(versions).withColumn("day", F.to_date("dt_autorizacao"))
    A.write_curated(rows.withColumn("vl_real", F.udf(counted, "double")("vl_real")), str(tmp_path / "t"))
    assert seen.value == 400
    back = spark.read.parquet(str(tmp_path / "t"))
    assert back.count() == 400 and back.filter(F.col("day") != F.to_date("dt_autorizacao")).count() == 0
    assert len([d for d in (tmp_path / "t").iterdir() if d.name.startswith("day=")]) == 40


def test_large_feeds_are_loaded_in_more_parts(spark, odd_root, tmp_path, monkeypatch):
    asked = []

    def recorded(rows, partitions=None):
        asked.append(partitions)
        return A.latest_versions(rows, partitions)

    monkeypatch.setattr(C, "latest_versions", recorded)
    monkeypatch.setattr(C, "TASK_BYTES", 1000)
    size = sum(f[2] for f in C._feed_files(spark, odd_root))
    few = C.load_authorizations(spark, odd_root, str(tmp_path / "base"))
    assert asked == [size // 1000] and asked[0] > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert few.count() == A.current_transactions(spark, odd_root).count()
