"""Campaign jobs against their reference SQL on the small tables with dirty rows."""

import pytest
from pyspark.sql import functions as F

from cardpulse.plans import campaign as C
from cardpulse.plans import campaign_sql as Q
from cardpulse.sources import members as M
from cardpulse.sources.curated import load_authorizations
from tests.conftest import compare_with_sql

CASES = [
    (load_authorizations, Q.LOAD_AUTHORIZATIONS_SQL),
    (C.daily_spend, Q.DAILY_SPEND_SQL),
    (M.load_campaign_members, Q.LOAD_CAMPAIGN_MEMBERS_SQL),
    (C.campaign_conversion, Q.CAMPAIGN_CONVERSION_SQL),
    (C.campaign_daily_curve, Q.CAMPAIGN_DAILY_CURVE_SQL),
    (C.campaign_first_purchase, Q.CAMPAIGN_FIRST_PURCHASE_SQL),
    (C.campaign_prior_bands, Q.CAMPAIGN_PRIOR_BANDS_SQL),
    (C.campaign_recency_conversion, Q.CAMPAIGN_RECENCY_CONVERSION_SQL),
    (C.campaign_delinquency_split, Q.CAMPAIGN_DELINQUENCY_SPLIT_SQL),
    (C.uplift_by_decile, Q.UPLIFT_BY_DECILE_SQL),
    (C.export_campaign_file, Q.EXPORT_CAMPAIGN_FILE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, odd_root, fn, sql):
    compare_with_sql(fn(spark, odd_root), sql, odd_root)


def test_lift_tests_by_hand(spark):
    """Two groups small enough to compute the pooled t statistic on paper."""
    rows = [("alvo", 1, 10.0, 2), ("alvo", 1, 20.0, 2), ("alvo", 0, 0.0, 0), ("controle", 1, 10.0, 1), ("controle", 0, 0.0, 0),
            ("controle", 0, 0.0, 0)]
    conv = spark.createDataFrame(rows, f"grupo string, converteu int, {C.METRICS[1]} double, {C.METRICS[2]} int")
    found = {r["metric"]: r for r in C.lift_tests(conv).collect()}
    bought = found["converteu"]
    assert abs(bought["lift_zero_filled"] - 100) < 1e-9 and bought["lift_among_buyers"] == bought["lift_zero_filled"]
    assert abs(bought["t_stat"] - 0.5 ** 0.5) < 1e-9  # (1/3) / sqrt(1/3 * (1/3 + 1/3))
    assert abs(found[C.METRICS[1]]["lift_among_buyers"] - 50) < 1e-9


def test_campaign_reads_only_its_days(spark, odd_root):
    plan = C.campaign_conversion(spark, odd_root, "2024-03-01", "2024-03-31")._jdf.queryExecution().toString()
    partitions = plan.split("== Physical Plan ==")[1].split("PartitionFilters: ")
    assert any("day" in p.split("]")[0] for p in partitions[1:])


def test_stored_table_follows_the_feeds(spark, odd_root, tmp_path):
    """New files are merged, replaced ones loaded anew; rows that can't be keyed are set aside."""
    root, base = str(tmp_path / "feeds"), str(tmp_path / "base")
    feeds = {f: spark.read.parquet(f"{odd_root}/{f}.parquet") for f in ("auth_brand_a", "auth_brand_b")}
    early = F.pmod(F.xxhash64("id_transaction", "dt_carga"), F.lit(3)) > 0
    for feed, rows in feeds.items():
        rows.filter(early | early.isNull()).coalesce(1).write.parquet(f"{root}/{feed}.parquet")
    first = load_authorizations(spark, root, base).count()
    for feed, rows in feeds.items():
        rows.filter(~early).coalesce(1).write.mode("append").parquet(f"{root}/{feed}.parquet")
    table = load_authorizations(spark, root, base)
    assert first < table.count()
    compare_with_sql(table, Q.LOAD_AUTHORIZATIONS_SQL, odd_root)
    assert spark.read.parquet(f"{base}/loads").select("table").distinct().count() == 1
    lost = sum(rows.filter("id_transaction is null or nr_cpf is null or dt_autorizacao is null").count() for rows in feeds.values())
    assert spark.read.parquet(f"{base}/quarantine").count() == lost
    feeds["auth_brand_b"].filter(early).coalesce(1).write.mode("overwrite").parquet(f"{root}/auth_brand_b.parquet")
    again = load_authorizations(spark, root, base)
    assert again.filter("brand = 'A'").count() == table.filter("brand = 'A'").count()
    assert again.filter("brand = 'B'").count() == feeds["auth_brand_b"].filter(early & F.col("nr_cpf").isNotNull()
                                                                              & F.col("dt_autorizacao").isNotNull()) \
        .select("id_transaction").distinct().count()
