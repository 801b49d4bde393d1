"""The customer feature table against its reference SQL, and its table of codes."""

from cardpulse.plans.features import customer_month_features
from cardpulse.plans.features_sql import CUSTOMER_MONTH_FEATURES_SQL
from tests.conftest import compare_with_sql


def test_matches_reference_sql(spark, odd_root, tmp_path):
    found = customer_month_features(spark, odd_root, codes_path=str(tmp_path / "codes"))
    compare_with_sql(found, CUSTOMER_MONTH_FEATURES_SQL, odd_root)
    codes = spark.read.parquet(str(tmp_path / "codes")).collect()
    for name in ("escolaridade", "estado_civil", "estado"):
        own = sorted((r["code"], r["value"]) for r in codes if r["attribute"] == name)
        assert [c for c, _ in own] == list(range(len(own)))
        assert [v for _, v in own] == sorted(v for _, v in own)
