"""Product-view studies: reference SQL where it states the result, pandas brute force otherwise."""

import math

import pandas as pd
import pytest
from cardpulse.plans import products as P
from cardpulse.plans import products_sql as PQ
from tests.conftest import compare_with_sql

CASES = [
    (P.interest_rate_confint, PQ.INTEREST_RATE_CONFINT_SQL),
    (P.smoothed_target_mean, PQ.SMOOTHED_TARGET_MEAN_SQL),
    (P.category_target_rate, PQ.CATEGORY_TARGET_RATE_SQL),
    (P.quartile_letters, PQ.QUARTILE_LETTERS_SQL),
    (P.impute_product_views, PQ.IMPUTE_PRODUCT_VIEWS_SQL),
    (P.woe_iv_price, PQ.WOE_IV_PRICE_SQL),
    (P.feature_auc, PQ.FEATURE_AUC_SQL),
    (P.correlation_matrix, PQ.CORRELATION_MATRIX_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, odd_root, fn, sql):
    compare_with_sql(fn(spark, odd_root), sql, odd_root)


def test_find_correlations_matches_pandas(spark, odd_root):
    pdf = pd.read_parquet(f"{odd_root}/product_views.parquet").drop(columns=["item_id", "session_id"])
    for c in P.CATEGORICAL:
        for v in sorted(pdf[c].dropna().unique()):
            pdf[f"{c}_{v}"] = (pdf[c] == v).astype(int)
        pdf = pdf.drop(columns=[c])
    cols = sorted(pdf.columns)
    want = {}
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            sub = pdf[[a, b]].dropna()
            if len(sub) < 2 or sub[a].nunique() < 2 or sub[b].nunique() < 2:
                continue
            c = sub[a].rank().corr(sub[b].rank())
            if abs(c) > 0.5 and abs(c) != 1:
                want[(a, b)] = c
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in P.find_correlations(spark, odd_root).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9)
