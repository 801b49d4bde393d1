"""Retail jobs: reference SQL where it states the result, brute force for product rules."""

from itertools import combinations

import pytest

from cardpulse.plans import retail as R
from cardpulse.plans import retail_sql as RQ
from tests.conftest import compare_with_sql

CASES = [
    (R.rfm_segments, RQ.RFM_SEGMENTS_SQL),
    (R.cltv_segments, RQ.CLTV_SEGMENTS_SQL),
    (R.cltv_segment_summary, RQ.CLTV_SEGMENT_SUMMARY_SQL),
    (R.basket_counts, RQ.BASKET_COUNTS_SQL),
    (R.invoice_table_profile, RQ.INVOICE_TABLE_PROFILE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, odd_root, fn, sql):
    compare_with_sql(fn(spark, odd_root), sql, odd_root)


def _brute_rules(baskets, min_support, min_conf, min_lift):
    t = len(baskets)
    items = sorted({i for b in baskets for i in b})

    def sup(s):
        return sum(1 for b in baskets if set(s) <= b) / t

    out = {}
    for k in range(2, len(items) + 1):
        for z in combinations(items, k):
            sz = sup(z)
            if sz < min_support:
                continue
            for r in range(1, k):
                for x in combinations(z, r):
                    y = tuple(i for i in z if i not in x)
                    conf = sz / sup(x)
                    lift = conf / sup(y)
                    if conf >= min_conf and lift >= min_lift:
                        out[(x, y)] = (sz, conf, lift)
    return out


def test_association_rules_match_brute_force(spark, tmp_path):
    # made-up invoices over five products, including a cancellation that must be ignored
    baskets = [{"A", "B", "C"}, {"A", "B"}, {"A", "C"}, {"B", "C", "D"}, {"A", "B", "C", "D"}, {"E"},
               {"A", "B", "D"}, {"C", "D"}]
    rows = []
    for i, b in enumerate(baskets):
        for it in sorted(b):
            rows.append((f"{i:05d}", it, "x", 1, "2024-01-01 10:00:00", 1.0, "1", "BR"))
    rows.append(("C99999", "A", "x", -1, "2024-01-02 10:00:00", 1.0, "1", "BR"))
    df = spark.createDataFrame(rows, "invoice_no string, stock_code string, description string, quantity int, "
                                     "invoice_date string, unit_price double, customer_id string, country string")
    df = df.selectExpr("invoice_no", "stock_code", "description", "quantity",
                       "CAST(invoice_date AS TIMESTAMP_NTZ) AS invoice_date", "unit_price", "customer_id", "country")
    root = str(tmp_path)
    df.write.parquet(f"{root}/invoice_lines.parquet")
    got = {(tuple(r["antecedent"]), tuple(r["consequent"])): (r["support"], r["confidence"], r["lift"])
           for r in R.association_rules(spark, root, 0.2, 0.3, 0.8).collect()}
    want = _brute_rules(baskets, 0.2, 0.3, 0.8)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v)
