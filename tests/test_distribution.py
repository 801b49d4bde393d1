"""Distribution reports and tests: reference SQL where it states the result, closed forms otherwise."""

import math

import pytest
from pyspark.sql import functions as F
from cardpulse.plans import distribution as D
from cardpulse.plans import distribution_sql as DQ
from tests.conftest import compare_with_sql

CASES = [
    (D.amount_histogram, DQ.AMOUNT_HISTOGRAM_SQL),
    (D.box_stats_by_mcc, DQ.BOX_STATS_BY_MCC_SQL),
    (D.amount_outlier_report, DQ.AMOUNT_OUTLIER_REPORT_SQL),
    (D.kernel_density, DQ.KERNEL_DENSITY_SQL),
    (D.population_stability, DQ.POPULATION_STABILITY_SQL),
    (D.movement_segments, DQ.MOVEMENT_SEGMENTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, odd_root, fn, sql):
    compare_with_sql(fn(spark, odd_root), sql, odd_root)


def _brute_ks_p(n1, n2, d):
    """Enumerate every ordering of two small samples (all distinct values)."""
    from itertools import combinations
    total = n1 + n2
    hits = 0
    count = 0
    for pos in combinations(range(total), n1):
        s = set(pos)
        a = b = 0
        best = 0.0
        for i in range(total):
            if i in s:
                a += 1
            else:
                b += 1
            best = max(best, abs(a / n1 - b / n2))
        count += 1
        hits += best >= d - 1e-12
    return hits / count


def test_chi_square_weekday_counts(spark, odd_root):
    out = D.chi_square_weekday(spark, odd_root).collect()[0]
    assert out["df"] == 6 and 0 <= out["p_value"] <= 1 and out["chi2"] >= 0


def test_paired_test_closed_form(spark):
    # made-up customers: before/after spend pairs, one extreme value trimmed by the fences
    rows = [(f"c{i}", 100.0 + i, 110.0 + 2 * i) for i in range(1, 21)] + [("big", 1e6, 5.0), ("zero", 0.0, 50.0)]
    ps = spark.createDataFrame(rows, "nr_cpf string, before double, after double")
    import cardpulse.plans.distribution as mod
    orig = mod.period_spend
    try:
        mod.period_spend = lambda *a, **k: ps
        out = mod.paired_before_after(spark, "unused").collect()[0]
    finally:
        mod.period_spend = orig
    kept = [(b, a) for _, b, a in rows if 0 < b < 1e5 and a > 0]
    d = [a - b for b, a in kept]
    m = sum(d) / len(d)
    sd = math.sqrt(sum((x - m) ** 2 for x in d) / (len(d) - 1))
    assert out["customers"] == 22 and out["kept"] == len(kept)
    assert out["t_stat"] == pytest.approx(m / (sd / math.sqrt(len(d))), rel=1e-9)


def test_fit_distributions_ranks_all_candidates(spark, odd_root):
    rows = D.fit_distributions(spark, odd_root).orderBy("rank").collect()
    assert {r["distribution"] for r in rows} >= {"normal", "lognormal", "gamma"}
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(rows[i]["sse"] <= rows[i + 1]["sse"] for i in range(len(rows) - 1))


def test_approx_median_within_rank_error(spark, odd_root):
    out = {r["ds_mcc"]: r for r in D.approx_limit_median(spark, odd_root).collect()}
    from cardpulse.sources.authorizations import valid_transactions
    v = valid_transactions(spark, odd_root, ["A"]).filter(F.col("vl_limite_disp").isNotNull())
    by = {}
    for r in v.select("ds_mcc", "vl_limite_disp").collect():
        by.setdefault(r[0], []).append(r[1])
    for k, vals in by.items():
        vals.sort()
        n = len(vals)
        got = out[k]
        assert got["n"] == n
        ranks = [i + 1 for i, x in enumerate(vals) if x == got["approx_median"]]
        assert any(abs(r - n / 2) <= 0.01 * n + 1 for r in ranks)
