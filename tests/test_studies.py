"""End-to-end studies: brute-force checks of the rule and share logic, and
consistency checks of the report sections."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from cardpulse.plans import studies as S


def _python_persona(row):
    """First matching persona rule, evaluated row by row in plain Python."""
    for pid, gender, marital, (amin, amax), size, regions, capital, incomes, schooling in S.PERSONAS:
        if row["gender"] != gender or row["marital"] != marital or row["city_size"] != size:
            continue
        age = row["age"]
        if amin is not None and (age is None or age < amin):
            continue
        if amax is not None and (age is None or age > amax):
            continue
        if regions and row["region"] not in regions:
            continue
        if capital and not row["is_capital"]:
            continue
        inc = row["income"]
        ok = False
        for r in incomes:
            if r is None:
                ok = ok or inc is None
            elif inc is not None:
                lo, hi = r
                ok = ok or (inc >= lo and (hi is None or inc < hi))
        if not ok:
            continue
        if schooling and row["schooling"] not in schooling:
            continue
        return pid
    return None


def test_persona_rules_match_python(spark):
    # made-up customers: one per rule plus near misses and nulls
    base = []
    for pid, gender, marital, (amin, amax), size, regions, capital, incomes, schooling in S.PERSONAS:
        age = amin if amin is not None else amax
        inc = None if incomes[0] is None else float(incomes[0][0] + 1)
        base.append(dict(gender=gender, marital=marital, age=age, city_size=size,
                         region=(regions or ["Sul"])[0], is_capital=capital, income=inc,
                         schooling=(schooling or ["COMPLETE_HIGH_SCHOOL"])[0]))
    rows = list(base)
    for b in base:
        rows.append({**b, "age": None})
        rows.append({**b, "income": 999999.0})
        rows.append({**b, "is_capital": None})
        rows.append({**b, "region": None, "schooling": None})
        rows.append({**b, "age": (b["age"] or 30) + 11})
        rows.append({**b, "income": 1000.0})
    schema = ("gender string, marital string, age int, city_size string, region string, is_capital boolean, "
              "income double, schooling string")
    df = spark.createDataFrame([tuple(r[k] for k in ("gender", "marital", "age", "city_size", "region",
                                                     "is_capital", "income", "schooling")) for r in rows], schema)
    expr = None
    for rule in S.PERSONAS:
        c = S._persona_condition(rule)
        expr = F.when(c, F.lit(rule[0])) if expr is None else expr.when(c, F.lit(rule[0]))
    got = [r["p"] for r in df.withColumn("_i", F.monotonically_increasing_id()).orderBy("_i")
           .select(expr.alias("p")).collect()]
    want = [_python_persona(r) for r in rows]
    assert got == want
    assert len({p for p in want if p is not None}) == len(S.PERSONAS)


def test_persona_segments_cover_every_customer(spark, odd_root):
    out = S.persona_segments(spark, odd_root)
    n_customers = S.PR.latest_proposals(spark, odd_root).select("cd_cpf").distinct().count()
    assert out.count() == n_customers
    assert out.select("cpf").distinct().count() == n_customers
    allowed = {r[0] for r in S.PERSONAS} | {None}
    assert {r[0] for r in out.select("persona").distinct().collect()} <= allowed


def test_publisher_share_matches_python(spark):
    # made-up monthly audience and billing for three providers over two years
    schema = "ano_mes date, catalog_item_id long, contract_id long, audiencia double"
    aud = [("2023-11-01", 1, 10, 5.0), ("2023-12-01", 1, 10, 7.0), ("2023-12-01", 2, 20, 3.0),
           ("2024-01-01", 1, 10, 4.0), ("2024-02-01", 3, 30, 6.0), ("2024-02-01", 2, 20, None)]
    bill = [("2023-11-01", 1, 10, 6.0), ("2023-12-01", 2, 20, 2.0), ("2023-12-01", 4, 30, 1.0)]

    def frame(rows):
        return spark.createDataFrame(rows, "ano_mes string, catalog_item_id long, contract_id long, audiencia double") \
            .withColumn("ano_mes", F.to_date("ano_mes")).selectExpr(*[c.split()[0] for c in schema.split(", ")])

    got = {(r["ano"], r["contract_id"]): r for r in S.publisher_share(frame(aud), frame(bill)).collect()}
    billed_keys = {(m, i, c) for m, i, c, _ in bill}
    used = [(m, c, v, False) for m, i, c, v in aud if (m, i, c) not in billed_keys] + \
           [(m, c, v, True) for m, i, c, v in bill]
    totals, billed, months = {}, {}, {}
    for m, c, v, is_bill in used:
        k = (int(m[:4]), c)
        totals[k] = totals.get(k, 0.0) + (v or 0.0)
        if is_bill:
            billed[k] = billed.get(k, 0.0) + v
        months[k] = max(months.get(k, m), m)
    year_total = {}
    for (y, _), v in totals.items():
        year_total[y] = year_total.get(y, 0.0) + v
    assert set(got) == set(totals)
    for k, v in totals.items():
        r = got[k]
        assert r["audiencia"] == pytest.approx(v)
        assert r["share"] == pytest.approx(round(v / year_total[k[0]], 4))
        assert str(r["max_month"]) == months[k]
        assert (r["billed"] or 0.0) == pytest.approx(billed.get(k, 0.0))


def test_campaign_report_writes_every_section(spark, odd_root, tmp_path):
    out_dir = str(tmp_path / "report")
    res = S.campaign_report(spark, odd_root, out_dir=out_dir).collect()
    assert {r["section"] for r in res} >= {"conversion", "lift_tests", "daily_curve", "segment_lift"}
    for r in res:
        parts = glob.glob(os.path.join(out_dir, r["section"], "*.csv"))
        assert parts, r["section"]
        lines = 0
        for p in parts:
            with open(p, newline="") as fh:
                rows = list(csv.reader(fh, delimiter=";"))
            lines += max(len(rows) - 1, 0)
        assert lines == r["rows"], r["section"]


def test_credit_case_confusion_is_consistent(spark, small_root):
    out = S.credit_case(spark, small_root).collect()
    sections = {r["section"] for r in out}
    assert "target_rate" in sections and "undersampled_rows" in sections
    thresholds = [s for s in sections if s.startswith("threshold_")]
    sizes = set()
    for t in thresholds:
        v = {r["item"]: r["value"] for r in out if r["section"] == t}
        sizes.add(v["tp"] + v["fp"] + v["tn"] + v["fn"])
        assert v["expected_cost"] == pytest.approx(5.0 * v["fn"] + v["fp"])
    assert len(sizes) <= 1
    for r in out:
        if r["section"] == "target_rate":
            assert 0.0 <= r["value"] <= 1.0


def test_cluster_review_sizes_add_up(spark, small_root):
    out = S.cluster_review(spark, small_root, k=3).collect()
    sizes = [r["value"] for r in out if r["section"] == "size"]
    n = S.standardised_customers(spark, small_root).count()
    assert sum(sizes) == n
    for r in out:
        if r["section"] == "silhouette":
            assert -1.0 <= r["value"] <= 1.0
        if r["section"] == "top_spend_bin_share_p" and r["value"] is not None:
            assert 0.0 <= r["value"] <= 1.0


def test_product_interest_case_scores_both_models(spark, small_root):
    out = S.product_interest_case(spark, small_root).collect()
    auc = {r["item"]: r["value"] for r in out if r["section"] == "auc"}
    assert set(auc) == {"random_forest", "logistic_regression"}
    assert all(v is None or 0.0 <= v <= 1.0 for v in auc.values())
    for t in ("confusion_0.5", "confusion_0.7"):
        v = {r["item"]: r["value"] for r in out if r["section"] == t}
        sizes = {v[f"{m}.tp"] + v[f"{m}.fp"] + v[f"{m}.tn"] + v[f"{m}.fn"] for m in auc}
        assert len(sizes) == 1
        for m in auc:
            assert 0.0 <= v[f"{m}.accuracy"] <= 1.0
