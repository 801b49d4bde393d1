"""Reports over many campaigns, sites, merchants, events and pages against brute-force versions."""

import collections
import json
import re
import unicodedata

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cardpulse.functions import html
from cardpulse.operators.ordering import quantile_bins
from cardpulse.plans import churn, digest, distribution, distribution_sql, events, merchants, traffic, traffic_sql, web
from cardpulse.plans.sql_common import CURRENT_TX_CTE
from tests.conftest import assert_rows_equal, compare_with_sql, duck_for


@pytest.mark.parametrize("fn,sql", [(distribution.quantile_bins_by_group, distribution_sql.QUANTILE_BINS_BY_GROUP_SQL),
                                    (traffic.site_traffic_daily, traffic_sql.SITE_TRAFFIC_DAILY_SQL)])
def test_matches_reference_sql(spark, odd_root, fn, sql):
    compare_with_sql(fn(spark, odd_root), sql, odd_root)


def test_bins_of_a_huge_group_never_join_on_the_group(spark):
    rows = spark.range(4000).select("id", (F.col("id") % 977).cast("double").alias("v"),
                                    F.when(F.col("id") % 8 > 0, "big").alias("g"))
    bins, edges = quantile_bins(rows, "v", 4, ["g"], ["id"])
    want = {g if isinstance(g, str) else None: [float(x) for x in v["v"].quantile([0, .25, .5, .75, 1])]
            for g, v in rows.toPandas().groupby("g", dropna=False)}
    assert {r["g"]: r["edges"] for r in edges.collect()} == want
    assert all(r["bin"] == 1 + sum(e < r["v"] for e in want[r["g"]][1:4]) for r in bins.collect())
    plan = bins._jdf.queryExecution().optimizedPlan().toString()
    wide = [line for line in plan.split("\n") if "Join " in line and "_pid" not in line]
    assert len(wide) <= 2  # only tables of one row for each slice, group and edge meet on the group


def test_session_past_midnight_counts_for_its_first_day(spark, tmp_path):
    hits = [(1, "s", "a", 7, "2024-12-31 23:50:00", "pageview", "/x", None), (2, "s", "a", None, "2025-01-01 00:10:00", "event", None, "m"),
            (2, "s", "a", None, "2025-01-01 00:10:00", "event", None, "m"), (3, "s", "b", 7, "2024-12-31 10:00:00", "pageview", "/y", "m"),
            (4, "s", "c", 8, "2024-12-30 10:00:00", "pageview", "/Carrier/1", "m"), (5, "s", "d", 9, "2024-12-30 10:00:00", "event", None, "Afiliates / CPA")]
    spark.createDataFrame(hits, "hit_id long, site_id string, session_id string, visitor_id long, dt_hit string, hit_type string, "
                                "page_path string, source_medium string").withColumn("dt_hit", F.col("dt_hit").cast("timestamp_ntz")) \
        .write.parquet(str(tmp_path / "site_hits.parquet"))
    found = {tuple(map(str, r)) for r in traffic.site_traffic_daily(spark, str(tmp_path)).collect()}
    assert found == {("s", "day", "2024-12-31", "1", "2", "2", "600.0"), ("s", "year", "2024-01-01", "1", "2", "2", "600.0")}


def test_merchant_rules_in_order(spark):
    names = {"Uber *Eats": "UBER EATS", "uber trip": "UBER", "SUPERUBER": "SUPERUBER", "americanas  lojas sa": "LOJAS AMERICANAS",
             "xIFD BRx": "IFOOD", "EBANX": "", "Shop EBANX shop": "SHOP", "MERCPAGO*loja*PARC 01/02": "MERCADOPAGO*LOJA",
             "CAFÉ café Cafés": "CAFÉ CAFÉS", "pão-pão": "PÃO-PÃO"}
    rows = spark.createDataFrame([(n,) for n in names], "n string")
    assert {r[0]: r[1] for r in rows.select("n", merchants.consolidated_name(F.col("n"))).collect()} == names


def test_merchants_add_up(spark, odd_root):
    tx = duck_for(odd_root).execute(f"WITH {CURRENT_TX_CTE} SELECT * FROM tx WHERE ds_nome_estabelecimento IS NOT NULL").df()
    named = spark.createDataFrame([(n,) for n in tx["ds_nome_estabelecimento"].unique()], "n string")
    merged = {r[0]: r[1] for r in named.select("n", merchants.consolidated_name(F.col("n"))).collect()}
    tx["merchant"] = tx["ds_nome_estabelecimento"].map(merged)
    want = [(m, g["ds_nome_estabelecimento"].nunique(), len(g), g["vl_real"].sum() if g["vl_real"].notna().any() else None,
             g["nr_cpf"].nunique()) for m, g in tx[tx["merchant"] != ""].groupby("merchant")]
    assert_rows_equal([tuple(r) for r in merchants.merchant_consolidation(spark, odd_root).collect()], want)


def test_event_properties(spark, odd_root, tmp_path):
    """Broken JSON made up for the test, and the odd events."""
    texts = [None, '{"k": 5}', '{ "a":[1,{"k":2}], "k" : -7 }', '{"k":null}', "{}", '{"k":"5"}', '{"k":5.0}', '{"k":5e1}', "", "null", "[1]", "7",
             '{"k":5', '{"k":5} x', '{"k":9223372036854775807}', '{"k":9223372036854775808}', '{"k":true}', '{"k":{"k":1}}', "{'k':1}"]
    want = [None, 5, -7, None, None, *["bad"] * 9, 9223372036854775807, *["bad"] * 4]
    found = events.whole_number(F.col("p"), "k")
    got = spark.createDataFrame(list(enumerate(texts)), "i int, p string").select("i", found["value"], found["readable"]).collect()
    assert [r[1] if r[2] else "bad" for r in sorted(got)] == want
    raw = spark.read.parquet(f"{odd_root}/events.parquet")
    found = events.event_properties(spark, odd_root, str(tmp_path / "aside"))
    assert found.count() + spark.read.parquet(str(tmp_path / "aside")).count() == raw.count() and found.count() > 0

    def read(props):
        try:
            value = {} if props is None else json.loads(props)
        except ValueError:
            return "bad"
        k = value.get("k") if isinstance(value, dict) else "bad"
        return k if k is None or type(k) is int and -2**63 <= k < 2**63 else "bad"

    want = collections.Counter((r["event_id"], read(r["props"])) for r in raw.select("event_id", "props").collect())
    assert collections.Counter((r["event_id"], r["k"]) for r in found.collect()) \
        == {key: n for key, n in want.items() if key[1] != "bad"}


def test_sentiment(spark, odd_root, tmp_path):
    texts = ["Good GOOD bad, see http://good.com/best @love x", None, "naïve café अच्छी good", "hate@love", "a1b2 _great_"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns(
        {"lang": F.lit(None).cast("string"), "source": F.lit(None).cast("string"), "n_chars": F.lit(0).cast("long")}) \
        .write.parquet(str(tmp_path / "documents.parquet"))
    for root in (str(tmp_path), odd_root):
        want = {}
        for r in spark.read.parquet(f"{root}/documents.parquet").collect():
            text = re.sub(r"@[A-Za-z0-9]+", " ", re.sub(r"\w+://\S*", " ", (r["text"] or "").lower()))
            words = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text).split()
            good, bad = (sum(w in listed for w in words) for listed in (web.POSITIVE, web.NEGATIVE))
            want[r["doc_id"]] = (len(words), good, bad, (good - bad) / (good + bad) if good + bad else 0.0)
        found = {r["doc_id"]: r for r in web.document_sentiment(spark, root).collect()}
        assert {i: tuple(r)[1:5] for i, r in found.items()} == want
        swapped = web.document_sentiment(spark, root, web.NEGATIVE, web.POSITIVE)
        assert all(r["polarity"] == -found[r["doc_id"]]["polarity"] for r in swapped.collect())
        assert collections.Counter(r["sentiment"] for r in found.values())["neutral"] == sum(w[3] == 0 for w in want.values())


def test_list_items_of_pages(spark, small_root):
    """Nested and unclosed lists, links without text, comments and scripts; the pages are made up for the test."""
    page = """<UL class=x><li><a HREF="/a?x=1&amp;y=2">T &amp; <b>one</b></a><time datetime=2020><span class="x event-location">Rio  <i>RJ</i></span>
    <li>no link<li><ol><li><a href=z>in ol</a></ol><a href='q'>second</a><ul><li><a>nested</a></ul><a href=w>w</a></UL>
    <!--<ul><li><a>c</a></ul>--><script>"<ul><li><a>"</script><div><ul><div><li><a>x</a></li></div></ul><ul><li><a href>end"""
    assert html.page_list_items(page) == [
        (1, 1, "T & one", "/a?x=1&amp;y=2", "2020", "Rio RJ"), (1, 3, "second", "q", "", ""), (2, 1, "nested", "", "", ""),
        (4, 1, "end", "", "", "")]
    assert html.page_list_items(None) == [] and html.page_title_and_links("<a href='?a&amp;b'>")[1] == ["?a&amp;b"]
    found = web.page_block_records(spark, small_root)
    assert found.columns == ["page_id", "list_no", "item_no", "title", "href", "time", "location"]
    assert found.count() == found.select("page_id", "list_no", "item_no").distinct().count()


def test_churn_model_is_saved_and_ranks_customers(spark, small_root, tmp_path):
    path = str(tmp_path / "model")
    scored = churn.churn_next_month(spark, small_root, model_path=path).toPandas()
    assert scored["cpf"].is_unique and scored["probability"].between(0, 1).all()
    again = PipelineModel.load(path).transform(churn.model_inputs(spark.createDataFrame(scored.drop(columns="probability")))).toPandas()
    again = again.set_index("cpf")["probability"].map(lambda p: p[1])
    assert all(abs(again[c] - p) < 1e-9 for c, p in zip(scored["cpf"], scored["probability"]))
    ranks = scored["probability"].rank()
    stay = scored["active"] == 1
    auc = (ranks[stay].mean() - (stay.sum() + 1) / 2) / (~stay).sum()
    assert auc > 0.6
