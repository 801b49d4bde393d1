"""KPI series and web-page jobs."""

import math

import pandas as pd
import pytest

from cardpulse.functions import html as H
from cardpulse.plans import series as S
from cardpulse.plans import series_sql as SQ
from cardpulse.plans import web as W
from tests.conftest import compare_with_sql

CASES = [
    (S.kpi_long, SQ.KPI_LONG_SQL),
    (S.forecast_per_series, SQ.FORECAST_PER_SERIES_SQL),
    (W.signature_words, SQ.SIGNATURE_WORDS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, odd_root, fn, sql):
    if fn is W.signature_words:
        import os
        root = os.path.join(os.path.dirname(odd_root), "sf0.01")
        compare_with_sql(fn(spark, root), sql, root)
    else:
        compare_with_sql(fn(spark, odd_root), sql, odd_root)


def test_lag_window_forecast_meets_accuracy(spark, odd_root):
    rows = S.lag_window_forecast(spark, odd_root).collect()
    pdf = pd.read_parquet(f"{odd_root}/kpi_monthly.parquet").dropna(subset=["kpi_receita"])
    for r in rows:
        n = pdf[pdf.frente == r["frente"]].data_ref.nunique()
        assert r["test_points"] == n - math.floor(n * 0.8)
    mapes = sorted(r["mape"] for r in rows)
    assert mapes[len(mapes) // 2] < 25


def test_page_reader_ignores_script_and_comments():
    # made-up page: a link inside a comment and a closing tag inside a script string must be ignored
    page = ("<html><head><TITLE> A &amp; B </TITLE><script>var s='</p><a href=\"x\">';</script></head>"
            "<body><!-- <a href='/hidden'>h</a> --><A HREF='/one'>1</A><a name=n>no</a>"
            "<article><h1>Hi</h1><p>one &lt;two&gt;<style>p{}</style>  three</p></article><p>out</p></body></html>")
    title, links = H.page_title_and_links(page)
    assert title == "A & B"
    assert links == ["/one"]
    # text of all descendants is their plain concatenation, as a DOM textContent
    assert H.page_visible_text(page) == "Hione <two> three"
    assert H.page_visible_text("<html><body><p>a  b</p></body></html>") == "a b"


def test_page_jobs_shape(spark, odd_root):
    links = W.page_titles_links(spark, odd_root)
    text = W.page_plain_text(spark, odd_root)
    n_pages = spark.read.parquet(f"{odd_root}/pages.parquet").count()
    assert links.select("page_id").distinct().count() == n_pages
    assert text.count() == n_pages
    for r in text.limit(20).collect():
        assert r["words"] == (len(r["text"].split(" ")) if r["text"] else 0)
