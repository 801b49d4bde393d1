"""Reference SQL (DuckDB) for the product-view studies."""

from cardpulse.plans.products import CATEGORICAL, CORR_COLUMNS, NUMERIC

INTEREST_RATE_CONFINT_SQL = """
WITH r AS (SELECT tipo_produto, count(*) AS n, CAST(sum(interested) AS BIGINT) AS x FROM product_views GROUP BY 1)
SELECT tipo_produto, n, x, x / n AS rate, sqrt(x / n * (1 - x / n) / n) AS se,
       x / n - 1.959964 * sqrt(x / n * (1 - x / n) / n) AS lower,
       x / n + 1.959964 * sqrt(x / n * (1 - x / n) / n) AS upper
FROM r
"""

SMOOTHED_TARGET_MEAN_SQL = """
WITH o AS (SELECT avg(interested) AS m FROM product_views),
g AS (SELECT marca, count(*) AS n_g, avg(interested) AS mean_g FROM product_views GROUP BY 1)
SELECT marca, n_g, mean_g, (n_g * mean_g + 10 * o.m) / (n_g + 10) AS smooth FROM g, o
"""

CATEGORY_TARGET_RATE_SQL = "WITH l AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, interested FROM product_views" for c in CATEGORICAL) + """)
SELECT column_name, value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
       avg(interested) AS target_rate
FROM l GROUP BY 1, 2
"""

_LONG = "l AS (" + " UNION ALL ".join(
    f"SELECT item_id, session_id, '{c}' AS column_name, {c} AS value FROM product_views" for c in NUMERIC) + ")"

QUARTILE_LETTERS_SQL = f"""
WITH {_LONG},
q AS (SELECT column_name, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
             quantile_cont(value, 0.75) AS p75 FROM l GROUP BY 1)
SELECT l.item_id, l.session_id, l.column_name, l.value,
       CASE WHEN value < p25 THEN 'A' WHEN value < p50 THEN 'B' WHEN value < p75 THEN 'C'
            WHEN value >= p75 THEN 'D' END AS letter
FROM l JOIN q USING (column_name)
"""

_MODES = ", ".join(
    f"(SELECT {c} FROM product_views WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, {c} LIMIT 1) AS {c}"
    for c in CATEGORICAL)
_MEDIANS = ", ".join(f"(SELECT quantile_cont({c}, 0.5) FROM product_views) AS {c}" for c in NUMERIC)

IMPUTE_PRODUCT_VIEWS_SQL = f"""
WITH f AS (SELECT {_MEDIANS}, {_MODES})
SELECT v.item_id, v.session_id,
       {", ".join(f"coalesce(v.{c}, f.{c}) AS {c}" for c in NUMERIC)},
       {", ".join(f"coalesce(v.{c}, f.{c}) AS {c}" for c in CATEGORICAL)},
       v.interested
FROM product_views v, f
"""

WOE_IV_PRICE_SQL = """
WITH e AS (SELECT quantile_cont(item_price, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS q
           FROM product_views WHERE item_price IS NOT NULL),
b AS (SELECT item_price AS x, interested AS y,
             coalesce((SELECT min(k) FROM range(1, 11) t(k) WHERE item_price <= e.q[k]), 10) AS bin
      FROM product_views, e WHERE item_price IS NOT NULL),
g AS (SELECT CAST(bin AS INTEGER) AS bin, min(x) AS lo, max(x) AS hi, count(*) AS n,
             CAST(sum(y) AS BIGINT) AS events, count(*) - sum(y) AS non_events FROM b GROUP BY 1),
p AS (SELECT *, events / sum(events) OVER () AS pe, non_events / sum(non_events) OVER () AS pn FROM g),
w AS (SELECT *, CASE WHEN pe > 0 AND pn > 0 THEN ln(pn / pe) END AS woe FROM p)
SELECT bin, lo, hi, n, events, CAST(non_events AS BIGINT) AS non_events, woe, (pn - pe) * woe AS iv_part,
       coalesce(sum((pn - pe) * woe) OVER (), 0.0) AS iv
FROM w
"""

FEATURE_AUC_SQL = "WITH l AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c} AS x, interested FROM product_views WHERE {c} IS NOT NULL" for c in NUMERIC) + """),
r AS (SELECT feature, interested,
             rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2.0 AS rk
      FROM l),
g AS (SELECT feature, sum(CASE WHEN interested = 1 THEN rk END) AS rs, count(CASE WHEN interested = 1 THEN 1 END) AS n_pos,
             count(CASE WHEN interested = 0 THEN 1 END) AS n_neg FROM r GROUP BY 1)
SELECT feature, n_pos, n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN (rs - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc
FROM g
"""


def _pair_sql(a: str, b: str) -> str:
    both = f"(SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM product_views " \
           f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
    ranked = (f"(SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS x, "
              f"rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS y FROM {both})")

    def one(method, src):
        return (f"SELECT '{method}' AS method, '{a}' AS col_a, '{b}' AS col_b, count(*) AS n, "
                f"CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS corr "
                f"FROM {src}")
    return one("pearson", both) + " UNION ALL " + one("spearman", ranked)


CORRELATION_MATRIX_SQL = " UNION ALL ".join(_pair_sql(a, b) for a in CORR_COLUMNS for b in CORR_COLUMNS)
