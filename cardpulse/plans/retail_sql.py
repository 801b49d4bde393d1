"""Reference SQL (DuckDB) for the retail jobs, at their default parameters."""

from cardpulse.plans.retail import RFM_REF_DATE

_SALES = """
sales AS (SELECT * FROM invoice_lines WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL)
"""


def _bin(x: str, edges: str) -> str:
    return f"coalesce((SELECT min(k) FROM range(1, 6) t(k) WHERE {x} <= {edges}[k]), 5)"


RFM_SEGMENTS_SQL = f"""
WITH {_SALES},
c AS (SELECT customer_id, CAST(date_diff('day', max(CAST(invoice_date AS DATE)), DATE '{RFM_REF_DATE}') AS INTEGER)
             AS recency, count(DISTINCT invoice_no) AS frequency, sum(quantity * unit_price) AS monetary
      FROM sales GROUP BY 1),
e AS (SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8, 1.0]) AS re,
             quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8, 1.0]) AS me, count(*) AS n FROM c),
r AS (SELECT c.*, e.*, row_number() OVER (ORDER BY frequency, customer_id) AS rn FROM c, e),
s AS (SELECT customer_id, recency, frequency, monetary,
             CAST(6 - {_bin('recency', 're')} AS INTEGER) AS r_score,
             CAST(greatest(1, ceil((rn - 1) * 5.0 / nullif(n - 1, 0))) AS INTEGER) AS f_score,
             CAST({_bin('monetary', 'me')} AS INTEGER) AS m_score FROM r)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) AS rf_code,
  CASE WHEN r_score <= 2 AND f_score <= 2 THEN 'hibernating'
       WHEN r_score <= 2 AND f_score BETWEEN 3 AND 4 THEN 'at_risk'
       WHEN r_score <= 2 AND f_score = 5 THEN 'cant_loose'
       WHEN r_score = 3 AND f_score <= 2 THEN 'about_to_sleep'
       WHEN r_score = 3 AND f_score = 3 THEN 'need_attention'
       WHEN r_score BETWEEN 3 AND 4 AND f_score >= 4 THEN 'loyal_customers'
       WHEN r_score = 4 AND f_score = 1 THEN 'promising'
       WHEN r_score = 5 AND f_score = 1 THEN 'new_customers'
       WHEN r_score >= 4 AND f_score BETWEEN 2 AND 3 THEN 'potential_loyalists'
       WHEN r_score = 5 AND f_score >= 4 THEN 'champions' END AS segment
FROM s
"""

_CLTV = f"""
WITH {_SALES},
c AS (SELECT customer_id, count(DISTINCT invoice_no) AS total_transaction, CAST(sum(quantity) AS BIGINT) AS total_unit,
             sum(quantity * unit_price) AS total_price FROM sales GROUP BY 1),
st AS (SELECT count(*) AS n_, avg(CASE WHEN total_transaction > 1 THEN 1.0 ELSE 0.0 END) AS repeat_rate FROM c),
x AS (SELECT c.*, total_price / total_transaction AS aov, total_transaction / n_ AS purchase_frequency,
             total_price / total_transaction * (total_transaction / n_) AS customer_value,
             1 - repeat_rate AS churn_rate, 0.10 * total_price AS profit_margin
      FROM c, st),
y AS (SELECT *, CASE WHEN churn_rate <> 0 THEN customer_value / churn_rate * profit_margin END AS cltv FROM x),
e AS (SELECT quantile_cont(cltv, [0.2, 0.4, 0.6, 0.8, 1.0]) AS ce FROM y WHERE cltv IS NOT NULL),
seg AS (SELECT y.*, CASE WHEN cltv IS NULL THEN NULL ELSE ['D', 'C', 'B', 'A', 'S'][{_bin('cltv', 'ce')}] END
               AS segment FROM y, e)
"""

CLTV_SEGMENTS_SQL = _CLTV + """
SELECT customer_id, total_transaction, total_unit, total_price, aov, purchase_frequency, customer_value, churn_rate,
       profit_margin, cltv, segment FROM seg
"""

CLTV_SEGMENT_SUMMARY_SQL = _CLTV + """,
l AS (SELECT segment, 'total_transaction' AS metric, CAST(total_transaction AS DOUBLE) AS v FROM seg
      UNION ALL SELECT segment, 'total_unit', CAST(total_unit AS DOUBLE) FROM seg
      UNION ALL SELECT segment, 'total_price', total_price FROM seg
      UNION ALL SELECT segment, 'aov', aov FROM seg
      UNION ALL SELECT segment, 'cltv', cltv FROM seg),
g AS (SELECT segment, metric, count(*) AS customers, avg(v) AS mean, sum(v) AS sum FROM l
      WHERE segment IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN max(mean) OVER (PARTITION BY metric) <> min(mean) OVER (PARTITION BY metric)
          THEN (mean - min(mean) OVER (PARTITION BY metric))
               / (max(mean) OVER (PARTITION BY metric) - min(mean) OVER (PARTITION BY metric)) END AS mean_norm
FROM g
"""

BASKET_COUNTS_SQL = f"""
WITH {_SALES}
SELECT customer_id, stock_code, count(DISTINCT invoice_no) AS invoices, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM sales GROUP BY 1, 2
"""


def _profile_sql(columns, numeric) -> str:
    parts = []
    for c in columns:
        if c in numeric:
            parts.append(f"""
  SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls,
         count(DISTINCT {c}) AS distinct_values, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max,
         avg({c}) AS mean, quantile_cont({c}, 0.5) AS median, stddev_samp({c}) AS std,
         quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.75) AS p75
  FROM invoice_lines""")
        else:
            parts.append(f"""
  SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls,
         count(DISTINCT {c}) AS distinct_values, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max,
         CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS std,
         CAST(NULL AS DOUBLE) AS p25, CAST(NULL AS DOUBLE) AS p75
  FROM invoice_lines""")
    outl = "\n  UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(CASE WHEN {c} > f THEN 1 END) AS outliers, count({c}) AS nn "
        f"FROM invoice_lines, (SELECT p75 + 1.5 * (p75 - p25) AS f FROM b WHERE column_name = '{c}')"
        for c in numeric)
    return f"""
WITH b AS ({' UNION ALL '.join(parts)}),
o AS ({outl})
SELECT b.column_name, rows, nulls, distinct_values, min, max, mean, median, std,
       CASE WHEN mean <> 0 THEN std / mean * 100 END AS cv_pct,
       CASE WHEN std <> 0 THEN 3 * (mean - median) / std END AS skew,
       CASE WHEN median IS NULL THEN NULL WHEN std <> 0 AND 3 * (mean - median) / std > 0 THEN 'positive'
            WHEN std <> 0 AND 3 * (mean - median) / std < 0 THEN 'negative'
            WHEN std IS NOT NULL THEN 'symmetric' END AS skew_label,
       o.outliers, round(o.outliers * 100.0 / o.nn, 2) AS outliers_pct
FROM b LEFT JOIN o ON o.column_name = b.column_name
"""


INVOICE_TABLE_PROFILE_SQL = _profile_sql(
    ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country"],
    ["quantity", "unit_price"])
