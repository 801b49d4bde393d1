"""Reference SQL (DuckDB) for the KPI series jobs and the document word report."""

from cardpulse.plans.series import KPIS

KPI_LONG_SQL = " UNION ALL ".join(
    f"SELECT frente, data_ref, '{k}' AS kpi, {k} AS value FROM kpi_monthly" for k in KPIS)

FORECAST_PER_SERIES_SQL = f"""
WITH l AS ({KPI_LONG_SQL}),
y AS (SELECT frente, kpi, data_ref, avg(value) AS y, year(data_ref) * 12 + month(data_ref) - 1 AS m
      FROM (SELECT DISTINCT * FROM l WHERE value IS NOT NULL) GROUP BY 1, 2, 3),
d AS (SELECT a.*, a.y - b.y AS d FROM y a LEFT JOIN y b ON b.frente = a.frente AND b.kpi = a.kpi AND b.m = a.m - 12),
p AS (SELECT a.frente, a.kpi, a.m, a.d, b.d AS d_prev FROM d a
      LEFT JOIN d b ON b.frente = a.frente AND b.kpi = a.kpi AND b.m = a.m - 1),
s AS (SELECT frente, kpi, max(m) AS t_, sum(d * d_prev) AS num, sum(CASE WHEN d IS NOT NULL THEN d_prev * d_prev END) AS den
      FROM p GROUP BY 1, 2),
s2 AS (SELECT s.*, CASE WHEN den <> 0 THEN num / den END AS phi, d.d AS d_t
       FROM s LEFT JOIN d ON d.frente = s.frente AND d.kpi = s.kpi AND d.m = s.t_),
h AS (SELECT s2.*, CAST(i AS INTEGER) AS horizon FROM s2, range(1, 13) r(i))
SELECT h.frente, h.kpi, h.horizon,
       make_date(CAST(floor((t_ + horizon) / 12) AS INTEGER), CAST((t_ + horizon) % 12 + 1 AS INTEGER), 1) AS month,
       b.y + CASE WHEN d_t IS NULL THEN 0.0 ELSE pow(phi, horizon) * d_t END AS forecast, phi
FROM h LEFT JOIN y b ON b.frente = h.frente AND b.kpi = h.kpi AND b.m = h.t_ + h.horizon - 12
"""

SIGNATURE_WORDS_SQL = r"""
WITH w AS (SELECT source, unnest(regexp_split_to_array(lower(text), '\s+')) AS word FROM documents),
c AS (SELECT source, word, count(*) AS n FROM w WHERE word <> '' GROUP BY 1, 2 HAVING count(*) > 50),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY n DESC, source) AS r FROM c) WHERE r = 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, source, n
FROM b ORDER BY n DESC, word LIMIT 20
"""
