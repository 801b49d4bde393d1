"""Reference SQL (DuckDB dialect) of the site traffic report."""

SITE_TRAFFIC_DAILY_SQL = """
WITH h AS (SELECT DISTINCT * FROM site_hits),
s AS (
  SELECT site_id, session_id, min(dt_hit) AS a, max(dt_hit) AS b, count(*) FILTER (hit_type = 'pageview') AS views,
         (list(page_path ORDER BY dt_hit, hit_id) FILTER (hit_type = 'pageview'))[1] AS landing,
         (list(source_medium ORDER BY dt_hit, hit_id))[1] AS source
  FROM h GROUP BY 1, 2),
kept AS (
  SELECT * FROM s WHERE NOT coalesce(contains(lower(landing), 'carrier/'), false)
                    AND coalesce(lower(source), '') <> 'afiliates / cpa'),
p AS (SELECT *, 'day' AS period, CAST(a AS DATE) AS period_start FROM kept
      UNION ALL SELECT *, 'year', CAST(date_trunc('year', a) AS DATE) FROM kept),
visitors AS (SELECT site_id, period, period_start, count(DISTINCT visitor_id) AS n
             FROM p JOIN h USING (site_id, session_id) GROUP BY ALL)
SELECT site_id, period, period_start, any_value(n) AS visitors, count(*) AS sessions, CAST(sum(views) AS BIGINT) AS pageviews,
       avg(epoch_us(b) - epoch_us(a)) / 1e6 AS avg_session_seconds
FROM p JOIN visitors USING (site_id, period, period_start) GROUP BY 1, 2, 3
"""
