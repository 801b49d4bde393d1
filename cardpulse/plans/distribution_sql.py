"""Reference SQL (DuckDB) for the distribution reports, at their default parameters."""

from cardpulse.plans.distribution import PERIOD1, PERIOD2, PSI_NEW_MONTH, PSI_REF_MONTH
from cardpulse.plans.sql_common import CURRENT_TX_CTE

AMOUNT_HISTOGRAM_SQL = f"""
WITH {CURRENT_TX_CTE},
v AS (SELECT brand, vl_real FROM tx WHERE vl_real IS NOT NULL),
r AS (SELECT min(vl_real) AS lo, max(vl_real) AS hi, (max(vl_real) - min(vl_real)) / 50 AS w FROM v),
b AS (SELECT brand, CAST(CASE WHEN w = 0 THEN 1 ELSE least(floor((vl_real - lo) / w) + 1, 50) END AS INTEGER) AS bin
      FROM v, r),
c AS (SELECT brand, bin, count(*) AS n FROM b GROUP BY 1, 2),
grid AS (SELECT br AS brand, CAST(i AS INTEGER) AS bin, lo, w FROM r, (VALUES ('A'), ('B')) x(br), range(1, 51) t(i))
SELECT g.brand, g.bin, g.lo + (g.bin - 1) * g.w AS lo_edge, g.lo + g.bin * g.w AS hi_edge,
       coalesce(c.n, 0) AS n,
       coalesce(c.n, 0) / nullif(sum(coalesce(c.n, 0)) OVER (PARTITION BY g.brand), 0) AS share
FROM grid g LEFT JOIN c ON c.brand = g.brand AND c.bin = g.bin
"""

BOX_STATS_BY_MCC_SQL = f"""
WITH {CURRENT_TX_CTE},
v AS (SELECT ds_mcc, vl_real FROM tx WHERE brand = 'A' AND vl_real IS NOT NULL),
q AS (SELECT ds_mcc, count(*) AS n, quantile_cont(vl_real, 0.25) AS q1, quantile_cont(vl_real, 0.5) AS median,
             quantile_cont(vl_real, 0.75) AS q3 FROM v GROUP BY 1)
SELECT q.ds_mcc, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(CASE WHEN v.vl_real >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.vl_real END) AS lower_whisker,
       max(CASE WHEN v.vl_real <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.vl_real END) AS upper_whisker,
       count(CASE WHEN v.vl_real < q.q1 - 1.5 * (q.q3 - q.q1) OR v.vl_real > q.q3 + 1.5 * (q.q3 - q.q1)
             THEN 1 END) AS outliers
FROM q JOIN v ON v.ds_mcc IS NOT DISTINCT FROM q.ds_mcc
GROUP BY q.ds_mcc, q.n, q.q1, q.median, q.q3
"""

AMOUNT_OUTLIER_REPORT_SQL = """
WITH l AS (SELECT 'vl_real' AS column_name, vl_real AS x FROM auth_brand_a
           UNION ALL SELECT 'vl_limite_disp', vl_limite_disp FROM auth_brand_a),
q AS (SELECT column_name, count(x) AS non_null, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.75) AS p75
      FROM l GROUP BY 1)
SELECT q.column_name, q.non_null, q.p25, q.p75, q.p75 + 1.5 * (q.p75 - q.p25) AS fence,
       count(CASE WHEN l.x > q.p75 + 1.5 * (q.p75 - q.p25) THEN 1 END) AS outliers,
       round(count(CASE WHEN l.x > q.p75 + 1.5 * (q.p75 - q.p25) THEN 1 END) / q.non_null * 100, 2) AS outliers_pct
FROM q JOIN l ON l.column_name = q.column_name
GROUP BY q.column_name, q.non_null, q.p25, q.p75
"""

KERNEL_DENSITY_SQL = f"""
WITH {CURRENT_TX_CTE},
v AS (SELECT vl_real AS x FROM tx WHERE brand = 'A' AND vl_real IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi,
             1.06 * stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT CAST(j AS INTEGER) AS j, lo + (j - 1) * (hi - lo) / 199 AS grid, n, h FROM s, range(1, 201) t(j))
SELECT g.j, g.grid, sum(exp(-0.5 * pow((g.grid - v.x) / g.h, 2)) / sqrt(2 * pi())) / (g.n * g.h) AS density,
       g.h AS bandwidth
FROM g, v GROUP BY g.j, g.grid, g.n, g.h
"""

POPULATION_STABILITY_SQL = f"""
WITH {CURRENT_TX_CTE},
v AS (SELECT strftime(day, '%Y-%m') AS m, vl_real FROM tx WHERE brand = 'A' AND vl_real IS NOT NULL),
ref AS (SELECT vl_real FROM v WHERE m = '{PSI_REF_MONTH}'),
e AS (SELECT quantile_cont(vl_real, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS q FROM ref),
rb AS (SELECT vl_real, coalesce(
         (SELECT min(k) FROM range(1, 11) t(k) WHERE vl_real <= e.q[k]), 10) AS b FROM ref, e),
thr AS (SELECT b, max(vl_real) AS c FROM rb WHERE b <= 9 GROUP BY b),
both_ AS (SELECT m, vl_real, coalesce((SELECT min(b) FROM thr WHERE vl_real <= thr.c), 10) AS bin
          FROM v WHERE m IN ('{PSI_REF_MONTH}', '{PSI_NEW_MONTH}')),
tot AS (SELECT count(CASE WHEN m = '{PSI_REF_MONTH}' THEN 1 END) AS t1,
               count(CASE WHEN m = '{PSI_NEW_MONTH}' THEN 1 END) AS t2 FROM both_),
cnt AS (SELECT bin, count(CASE WHEN m = '{PSI_REF_MONTH}' THEN 1 END) AS n1,
               count(CASE WHEN m = '{PSI_NEW_MONTH}' THEN 1 END) AS n2 FROM both_ GROUP BY bin),
g AS (SELECT CAST(i AS INTEGER) AS bin, thr.c AS threshold, coalesce(cnt.n1, 0) / tot.t1 AS d1,
             coalesce(cnt.n2, 0) / tot.t2 AS d2
      FROM range(1, 11) r(i) CROSS JOIN tot LEFT JOIN thr ON thr.b = i LEFT JOIN cnt ON cnt.bin = i),
p AS (SELECT *, CASE WHEN d1 > 0 AND d2 > 0 THEN (d1 - d2) * ln(d1 / d2) END AS psi_part FROM g)
SELECT bin, threshold, d1, d2, psi_part, coalesce(sum(psi_part) OVER (), 0.0) AS psi,
       CASE WHEN coalesce(sum(psi_part) OVER (), 0.0) < 0.1 THEN 'none'
            WHEN coalesce(sum(psi_part) OVER (), 0.0) <= 0.25 THEN 'slight' ELSE 'significant' END AS verdict
FROM p
"""

MOVEMENT_SEGMENTS_SQL = f"""
WITH {CURRENT_TX_CTE},
ps AS (SELECT nr_cpf,
         coalesce(sum(CASE WHEN day BETWEEN DATE '{PERIOD1[0]}' AND DATE '{PERIOD1[1]}' THEN vl_real END), 0.0) AS b,
         coalesce(sum(CASE WHEN day BETWEEN DATE '{PERIOD2[0]}' AND DATE '{PERIOD2[1]}' THEN vl_real END), 0.0) AS a
       FROM tx WHERE day BETWEEN DATE '{PERIOD1[0]}' AND DATE '{PERIOD1[1]}'
                  OR day BETWEEN DATE '{PERIOD2[0]}' AND DATE '{PERIOD2[1]}'
       GROUP BY 1),
m AS (SELECT *, CASE WHEN b = 0 AND a > 0 THEN 'only_after' WHEN b > 0 AND a = 0 THEN 'only_before'
                     WHEN b > 0 AND a > 0 AND a >= b THEN 'increased' WHEN b > 0 AND a > 0 AND a < b THEN 'reduced'
                     ELSE 'none' END AS movement FROM ps)
SELECT movement, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share, sum(b) AS spend_before,
       sum(a) AS spend_after
FROM m GROUP BY 1
"""

QUANTILE_BINS_BY_GROUP_SQL = f"""
WITH {CURRENT_TX_CTE},
v AS (SELECT brand, id_transaction, ds_mcc, vl_real FROM tx WHERE vl_real IS NOT NULL AND NOT isnan(vl_real)),
e AS (SELECT ds_mcc, quantile_cont(vl_real, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]) AS q FROM v GROUP BY 1)
SELECT brand, id_transaction, v.ds_mcc, vl_real, k AS decile, q[k] AS lower_edge, q[k + 1] AS upper_edge
FROM v JOIN e ON v.ds_mcc IS NOT DISTINCT FROM e.ds_mcc,
     LATERAL (SELECT 1 + len(list_filter(q[2:10], lambda x: x < vl_real)) AS k)
"""
