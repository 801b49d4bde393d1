"""Reference SQL (DuckDB) for the campaign jobs, at their default parameters."""

from cardpulse.plans.campaign import CAMPAIGN_END as _E
from cardpulse.plans.campaign import CAMPAIGN_START as _S
from cardpulse.plans.sql_common import CURRENT_TX_CTE, MEMBERS_CTE, conversion_cte

LOAD_AUTHORIZATIONS_SQL = f"""
WITH {CURRENT_TX_CTE}
SELECT brand, id_transaction, nr_cpf, conta_cartao, dt_autorizacao, dt_carga, CAST(dt_autorizacao AS DATE) AS day,
       vl_real, vl_limite_disp, ds_mcc, is_valid
FROM cur
"""

DAILY_SPEND_SQL = f"""
WITH {CURRENT_TX_CTE}
SELECT brand AS origem_trans, nr_cpf AS cpf, conta_cartao, day AS dia,
       count(DISTINCT id_transaction) AS transacoes, sum(vl_real) AS spending
FROM tx GROUP BY 1, 2, 3, 4
"""

LOAD_CAMPAIGN_MEMBERS_SQL = f"""
WITH {MEMBERS_CTE},
clean AS (
  SELECT DISTINCT lpad(c, 11, '0') AS cpf, conta_cartao, g AS grupo
  FROM mem_raw WHERE regexp_matches(c, '^[0-9]{{1,11}}$') AND g IN ('alvo', 'controle')
)
SELECT cpf, conta_cartao, grupo,
       count(DISTINCT grupo) OVER (PARTITION BY cpf) > 1 AS in_both_groups
FROM clean
"""

CAMPAIGN_CONVERSION_SQL = f"""
WITH {CURRENT_TX_CTE}, {MEMBERS_CTE}, {conversion_cte(_S, _E)}
SELECT * FROM conv
"""

EXPORT_CAMPAIGN_FILE_SQL = f"""
WITH {CURRENT_TX_CTE}, {MEMBERS_CTE}, {conversion_cte(_S, _E)}
SELECT cpf, grupo, CAST(converteu AS VARCHAR) AS converteu, CAST(transacoes AS VARCHAR) AS transacoes,
       regexp_replace(CAST(CAST(spending AS DECIMAL(38, 10)) AS VARCHAR), '(\\.[0-9]*?[0-9])0+$', '\\1')
         AS spending, conta_cartao
FROM conv
"""

CAMPAIGN_DAILY_CURVE_SQL = f"""
WITH {CURRENT_TX_CTE}, {MEMBERS_CTE},
md AS (
  SELECT t.nr_cpf AS cpf, m.grupo, t.day, count(DISTINCT t.id_transaction) AS n, sum(t.vl_real) AS s
  FROM tx t JOIN mem m ON m.cpf = t.nr_cpf
  WHERE t.day BETWEEN DATE '{_S}' AND DATE '{_E}'
  GROUP BY 1, 2, 3
),
grid AS (
  SELECT CAST(d AS DATE) AS dia, g AS grupo
  FROM range(DATE '{_S}', DATE '{_E}' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d), (VALUES ('alvo'), ('controle')) v(g)
),
daily AS (SELECT day AS dia, grupo, count(*) AS clientes, sum(n) AS transacoes, sum(s) AS spending
          FROM md GROUP BY 1, 2),
firsts AS (SELECT dia, grupo, count(*) AS novos FROM (SELECT cpf, grupo, min(day) AS dia FROM md GROUP BY 1, 2)
           GROUP BY 1, 2)
SELECT g.dia, g.grupo, CAST(coalesce(d.clientes, 0) AS BIGINT) AS clientes,
       CAST(coalesce(d.transacoes, 0) AS BIGINT) AS transacoes, coalesce(d.spending, 0.0) AS spending,
       CAST(sum(coalesce(f.novos, 0)) OVER (PARTITION BY g.grupo ORDER BY g.dia) AS BIGINT) AS clientes_acum,
       sum(coalesce(d.spending, 0.0)) OVER (PARTITION BY g.grupo ORDER BY g.dia) AS spending_acum
FROM grid g LEFT JOIN daily d ON d.dia = g.dia AND d.grupo = g.grupo
LEFT JOIN firsts f ON f.dia = g.dia AND f.grupo = g.grupo
"""

CAMPAIGN_FIRST_PURCHASE_SQL = f"""
WITH {CURRENT_TX_CTE}, {MEMBERS_CTE},
pm AS (
  SELECT m.cpf, m.grupo, min(t.day) AS first_day, sum(t.vl_real) AS s, count(DISTINCT t.id_transaction) AS n
  FROM tx t JOIN mem m ON m.cpf = t.nr_cpf
  WHERE t.day BETWEEN DATE '{_S}' AND DATE '{_E}'
  GROUP BY 1, 2
),
g AS (SELECT first_day, grupo, count(*) AS novos_clientes, sum(s) AS spending_periodo,
             CAST(sum(n) AS BIGINT) AS transacoes_periodo FROM pm GROUP BY 1, 2)
SELECT *, CAST(sum(novos_clientes) OVER (PARTITION BY grupo ORDER BY first_day) AS BIGINT) AS novos_acum FROM g
"""

CAMPAIGN_PRIOR_BANDS_SQL = f"""
WITH {CURRENT_TX_CTE}, {MEMBERS_CTE}, {conversion_cte(_S, _E)},
lb AS (SELECT * FROM tx WHERE day >= DATE '{_S}' - INTERVAL 15 DAY AND day < DATE '{_S}'),
act AS (SELECT nr_cpf AS cpf, count(DISTINCT id_transaction) AS freq, sum(vl_real) AS spend FROM lb GROUP BY 1),
lim AS (SELECT nr_cpf AS cpf, quantile_cont(vl_limite_disp, 0.5) AS lim FROM lb
        WHERE brand = 'A' AND vl_limite_disp IS NOT NULL GROUP BY 1),
m AS (
  SELECT c.grupo, c.converteu,
    CASE WHEN a.freq BETWEEN 1 AND 5 THEN CAST(a.freq AS VARCHAR) WHEN a.freq > 5 THEN '>5' ELSE 'none' END AS fb,
    CASE WHEN a.spend < 300 THEN '<300' WHEN a.spend < 600 THEN '300-600' WHEN a.spend < 1000 THEN '600-1000'
         WHEN a.spend < 1500 THEN '1000-1500' WHEN a.spend >= 1500 THEN '>=1500' ELSE 'none' END AS sb,
    CASE WHEN l.lim < 100 THEN '<100' WHEN l.lim < 300 THEN '100-300' WHEN l.lim < 600 THEN '300-600'
         WHEN l.lim < 1000 THEN '600-1000' WHEN l.lim < 1500 THEN '1000-1500' WHEN l.lim >= 1500 THEN '>=1500'
         ELSE 'no info' END AS lb_
  FROM conv c LEFT JOIN act a ON a.cpf = c.cpf LEFT JOIN lim l ON l.cpf = c.cpf
),
u AS (
  SELECT grupo, converteu, 'frequency' AS band_type, fb AS band FROM m
  UNION ALL SELECT grupo, converteu, 'spend', sb FROM m
  UNION ALL SELECT grupo, converteu, 'limit', lb_ FROM m
)
SELECT grupo, band_type, band, count(*) AS members, CAST(sum(converteu) AS BIGINT) AS converted,
       sum(converteu) / count(*) AS conversion_rate
FROM u GROUP BY 1, 2, 3
"""

CAMPAIGN_RECENCY_CONVERSION_SQL = f"""
WITH {CURRENT_TX_CTE}, {MEMBERS_CTE}, {conversion_cte(_S, _E)},
last_ AS (SELECT nr_cpf AS cpf, max(day) AS last_day FROM tx WHERE day < DATE '{_S}' GROUP BY 1),
m AS (
  SELECT c.grupo, c.converteu, date_diff('day', l.last_day, DATE '{_S}') AS r FROM conv c
  LEFT JOIN last_ l ON l.cpf = c.cpf
),
b AS (
  SELECT grupo, converteu,
    CASE WHEN r < 30 THEN '0-29' WHEN r < 60 THEN '30-59' WHEN r < 90 THEN '60-89' WHEN r < 120 THEN '90-119'
         WHEN r < 149 THEN '120-148' WHEN r < 179 THEN '149-178' WHEN r < 209 THEN '179-208'
         WHEN r < 239 THEN '209-238' WHEN r < 269 THEN '239-268' WHEN r < 299 THEN '269-298'
         WHEN r < 329 THEN '299-328' WHEN r < 364 THEN '329-363' WHEN r < 7200 THEN '364-7199'
         ELSE 'no transaction' END AS recency_band
  FROM m
)
SELECT grupo, recency_band, count(*) AS members, CAST(sum(converteu) AS BIGINT) AS converted,
       sum(converteu) / count(*) AS conversion_rate
FROM b GROUP BY 1, 2
"""

CAMPAIGN_DELINQUENCY_SPLIT_SQL = f"""
WITH {CURRENT_TX_CTE}, {MEMBERS_CTE}, {conversion_cte(_S, _E)},
s AS (
  SELECT u.username AS cpf, d.dt_snapshot_date, d.nr_days_past_due
  FROM delinquency_snapshots d JOIN app_users u ON u.id = d.id_customer
  WHERE d.dt_snapshot_date < DATE '{_S}'
),
latest AS (
  SELECT cpf, nr_days_past_due FROM (
    SELECT *, row_number() OVER (PARTITION BY cpf ORDER BY dt_snapshot_date DESC, nr_days_past_due DESC NULLS LAST) rn
    FROM s) WHERE rn = 1
)
SELECT c.grupo, c.converteu,
       CASE WHEN l.nr_days_past_due > 10 THEN 'over 10' WHEN l.nr_days_past_due > 5 THEN '6-10'
            ELSE 'up to 5' END AS delay_band,
       count(*) AS members
FROM conv c LEFT JOIN latest l ON l.cpf = c.cpf
GROUP BY 1, 2, 3
"""

UPLIFT_BY_DECILE_SQL = f"""
WITH {CURRENT_TX_CTE}, {MEMBERS_CTE}, {conversion_cte(_S, _E)},
prior AS (SELECT nr_cpf AS cpf, sum(vl_real) AS score FROM tx
          WHERE day >= DATE '{_S}' - INTERVAL 90 DAY AND day < DATE '{_S}' GROUP BY 1),
m AS (SELECT c.*, coalesce(p.score, 0.0) AS score, CASE WHEN c.grupo = 'alvo' THEN 1 ELSE 0 END AS t
      FROM conv c LEFT JOIN prior p ON p.cpf = c.cpf),
st AS (SELECT count(*) AS n, avg(t) AS p FROM m),
r AS (SELECT m.*, st.n, st.p, row_number() OVER (ORDER BY score, cpf, grupo) AS rn FROM m, st),
z AS (SELECT *, converteu * (t / p - (1 - t) / (1 - p)) AS z,
             CAST(greatest(1, ceil((rn - 1) * 10.0 / nullif(n - 1, 0))) AS INTEGER) AS decile FROM r)
SELECT decile, count(*) AS members, CAST(sum(t) AS BIGINT) AS treated, avg(score) AS mean_score, avg(z) AS uplift,
       avg(CASE WHEN t = 1 THEN converteu END) - avg(CASE WHEN t = 0 THEN converteu END) AS observed_uplift
FROM z GROUP BY 1
"""
