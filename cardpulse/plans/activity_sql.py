"""Reference SQL (DuckDB) for the activity reports, at their default parameters."""

from cardpulse.plans.activity import MTD_START
from cardpulse.plans.sql_common import CURRENT_TX_CTE

_SNAPS = """
s AS (SELECT u.username AS cpf, d.dt_snapshot_date, d.nr_days_past_due
      FROM delinquency_snapshots d JOIN app_users u ON u.id = d.id_customer)
"""

LATEST_DELINQUENCY_SQL = f"""
WITH {_SNAPS},
m AS (SELECT cpf, max(dt_snapshot_date) AS md FROM s GROUP BY 1)
SELECT s.cpf, s.dt_snapshot_date, CAST(max(s.nr_days_past_due) AS INTEGER) AS nr_days_past_due,
       count(*) AS snapshots_that_day
FROM s JOIN m ON m.cpf = s.cpf AND s.dt_snapshot_date = m.md
GROUP BY 1, 2
"""

ASOF_DELINQUENCY_SQL = f"""
WITH {CURRENT_TX_CTE}, {_SNAPS},
a AS (SELECT id_transaction, nr_cpf, dt_autorizacao, vl_real, day FROM tx WHERE brand = 'A'),
sn AS (SELECT cpf AS nr_cpf, dt_snapshot_date, max(nr_days_past_due) AS dpd FROM s GROUP BY 1, 2)
SELECT a.id_transaction, a.nr_cpf, a.dt_autorizacao, a.vl_real, sn.dt_snapshot_date,
       CAST(sn.dpd AS INTEGER) AS nr_days_past_due
FROM a ASOF LEFT JOIN sn ON a.nr_cpf = sn.nr_cpf AND a.day >= sn.dt_snapshot_date
"""

PURCHASE_GAPS_SQL = f"""
WITH {CURRENT_TX_CTE},
d AS (SELECT DISTINCT nr_cpf AS cpf, day FROM tx)
SELECT cpf, day, lead(day) OVER (PARTITION BY cpf ORDER BY day) AS next_day,
       CAST(date_diff('day', day, lead(day) OVER (PARTITION BY cpf ORDER BY day)) AS INTEGER) AS days_to_next
FROM d
"""

MONTH_TO_DATE_CURVE_SQL = f"""
WITH {CURRENT_TX_CTE},
cal AS (SELECT DISTINCT CAST(dt_autorizacao AS DATE) AS dia FROM auth_brand_a
        WHERE dt_autorizacao IS NOT NULL AND CAST(dt_autorizacao AS DATE) >= DATE '{MTD_START}'),
grid AS (SELECT dia, b AS brand FROM cal, (VALUES ('A'), ('B')) v(b))
SELECT g.dia, g.brand, count(DISTINCT t.nr_cpf) AS clientes_mtd, coalesce(sum(t.vl_real), 0.0) AS spending_mtd
FROM grid g LEFT JOIN tx t ON t.brand = g.brand AND date_trunc('month', t.day) = date_trunc('month', g.dia)
                          AND t.day <= g.dia
GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (
  SELECT 'A' AS brand, dt_autorizacao, dt_carga FROM auth_brand_a
  UNION ALL SELECT 'B', dt_autorizacao, dt_carga FROM auth_brand_b
),
l AS (SELECT brand, CAST(dt_carga AS DATE) AS load_day,
             CAST(floor((epoch_us(dt_carga) - epoch_us(dt_autorizacao)) / 86400000000.0) AS INTEGER) AS lag_days
      FROM r)
SELECT brand, load_day, count(*) AS rows, count(CASE WHEN lag_days >= 1 THEN 1 END) AS late_rows,
       max(lag_days) AS max_lag_days
FROM l GROUP BY 1, 2
"""

MCC_MONTH_SHARE_SQL = f"""
WITH {CURRENT_TX_CTE},
t AS (SELECT ds_mcc, CAST(date_trunc('month', day) AS DATE) AS month, vl_real FROM tx),
cats AS (SELECT DISTINCT ds_mcc FROM t),
months AS (SELECT DISTINCT month FROM t),
sums AS (SELECT ds_mcc, month, sum(vl_real) AS s FROM t GROUP BY 1, 2),
grid AS (SELECT c.ds_mcc, m.month, coalesce(s.s, 0.0) AS spending
         FROM cats c CROSS JOIN months m
         LEFT JOIN sums s ON s.month = m.month AND s.ds_mcc IS NOT DISTINCT FROM c.ds_mcc)
SELECT ds_mcc, month, spending,
       spending * 100 / nullif(sum(spending) OVER (PARTITION BY month), 0) AS share_pct
FROM grid
"""

DAILY_SPEND_SERIES_SQL = f"""
WITH {CURRENT_TX_CTE},
a AS (SELECT day, sum(vl_real) AS s FROM tx WHERE brand = 'A' GROUP BY 1),
cal AS (SELECT CAST(d AS DATE) AS dia FROM (SELECT min(day) AS lo, max(day) AS hi FROM a),
        range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
d AS (SELECT c.dia, coalesce(a.s, 0.0) AS spending FROM cal c LEFT JOIN a ON a.day = c.dia)
SELECT dia, spending,
  CASE WHEN count(*) OVER (ORDER BY dia ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
       THEN avg(spending) OVER (ORDER BY dia ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS ma7,
  CASE WHEN count(*) OVER (ORDER BY dia ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30
       THEN sum(spending) OVER (ORDER BY dia ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS prev30,
  sum(spending) OVER (ORDER BY dia ROWS UNBOUNDED PRECEDING) AS running_total
FROM d
"""

TOP_MERCHANTS_SQL = f"""
WITH {CURRENT_TX_CTE},
m AS (SELECT ds_mcc, nr_cpf, id_transaction, vl_real,
        regexp_replace(regexp_replace(regexp_replace(upper(ds_nome_estabelecimento), '\\*PARC.*$', ''),
                       '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS merchant
      FROM tx WHERE ds_mcc IS NOT NULL AND ds_nome_estabelecimento IS NOT NULL),
g AS (SELECT ds_mcc, merchant, count(DISTINCT id_transaction) AS transacoes, sum(vl_real) AS spending,
             count(DISTINCT nr_cpf) AS clientes FROM m GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY ds_mcc ORDER BY spending DESC NULLS LAST, merchant)
                     AS INTEGER) AS rank FROM g)
SELECT ds_mcc, rank, merchant, transacoes, spending, clientes FROM r WHERE rank <= 20
"""

MERCHANT_WORD_COUNTS_SQL = """
WITH w AS (SELECT ds_mcc, unnest(regexp_split_to_array(lower(ds_nome_estabelecimento), '\\s+')) AS word
           FROM auth_brand_a WHERE ds_mcc IS NOT NULL AND ds_nome_estabelecimento IS NOT NULL)
SELECT ds_mcc, word, count(*) AS n FROM w WHERE word <> '' GROUP BY 1, 2
"""
