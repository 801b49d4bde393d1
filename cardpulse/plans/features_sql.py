"""Reference SQL (DuckDB dialect) for the customer feature table."""

from cardpulse.plans.sql_common import CURRENT_TX_CTE


def _codes(name: str, column: str) -> str:
    return f"""{name} AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT {column} AS v FROM proposals WHERE {column} IS NOT NULL))"""


CUSTOMER_MONTH_FEATURES_SQL = f"""
WITH {CURRENT_TX_CTE},
months AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
h AS (SELECT month, nr_cpf AS cpf, coalesce(sum(vl_real) FILTER (day >= month - 90), 0.0) AS spending90,
        count(*) FILTER (day >= month - 90) AS transacoes90, coalesce(sum(vl_real), 0.0) AS spending_hist,
        count(*) AS transacoes_hist, CAST(month - max(day) AS INTEGER) AS recencia
      FROM tx JOIN months ON day < month GROUP BY month, nr_cpf),
act AS (SELECT DISTINCT CAST(date_trunc('month', day) AS DATE) AS month, nr_cpf AS cpf FROM tx),
late AS (SELECT month, username AS cpf, nr_days_past_due AS dpd FROM delinquency_snapshots
         JOIN app_users ON id = id_customer JOIN months ON dt_snapshot_date < month
         QUALIFY row_number() OVER (PARTITION BY month, username ORDER BY dt_snapshot_date DESC, dpd DESC NULLS LAST) = 1),
answers AS (SELECT cd_cpf AS cpf, dt_created_proposal AS p, dt_created_user AS u, max(vl_renda_declarada) AS renda,
              max(ds_schooling) AS e, max(ds_marital_status) AS c, max(ds_state_abbreviation) AS s
            FROM proposals GROUP BY 1, 2, 3),
last_answers AS (SELECT * FROM answers JOIN months ON p < month
                 QUALIFY row_number() OVER (PARTITION BY month, cpf ORDER BY p DESC, u DESC) = 1),
{_codes('schooling', 'ds_schooling')}, {_codes('marital', 'ds_marital_status')}, {_codes('states', 'ds_state_abbreviation')}
SELECT h.*, CAST(late.dpd AS INTEGER) AS days_past_due, a.renda, schooling.code AS escolaridade,
       marital.code AS estado_civil, states.code AS estado, CAST(act.cpf IS NOT NULL AS INTEGER) AS active
FROM h LEFT JOIN act USING (month, cpf) LEFT JOIN late USING (month, cpf) LEFT JOIN last_answers a USING (month, cpf)
LEFT JOIN schooling ON schooling.v = a.e LEFT JOIN marital ON marital.v = a.c LEFT JOIN states ON states.v = a.s
"""
