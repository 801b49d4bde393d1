"""Reference SQL (DuckDB): the streaming tables equal these batch results over the same feeds."""

from cardpulse.plans.sql_common import CURRENT_TX_CTE

STREAMING_TRANSACTION_UPSERT_SQL = f"""
WITH {CURRENT_TX_CTE}
SELECT brand, id_transaction, nr_cpf, conta_cartao, dt_autorizacao, dt_carga, vl_real, vl_limite_disp, is_valid
FROM cur
"""

STREAMING_DAILY_SPEND_SQL = f"""
WITH {CURRENT_TX_CTE}
SELECT brand, day AS dia, count(DISTINCT id_transaction) AS transacoes, sum(vl_real) AS spending,
       count(DISTINCT nr_cpf) AS clientes
FROM tx GROUP BY 1, 2
"""
