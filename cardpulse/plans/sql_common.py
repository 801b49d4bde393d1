"""Reference SQL fragments (DuckDB dialect) shared by the per-query reference SQL.

The tables are registered as views under their own names. These fragments
restate the curated-transaction and member-cleaning rules in plain SQL so a
query's result can be checked independently of its Spark plan.
"""

CURRENT_TX_CTE = """
raw_auth AS (
  SELECT 'A' AS brand, id_transaction, nr_cpf, id_conta AS conta_cartao, dt_autorizacao, dt_carga,
         vl_real, vl_limite_disp, ds_mcc, ds_nome_estabelecimento,
         coalesce(NOT is_saque AND NOT is_cancelada AND NOT is_recarga AND fl_limite_utilizado = 'C'
                  AND ds_customer = 'alfa', false) AS is_valid
  FROM auth_brand_a
  UNION ALL
  SELECT 'B', id_transaction, nr_cpf, id_conta, dt_autorizacao, dt_carga, vl_real, vl_limite_disp, ds_mcc,
         ds_nome_estabelecimento,
         coalesce(ds_transacao = 'credito' AND ds_status_compra = 'aprovada' AND cd_retorno = '00'
                  AND ds_customer = 'beta' AND ds_mcc IS NOT NULL AND ds_mcc <> 'TRANSACOES WEBSERVICE', false)
  FROM auth_brand_b
),
cur AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY brand, id_transaction ORDER BY dt_carga DESC) AS rn_
    FROM raw_auth
    WHERE id_transaction IS NOT NULL AND nr_cpf IS NOT NULL AND dt_autorizacao IS NOT NULL)
  WHERE rn_ = 1
),
tx AS (SELECT *, CAST(dt_autorizacao AS DATE) AS day FROM cur WHERE is_valid)
"""

MEMBERS_CTE = r"""
mem_raw AS (
  SELECT regexp_replace(cpf, '^\s+|\s+$', '', 'g') AS c,
         lower(regexp_replace(grupo, '^\s+|\s+$', '', 'g')) AS g, conta_cartao
  FROM campaign_members
),
mem AS (
  SELECT DISTINCT lpad(c, 11, '0') AS cpf, g AS grupo
  FROM mem_raw WHERE regexp_matches(c, '^[0-9]{1,11}$') AND g IN ('alvo', 'controle')
)
"""


def conversion_cte(start: str, end: str) -> str:
    return f"""
conv AS (
  SELECT m.cpf, m.grupo, CAST(CASE WHEN a.cpf IS NULL THEN 0 ELSE 1 END AS INTEGER) AS converteu,
         CAST(coalesce(a.n, 0) AS BIGINT) AS transacoes, coalesce(a.s, 0.0) AS spending, a.conta AS conta_cartao
  FROM mem m LEFT JOIN (
    SELECT nr_cpf AS cpf, count(DISTINCT id_transaction) AS n, sum(vl_real) AS s, max(conta_cartao) AS conta
    FROM tx WHERE day BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY 1) a ON a.cpf = m.cpf
)
"""
