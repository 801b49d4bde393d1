"""Reference SQL (DuckDB) for the profile jobs, at their default parameters."""

from cardpulse.plans.campaign import CAMPAIGN_START as _S
from cardpulse.plans.profile import PROFILE_DIMS, REF_DATE, segment_sets
from cardpulse.plans.sql_common import CURRENT_TX_CTE, MEMBERS_CTE


def _history(ref: str) -> str:
    return f"""
hist AS (
  SELECT nr_cpf AS cpf,
    coalesce(sum(CASE WHEN day >= DATE '{ref}' - INTERVAL 90 DAY THEN vl_real END), 0.0) AS spending90,
    count(CASE WHEN day >= DATE '{ref}' - INTERVAL 90 DAY THEN 1 END) AS transacoes90,
    coalesce(sum(CASE WHEN day >= DATE '{ref}' - INTERVAL 360 DAY THEN vl_real END), 0.0) AS spending360,
    count(CASE WHEN day >= DATE '{ref}' - INTERVAL 360 DAY THEN 1 END) AS transacoes360,
    coalesce(sum(vl_real), 0.0) AS spending_hist, count(*) AS transacoes_hist,
    CAST(date_diff('day', max(day), DATE '{ref}') AS INTEGER) AS recencia
  FROM tx WHERE day < DATE '{ref}' GROUP BY 1
)
"""


def _demo(ref: str) -> str:
    return f"""
lp AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY cd_cpf ORDER BY dt_created_proposal DESC, dt_created_user DESC,
      ds_origin DESC NULLS LAST, dt_birth DESC NULLS LAST, ds_gender DESC NULLS LAST,
      ds_schooling DESC NULLS LAST, ds_occupation DESC NULLS LAST, ds_marital_status DESC NULLS LAST,
      ds_state_abbreviation DESC NULLS LAST, nm_locality DESC NULLS LAST, nr_zip_code DESC NULLS LAST,
      vl_renda_declarada DESC NULLS LAST) AS rn_
    FROM proposals) WHERE rn_ = 1
),
demo AS (
  SELECT cd_cpf AS cpf,
    CASE WHEN ds_gender IN ('F', 'FEMALE') THEN 'FEMALE' WHEN ds_gender IN ('M', 'MALE') THEN 'MALE' ELSE '' END
      AS genero,
    ds_state_abbreviation AS estado,
    CASE WHEN ds_state_abbreviation IN ('DF', 'GO', 'MS', 'MT') THEN 'CENTRO-OESTE'
         WHEN ds_state_abbreviation IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'NORDESTE'
         WHEN ds_state_abbreviation IN ('AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO') THEN 'NORTE'
         WHEN ds_state_abbreviation IN ('ES', 'MG', 'RJ', 'SP') THEN 'SUDESTE'
         WHEN ds_state_abbreviation IN ('PR', 'RS', 'SC') THEN 'SUL' ELSE 'Z-OUTROS' END AS regiao,
    CASE WHEN vl_renda_declarada <= 1000 THEN 'A' WHEN vl_renda_declarada <= 2000 THEN 'B'
         WHEN vl_renda_declarada <= 3000 THEN 'C' WHEN vl_renda_declarada <= 4000 THEN 'D'
         WHEN vl_renda_declarada <= 5000 THEN 'E' WHEN vl_renda_declarada > 5000 THEN 'F' END AS renda_band,
    CAST(round(date_diff('day', CAST(dt_created_user AS DATE), DATE '{ref}') / 30.5 / 12) AS INTEGER)
      AS idade_conta,
    CAST(CASE WHEN round(date_diff('day', dt_birth, DATE '{ref}') / 30.5 / 12 / 10) BETWEEN 2 AND 8
         THEN round(date_diff('day', dt_birth, DATE '{ref}') / 30.5 / 12 / 10) * 10 END AS INTEGER) AS faixa_idade
  FROM lp
)
"""


CUSTOMER_SPEND_WINDOWS_SQL = f"""
WITH {CURRENT_TX_CTE}, {_history(REF_DATE)}
SELECT cpf, spending90, transacoes90, spending360, transacoes360, spending_hist, transacoes_hist, recencia FROM hist
"""

TOP_MCC_PER_CUSTOMER_SQL = f"""
WITH {CURRENT_TX_CTE},
per AS (SELECT nr_cpf AS cpf, ds_mcc, count(DISTINCT id_transaction) AS transacoes FROM tx
        WHERE ds_mcc IS NOT NULL GROUP BY 1, 2)
SELECT cpf, ds_mcc, transacoes FROM (SELECT *, max(transacoes) OVER (PARTITION BY cpf) AS m_ FROM per)
WHERE transacoes = m_
"""

ENRICH_PROFILE_SQL = f"""
WITH {CURRENT_TX_CTE}, {_history(REF_DATE)}, {_demo(REF_DATE)}
SELECT d.cpf, genero, estado, regiao, renda_band, idade_conta, faixa_idade, h.recencia,
       coalesce(h.spending_hist, 0.0) AS spending_hist, coalesce(h.transacoes_hist, 0) AS transacoes_hist,
       coalesce(h.spending90, 0.0) AS spending90, coalesce(h.transacoes90, 0) AS transacoes90,
       coalesce(h.spending360, 0.0) AS spending360, coalesce(h.transacoes360, 0) AS transacoes360
FROM demo d LEFT JOIN hist h ON h.cpf = d.cpf
"""

ENRICH_CONTACT_SQL = r"""
WITH m AS (
  SELECT DISTINCT lpad(c, 11, '0') AS cpf FROM (
    SELECT regexp_replace(cpf, '^\s+|\s+$', '', 'g') AS c FROM campaign_members)
  WHERE regexp_matches(c, '^[0-9]{1,11}$')
),
a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cpf ORDER BY dt_account_created DESC, email DESC NULLS LAST,
                                 nm_customer DESC NULLS LAST, nr_phone DESC NULLS LAST) AS rn
    FROM customer_accounts) WHERE rn = 1
)
SELECT m.cpf,
  regexp_replace(regexp_replace(a.nm_customer, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS nm_customer,
  lower(regexp_replace(a.email, '^\s+|\s+$', '', 'g')) AS email,
  regexp_replace(a.nr_phone, '[^0-9]', '', 'g') AS nr_phone
FROM m LEFT JOIN a ON a.cpf = m.cpf
"""

_MP = f"""
WITH {MEMBERS_CTE}, {_demo(_S)},
mp AS (SELECT m.cpf, m.grupo, d.genero, d.regiao, d.renda_band, d.idade_conta, d.faixa_idade, d.estado
       FROM mem m LEFT JOIN demo d ON d.cpf = m.cpf)
"""

PROFILE_COUNTS_SQL = _MP + """
SELECT grupo, genero, regiao, renda_band, idade_conta, faixa_idade, estado, count(DISTINCT cpf) AS contagem
FROM mp GROUP BY ALL
"""

PROFILE_MARGINALS_SQL = _MP + ",\nu AS (" + "\n  UNION ALL ".join(
    f"SELECT '{d}' AS dimension, grupo, CAST({d} AS VARCHAR) AS value, cpf FROM mp" for d in PROFILE_DIMS) + """)
SELECT dimension, grupo, value, count(DISTINCT cpf) AS contagem,
       count(DISTINCT cpf) / sum(count(DISTINCT cpf)) OVER (PARTITION BY dimension, grupo) AS share
FROM u GROUP BY 1, 2, 3
"""


def _segment_select(dims) -> str:
    seg = " || ' - ' || ".join(f"coalesce(CAST({d} AS VARCHAR), '')" for d in dims)
    keys = ", ".join(dims)
    return (f"SELECT '{','.join(dims)}' AS dims_used, {seg} AS segment, count(*) AS n_seg, "
            f"count(CASE WHEN grupo = 'alvo' THEN 1 END) AS n_seg_group FROM mp GROUP BY {keys}")


SEGMENT_LIFT_REPORT_SQL = _MP + ",\nsegs AS (" + "\n  UNION ALL ".join(
    _segment_select(s) for s in segment_sets(PROFILE_DIMS)) + """),
tot AS (SELECT count(*) AS total, count(CASE WHEN grupo = 'alvo' THEN 1 END) AS n_group FROM mp)
SELECT dims_used, segment, n_seg, n_seg_group, n_group, total, n_seg_group / n_seg AS share_seg,
       n_group / total AS share_all, n_seg_group / n_seg - n_group / total AS diff
FROM segs, tot
WHERE abs(n_seg_group / n_seg - n_group / total) > 0.05 AND n_seg_group > 30
"""
