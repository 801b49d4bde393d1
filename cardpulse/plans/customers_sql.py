"""Reference SQL (DuckDB dialect) of the customer, contact and band reports, at their default parameters."""

from cardpulse.plans.campaign import CAMPAIGN_END, CAMPAIGN_START
from cardpulse.plans.sql_common import CURRENT_TX_CTE, MEMBERS_CTE

WEEKLY_CUSTOMER_FLOW_SQL = f"""
WITH {CURRENT_TX_CTE},
w AS (SELECT DISTINCT brand, nr_cpf AS c, day - CAST(dayofweek(day) AS INTEGER) AS wk FROM tx),
cal AS (SELECT brand, CAST(unnest(generate_series(min(wk), max(wk), INTERVAL 7 DAY)) AS DATE) AS wk FROM w GROUP BY brand),
a AS (SELECT w.brand, w.wk, count(*) AS active, count(*) FILTER (f.first = w.wk) AS new, count(p.c) AS kept
      FROM w JOIN (SELECT brand, c, min(wk) AS first FROM w GROUP BY ALL) f USING (brand, c)
      LEFT JOIN w p ON p.brand = w.brand AND p.c = w.c AND p.wk = w.wk - 7 GROUP BY ALL),
l AS (SELECT w.brand, w.wk + 7 AS wk, count(*) AS lost FROM w LEFT JOIN w n ON n.brand = w.brand AND n.c = w.c AND n.wk = w.wk + 7
      WHERE n.c IS NULL GROUP BY ALL)
SELECT brand, wk AS week_start, year(wk) || '-' || lpad(CAST(CAST(floor((dayofyear(wk) + 6) / 7) AS INTEGER) AS VARCHAR), 2, '0') AS week,
       coalesce(active, 0) AS active, coalesce(new, 0) AS new, coalesce(kept, 0) AS kept,
       coalesce(active - new - kept, 0) AS returned, coalesce(lost, 0) AS lost
FROM cal LEFT JOIN a USING (brand, wk) LEFT JOIN l USING (brand, wk)
"""

ACQUISITION_COHORT_VALUE_SQL = f"""
WITH {CURRENT_TX_CTE},
m AS (SELECT nr_cpf AS c, CAST(date_trunc('month', day) AS DATE) AS month,
             sum(CASE WHEN vl_real IS NULL OR isnan(vl_real) THEN 0 ELSE vl_real END) AS v FROM tx GROUP BY ALL),
o AS (SELECT *, min(month) OVER (PARTITION BY c) AS cohort FROM m),
s AS (SELECT cohort, count(DISTINCT c) AS customers FROM o GROUP BY 1),
g AS (SELECT cohort, customers, unnest(range(0, datediff('month', cohort, (SELECT max(month) FROM m)) + 1)) AS k FROM s),
f AS (SELECT g.cohort, k, any_value(customers) AS customers, count(o.c) AS active, coalesce(sum(v), 0) AS value
      FROM g LEFT JOIN o ON o.cohort = g.cohort AND datediff('month', o.cohort, o.month) = k GROUP BY ALL)
SELECT cohort AS cohort_month, k AS months_since, customers, active, active / customers AS retention, value,
       sum(value) OVER (PARTITION BY cohort ORDER BY k) AS value_acum,
       sum(value) OVER (PARTITION BY cohort ORDER BY k) / customers AS value_per_customer FROM f
"""

DELINQUENCY_ROLL_RATES_SQL = """
WITH s AS (SELECT username AS c, date_trunc('month', dt_snapshot_date) AS month, dt_snapshot_date AS d, max(nr_days_past_due) AS n
           FROM delinquency_snapshots JOIN app_users ON id = id_customer GROUP BY ALL),
b AS (SELECT c, CAST(month AS DATE) AS month, CASE WHEN n > 10 THEN 'over 10' WHEN n > 5 THEN '6-10' ELSE 'up to 5' END AS band
      FROM s QUALIFY row_number() OVER (PARTITION BY c, month ORDER BY d DESC) = 1),
m AS (SELECT x.month, x.band AS band_from, y.band AS band_to, count(*) AS n
      FROM b x JOIN b y ON x.c = y.c AND y.month = x.month + INTERVAL 1 MONTH GROUP BY ALL),
bands AS (SELECT unnest(['up to 5', '6-10', 'over 10']) AS band)
SELECT t.month, f.band AS band_from, g.band AS band_to, coalesce(n, 0) AS customers,
       coalesce(n, 0) / nullif(sum(coalesce(n, 0)) OVER (PARTITION BY t.month, f.band), 0) AS share
FROM (SELECT DISTINCT month FROM m) t, bands f, bands g
LEFT JOIN m ON m.month = t.month AND m.band_from = f.band AND m.band_to = g.band
"""

NEAREST_DATE_MERGE_SQL = f"""
WITH {CURRENT_TX_CTE},
d AS (SELECT nr_cpf AS cpf, day, sum(vl_real) AS spending FROM tx GROUP BY ALL),
s AS (SELECT row_number() OVER () AS r, s.*, username AS cpf FROM delinquency_snapshots s LEFT JOIN app_users ON id = id_customer)
SELECT id_customer, dt_snapshot_date, nr_days_past_due, s.cpf, day AS purchase_day, day - dt_snapshot_date AS days_apart, spending
FROM s LEFT JOIN d ON d.cpf = s.cpf
QUALIFY row_number() OVER (PARTITION BY r ORDER BY abs(day - dt_snapshot_date), day) = 1
"""

CAMPAIGN_CONTAMINATION_SQL = r"""
WITH r AS (SELECT campaign_id, regexp_replace(cpf, '^\s+|\s+$', '', 'g') AS c, lower(trim(grupo)) AS grupo, dt_start, dt_end FROM campaign_lists),
span AS (SELECT campaign_id, min(dt_start) AS a, max(dt_end) AS b FROM r GROUP BY 1),
m AS (SELECT DISTINCT campaign_id, lpad(c, 11, '0') AS cpf, grupo, a, b FROM r JOIN span USING (campaign_id)
      WHERE regexp_matches(c, '^[0-9]{1,11}$') AND grupo IN ('alvo', 'controle'))
SELECT m.campaign_id, m.grupo, count(DISTINCT m.cpf) AS members, count(DISTINCT CASE WHEN o.cpf IS NOT NULL THEN m.cpf END) AS reached,
       count(DISTINCT CASE WHEN o.cpf IS NOT NULL THEN m.cpf END) / count(DISTINCT m.cpf) AS reached_share,
       count(DISTINCT o.campaign_id) AS other_campaigns
FROM m LEFT JOIN m o ON o.cpf = m.cpf AND o.grupo = 'alvo' AND o.campaign_id <> m.campaign_id AND m.a <= o.b AND o.a <= m.b
GROUP BY ALL
"""

CAMPAIGN_CONTACT_LIST_SQL = rf"""
WITH {MEMBERS_CTE},
acc AS (SELECT cpf, dt_account_created, email, trim(regexp_replace(nm_customer, '\s+', ' ', 'g')) AS nm_customer,
               lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS address FROM customer_accounts),
latest AS (SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY cpf ORDER BY dt_account_created DESC, email DESC NULLS LAST) = 1),
outs AS (SELECT cpf FROM contact_optouts WHERE lower(trim(ds_channel)) IN ('email', 'todos')
         QUALIFY row_number() OVER (PARTITION BY cpf ORDER BY dt_request DESC, fl_optout DESC) = 1 AND fl_optout)
SELECT min(cpf) AS cpf, arg_min(nm_customer, cpf) AS nm_customer, address AS email FROM mem JOIN latest USING (cpf)
WHERE cpf NOT IN (SELECT cpf FROM mem WHERE grupo = 'controle') AND regexp_matches(address, '^[^@\s]+@[^@\s]+$')
  AND address NOT IN (SELECT address FROM acc WHERE cpf IN (SELECT cpf FROM outs) AND address IS NOT NULL)
GROUP BY address
"""

CAMPAIGN_BAND_SHIFT_SQL = f"""
WITH {CURRENT_TX_CTE}, {MEMBERS_CTE},
p AS (SELECT cpf, grupo, period, count(DISTINCT id_transaction) AS n, sum(vl_real) AS s
      FROM mem, (SELECT unnest([0, 1]) AS period)
      LEFT JOIN tx ON nr_cpf = cpf AND day BETWEEN DATE '{CAMPAIGN_START}' - CASE WHEN period = 0 THEN 15 ELSE 0 END
                                       AND CASE WHEN period = 0 THEN DATE '{CAMPAIGN_START}' - 1 ELSE DATE '{CAMPAIGN_END}' END
      GROUP BY ALL),
b AS (SELECT grupo, period, 'frequency' AS band_type, CASE WHEN n = 0 THEN 'none' WHEN n > 5 THEN '>5' ELSE CAST(n AS VARCHAR) END AS band FROM p
      UNION ALL SELECT grupo, period, 'spend', CASE WHEN s < 300 THEN '<300' WHEN s < 600 THEN '300-600' WHEN s < 1000 THEN '600-1000'
                                                    WHEN s < 1500 THEN '1000-1500' WHEN s >= 1500 THEN '>=1500' ELSE 'none' END FROM p),
c AS (SELECT grupo, band_type, band, count(*) FILTER (period = 0) AS members_before, count(*) FILTER (period = 1) AS members_during
      FROM b GROUP BY ALL)
SELECT *, members_before / sum(members_before) OVER w AS share_before, members_during / sum(members_during) OVER w AS share_during
FROM c WINDOW w AS (PARTITION BY grupo, band_type)
"""

PROFILE_CROSSTAB_SQL = f"""
WITH {CURRENT_TX_CTE}, {MEMBERS_CTE},
prop AS (SELECT cd_cpf AS cpf, ds_schooling, ds_marital_status AS s, trim(replace(upper(ds_occupation), '(A)', '')) AS job FROM proposals
         QUALIFY row_number() OVER (PARTITION BY cd_cpf ORDER BY dt_created_proposal DESC, dt_created_user DESC) = 1),
top AS (SELECT nr_cpf AS cpf, ds_mcc FROM tx WHERE ds_mcc IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY cpf ORDER BY count(DISTINCT id_transaction) DESC, ds_mcc) = 1),
j AS (SELECT grupo, ds_schooling, CASE WHEN s = 'SINGLE' THEN 'Solteiro' WHEN s IN ('DIVORCED', 'SEPARATE') THEN 'Divorciado'
             WHEN s = 'MARRIED' THEN 'Casado' WHEN s = 'WIDOWER' THEN 'Viuvo' ELSE 'Outros' END AS m, job, ds_mcc
      FROM mem LEFT JOIN prop USING (cpf) LEFT JOIN top USING (cpf)),
v AS (SELECT grupo, 'escolaridade' AS dimension, ds_schooling AS value FROM j UNION ALL SELECT grupo, 'estado_civil', m FROM j
      UNION ALL SELECT grupo, 'profissao', job FROM j UNION ALL SELECT grupo, 'top_mcc', ds_mcc FROM j),
c AS (SELECT dimension, value, false AS is_total, count(*) FILTER (grupo = 'alvo') AS a, count(*) FILTER (grupo = 'controle') AS b,
             count(*) AS t FROM v GROUP BY ALL
      UNION ALL SELECT dimension, NULL, true, count(*) FILTER (grupo = 'alvo'), count(*) FILTER (grupo = 'controle'), count(*) FROM v GROUP BY ALL)
SELECT dimension, value, is_total, a AS n_alvo, b AS n_controle, t AS n_total, a / nullif(max(a) OVER w, 0) AS share_alvo,
       b / nullif(max(b) OVER w, 0) AS share_controle, t / max(t) OVER w AS share_total
FROM c WINDOW w AS (PARTITION BY dimension)
"""

PROPOSAL_ANSWER_AGREEMENT_SQL = """
WITH g AS (
  SELECT DISTINCT cd_cpf, dt_created_proposal AS p, dt_created_user AS u, unnest(['genero', 'profissao', 'escolaridade', 'estado_civil', 'estado']) AS attribute,
         unnest([CASE WHEN ds_gender IN ('F', 'FEMALE') THEN 'FEMALE' WHEN ds_gender IN ('M', 'MALE') THEN 'MALE' END,
                 trim(replace(upper(ds_occupation), '(A)', '')), ds_schooling, ds_marital_status, ds_state_abbreviation]) AS answer
  FROM proposals),
o AS (SELECT attribute, answer AS l, lead(answer) OVER w AS b, row_number() OVER w AS r FROM g WHERE answer IS NOT NULL
      WINDOW w AS (PARTITION BY attribute, cd_cpf ORDER BY p DESC, u DESC, answer DESC)),
x AS (SELECT * FROM o WHERE r = 1 AND b IS NOT NULL),
e AS (SELECT attribute, sum(CAST(l.n AS DOUBLE) * b.n) AS s FROM (SELECT attribute, l AS v, count(*) AS n FROM x GROUP BY ALL) l
      JOIN (SELECT attribute, b AS v, count(*) AS n FROM x GROUP BY ALL) b USING (attribute, v) GROUP BY 1),
t AS (SELECT attribute, count(*) AS n, avg(CASE WHEN l = b THEN 1.0 ELSE 0 END) AS a FROM x GROUP BY 1)
SELECT attribute, coalesce(n, 0) AS customers, a AS agreement, coalesce(s, 0) / (n * n) AS expected,
       (a - coalesce(s, 0) / (n * n)) / nullif(1 - coalesce(s, 0) / (n * n), 0) AS kappa
FROM (SELECT DISTINCT attribute FROM g) LEFT JOIN t USING (attribute) LEFT JOIN e USING (attribute)
"""

COLUMN_CONDITION_FLAGS_SQL = """
WITH r AS (SELECT id_transaction, dt_carga, vl_real, vl_limite_disp, CASE WHEN NOT isnan(vl_real) THEN vl_real END AS v,
                  CASE WHEN NOT isnan(vl_limite_disp) THEN vl_limite_disp END AS l FROM auth_brand_a),
u AS (SELECT *, v / nullif(v + l, 0) AS used FROM r)
SELECT id_transaction, dt_carga, vl_real, vl_limite_disp, used,
       CASE WHEN used = 1 THEN 'Full' WHEN used = 0 THEN 'Empty' WHEN used > 0 AND used < 1 THEN 'Partial' ELSE 'Undefined' END AS limit_use,
       CASE WHEN v < 300 THEN '<300' WHEN v < 600 THEN '300-600' WHEN v < 1000 THEN '600-1000' WHEN v < 1500 THEN '1000-1500'
            WHEN v >= 1500 THEN '>=1500' ELSE 'none' END AS spend_band,
       CASE WHEN l < 100 THEN '<100' WHEN l < 300 THEN '100-300' WHEN l < 600 THEN '300-600' WHEN l < 1000 THEN '600-1000'
            WHEN l < 1500 THEN '1000-1500' WHEN l >= 1500 THEN '>=1500' ELSE 'no info' END AS limit_band
FROM u
"""
