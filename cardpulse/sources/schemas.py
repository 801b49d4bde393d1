"""Declared schemas of the raw input tables.

Reading with a declared schema keeps a job's types stable when a file's own
schema drifts (a column typed differently in one load, a new column appended).
"""

from pyspark.sql import types as T

S, D, TS, DT, B, I, L = (T.StringType(), T.DoubleType(), T.TimestampNTZType(), T.DateType(),
                         T.BooleanType(), T.IntegerType(), T.LongType())


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AUTH_BRAND_A = _schema(
    ("id_transaction", S), ("nr_cpf", S), ("id_conta", S), ("dt_autorizacao", TS), ("dt_carga", TS),
    ("vl_real", D), ("vl_limite_disp", D), ("ds_mcc", S), ("ds_nome_estabelecimento", S),
    ("is_saque", B), ("is_cancelada", B), ("is_recarga", B), ("fl_limite_utilizado", S), ("ds_customer", S))

AUTH_BRAND_B = _schema(
    ("id_transaction", S), ("nr_cpf", S), ("id_conta", S), ("dt_autorizacao", TS), ("dt_carga", TS),
    ("vl_real", D), ("vl_limite_disp", D), ("ds_transacao", S), ("ds_status_compra", S), ("cd_retorno", S),
    ("ds_customer", S), ("ds_mcc", S), ("ds_nome_estabelecimento", S))

CAMPAIGN_MEMBERS = _schema(("cpf", S), ("conta_cartao", S), ("grupo", S))

PROPOSALS = _schema(
    ("cd_cpf", S), ("ds_origin", S), ("dt_birth", DT), ("dt_created_proposal", TS), ("ds_gender", S),
    ("ds_schooling", S), ("ds_occupation", S), ("ds_marital_status", S), ("ds_state_abbreviation", S),
    ("nm_locality", S), ("nr_zip_code", S), ("dt_created_user", TS), ("vl_renda_declarada", D))

CUSTOMER_ACCOUNTS = _schema(
    ("cpf", S), ("ds_origin", S), ("nm_customer", S), ("dt_account_created", TS), ("email", S), ("nr_phone", S))

APP_USERS = _schema(("id", S), ("username", S))

DELINQUENCY_SNAPSHOTS = _schema(("id_customer", S), ("dt_snapshot_date", DT), ("nr_days_past_due", I))

INVOICE_LINES = _schema(
    ("invoice_no", S), ("stock_code", S), ("description", S), ("quantity", I), ("invoice_date", TS),
    ("unit_price", D), ("customer_id", S), ("country", S))

PRODUCT_VIEWS = _schema(
    ("item_id", L), ("session_id", S), ("item_price", D), ("altura", D), ("capacidade_l", D), ("largura", D),
    ("peso", D), ("profundidade", D), ("tem_tampa", S), ("tempo_garantia", S), ("tipo_produto", S),
    ("marca", S), ("cor", S), ("tipo_wok", S), ("para_lava_loucas", S), ("interested", I))

COHORT_RETURNS = _schema(
    ("cd_cohort", S), ("ano", I), ("begin_date", DT), ("period_name", S), ("pay_method_name", S),
    ("pay_method_source", S), ("campaign_type", S), ("base_final", D), ("gasto", D), ("guv_m1_acum", D),
    ("guv_m6_acum", D), ("guv_m12_acum", D))

MOVIE_RATINGS = _schema(("user_id", L), ("movie_id", L), ("rating", D), ("rated_at", TS))

KPI_MONTHLY = _schema(
    ("frente", S), ("data_ref", DT), ("kpi_receita", D), ("kpi_clientes_ativos", D), ("kpi_ticket_medio", D),
    ("kpi_churn", D))

PAGES = _schema(("page_id", L), ("url", S), ("html", S))

DOCUMENTS = _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))

SCHEMAS = {
    "auth_brand_a": AUTH_BRAND_A,
    "auth_brand_b": AUTH_BRAND_B,
    "campaign_members": CAMPAIGN_MEMBERS,
    "proposals": PROPOSALS,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "app_users": APP_USERS,
    "delinquency_snapshots": DELINQUENCY_SNAPSHOTS,
    "invoice_lines": INVOICE_LINES,
    "product_views": PRODUCT_VIEWS,
    "cohort_returns": COHORT_RETURNS,
    "movie_ratings": MOVIE_RATINGS,
    "kpi_monthly": KPI_MONTHLY,
    "pages": PAGES,
    "documents": DOCUMENTS,
}
