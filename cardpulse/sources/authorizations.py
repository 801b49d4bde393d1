"""Curated card-authorisation table built from the two brands' raw feeds.

Each feed delivers rows by load time (``dt_carga``). A transaction can arrive
twice (identical copy) or again later as a correction with a newer load time;
the latest load wins. Validity is decided on each version, so a correction that
cancels or denies a transaction makes its current version invalid.

Plan shape: both feeds are projected to one common layout, unioned, and reduced
with one aggregation keyed by ``(brand, id_transaction)``. Keys are almost unique,
so the shuffle is balanced even when one customer owns a large share of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardpulse.sources.tables import read_table

BRANDS = ("A", "B")
WEB_SERVICE_MCC = "TRANSACOES WEBSERVICE"

# Columns of one normalised authorisation row, in output order.
ROW_COLUMNS = ("brand", "id_transaction", "nr_cpf", "conta_cartao", "dt_autorizacao", "dt_carga",
               "vl_real", "vl_limite_disp", "ds_mcc", "ds_nome_estabelecimento", "is_valid")

CURATED_COLUMNS = ("brand", "id_transaction", "nr_cpf", "conta_cartao", "dt_autorizacao", "dt_carga", "day",
                   "vl_real", "vl_limite_disp", "ds_mcc", "is_valid")

CURATED_SCHEMA = T.StructType([
    T.StructField("brand", T.StringType()), T.StructField("id_transaction", T.StringType()),
    T.StructField("nr_cpf", T.StringType()), T.StructField("conta_cartao", T.StringType()),
    T.StructField("dt_autorizacao", T.TimestampNTZType()), T.StructField("dt_carga", T.TimestampNTZType()),
    T.StructField("vl_real", T.DoubleType()), T.StructField("vl_limite_disp", T.DoubleType()),
    T.StructField("ds_mcc", T.StringType()), T.StructField("is_valid", T.BooleanType()),
    T.StructField("day", T.DateType())])


def _all_true(*conds: Column) -> Column:
    """AND of the conditions where a null anywhere makes the result false."""
    expr = conds[0]
    for c in conds[1:]:
        expr = expr & c
    return F.coalesce(expr, F.lit(False))


def valid_brand_a() -> Column:
    """Brand A purchase rule: no withdrawal, cancellation or top-up; credit limit; own customer."""
    return _all_true(~F.col("is_saque"), ~F.col("is_cancelada"), ~F.col("is_recarga"),
                     F.col("fl_limite_utilizado") == "C", F.col("ds_customer") == "alfa")


def valid_brand_b() -> Column:
    """Brand B purchase rule: approved credit with return code 00, own customer, not web service."""
    return _all_true(F.col("ds_transacao") == "credito", F.col("ds_status_compra") == "aprovada",
                     F.col("cd_retorno") == "00", F.col("ds_customer") == "beta",
                     F.col("ds_mcc").isNotNull(), F.col("ds_mcc") != WEB_SERVICE_MCC)


def _normalise(df: DataFrame, brand: str, valid: Column) -> DataFrame:
    return df.select(
        F.lit(brand).alias("brand"), "id_transaction", "nr_cpf", F.col("id_conta").alias("conta_cartao"),
        "dt_autorizacao", "dt_carga", "vl_real", "vl_limite_disp", "ds_mcc", "ds_nome_estabelecimento",
        valid.alias("is_valid"))


def normalise_brand_a(raw: DataFrame) -> DataFrame:
    return _normalise(raw, "A", valid_brand_a())


def normalise_brand_b(raw: DataFrame) -> DataFrame:
    return _normalise(raw, "B", valid_brand_b())


def raw_rows(spark: SparkSession, root: str, brands: Sequence[str] = BRANDS) -> DataFrame:
    """Every delivered row of the chosen feeds in the common layout (copies included)."""
    parts = []
    if "A" in brands:
        parts.append(normalise_brand_a(read_table(spark, root, "auth_brand_a")))
    if "B" in brands:
        parts.append(normalise_brand_b(read_table(spark, root, "auth_brand_b")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def usable() -> Column:
    """Rows that identify a transaction: id, customer and event time present."""
    return (F.col("id_transaction").isNotNull() & F.col("nr_cpf").isNotNull()
            & F.col("dt_autorizacao").isNotNull())


def quarantine_reason() -> Column:
    return (F.when(F.col("id_transaction").isNull(), F.lit("missing id_transaction"))
            .when(F.col("nr_cpf").isNull(), F.lit("missing nr_cpf"))
            .when(F.col("dt_autorizacao").isNull(), F.lit("missing dt_autorizacao")))


def quarantined(rows: DataFrame) -> DataFrame:
    """Rows set aside because they cannot be keyed, with the reason."""
    return rows.filter(~usable()).withColumn("reason", quarantine_reason())


def latest_versions(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per (brand, id_transaction): the version with the greatest ``dt_carga``.

    Rows of one transaction loaded at the same instant are copies of each
    other, so each column can be taken on its own as its value at the latest
    load (``max_by``). Every column is its own aggregate, and a query that uses a
    few columns makes Catalyst drop the other aggregates and their columns from
    the Parquet scan.

    Rows are dealt out by key before they are aggregated. Few share a key, so
    aggregating first would sort whole input splits, and spill them, to save nothing.
    ``partitions`` is for inputs whose size is known; by default the session decides.
    """
    keys = ["brand", "id_transaction"]
    payload = [c for c in rows.columns if c not in ("brand", "id_transaction", "dt_carga")]
    dealt = rows.repartition(partitions, *keys) if partitions else rows.repartition(*keys)
    agg = dealt.groupBy(*keys).agg(
        F.max("dt_carga").alias("dt_carga"), *[F.max_by(c, "dt_carga").alias(c) for c in payload])
    return agg.select("brand", "id_transaction", "dt_carga", *payload)


def current_transactions(spark: SparkSession, root: str, brands: Sequence[str] = BRANDS,
                         with_merchant: bool = False) -> DataFrame:
    """Current version of every usable transaction, with ``day`` and ``is_valid``."""
    rows = raw_rows(spark, root, brands).filter(usable())
    if not with_merchant:
        rows = rows.drop("ds_nome_estabelecimento")
    cur = latest_versions(rows)
    return cur.withColumn("day", F.to_date("dt_autorizacao"))


def valid_transactions(spark: SparkSession, root: str, brands: Sequence[str] = BRANDS,
                       with_merchant: bool = False) -> DataFrame:
    """Current versions that pass their brand's purchase rule."""
    return current_transactions(spark, root, brands, with_merchant).filter(F.col("is_valid"))


def write_curated(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the curated table partitioned by event day; ``overwrite`` replaces only the days of ``df``.

    Rows are dealt out by day first: a task writes few days, and a day too large for one task is
    written by several. Spark balances the tasks by the sizes it sees in the shuffle, so ``df`` is
    computed once, where ranges would need a pass of their own to find their bounds.
    """
    (df.select(*CURATED_COLUMNS).hint("rebalance", F.col("day")).write.mode(mode)
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def stored_transactions(table: DataFrame) -> DataFrame:
    """The transactions of a curated table that was merged into (see ``merge_new_loads``)."""
    return table.filter(F.col("id_transaction").isNotNull())


def merge_new_loads(curated: DataFrame, curated_path: str, new_rows: DataFrame) -> DataFrame:
    """Upsert newly loaded raw rows (common layout) into ``curated``, the table stored at ``curated_path``.

    Rewritten are the event days of the new rows and the days that hold an older
    version of them, as a correction may move a transaction to another day. The
    merge is idempotent: running it again with the same rows, for instance after
    a stop, yields the same table, because the latest version per key is
    recomputed from existing and new rows together.

    A day that loses its last transaction keeps one row without an id, since only
    days with rows are overwritten; ``stored_transactions`` leaves such rows out.
    Returns the rewritten days.
    """
    incoming = latest_versions(new_rows.filter(usable()).drop("ds_nome_estabelecimento")) \
        .withColumn("day", F.to_date("dt_autorizacao")).select(*CURATED_COLUMNS).checkpoint(eager=True)
    keys = ["brand", "id_transaction"]
    moved = curated.join(incoming.select(*keys), keys, "left_semi").select("day")
    days = incoming.select("day").union(moved).distinct().checkpoint(eager=True)
    existing = stored_transactions(curated).join(days, "day", "left_semi").select(*CURATED_COLUMNS)
    merged = latest_versions(existing.unionByName(incoming).drop("day")) \
        .withColumn("day", F.to_date("dt_autorizacao")).select(*CURATED_COLUMNS).checkpoint(eager=True)
    emptied = days.join(merged.select("day").distinct(), "day", "left_anti")
    merged = merged.unionByName(emptied, allowMissingColumns=True)
    write_curated(merged, curated_path)
    return merged
