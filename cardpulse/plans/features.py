"""Model-ready customer tables: one numeric row per customer and month, from what was known before that month."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.operators.joins import asof_backward, latest_per_key
from cardpulse.plans.activity import snapshots_by_cpf_day
from cardpulse.session import state_folder
from cardpulse.sources.curated import stored_purchases
from cardpulse.sources.tables import read_table

FIRST_MONTH, LAST_MONTH = "2024-01-01", "2024-12-01"
#: Output columns that hold codes, and the answers they stand for.
CODED = {"escolaridade": "ds_schooling", "estado_civil": "ds_marital_status", "estado": "ds_state_abbreviation"}


def value_codes(table: DataFrame, columns: dict[str, str]) -> DataFrame:
    """(attribute, value, code): the distinct values of each column, numbered from 0 in code point order."""
    values = table.select(F.explode(F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(c).alias("value"))
                                              for name, c in columns.items()])).alias("v")).select("v.*")
    order = Window.partitionBy("attribute").orderBy("value")  # a handful of values each
    return (values.filter("value IS NOT NULL").distinct()
            .withColumn("code", (F.row_number().over(order) - 1).cast("int")))


def purchase_history(days: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """History before each month, and ``active`` within it, from ``days`` (cpf, t, spent, n), one row per purchase day.

    Each month's first day is put among a customer's purchase days as a marker, and range frames around
    it read what lies before and behind. So the history is shuffled once for all months, and no customer has more rows
    than days.
    """
    first, last = (F.lit(m).cast("date") for m in (first_month, last_month))
    known = F.greatest(first, F.add_months(F.trunc(F.date_from_unix_date("since"), "month"), 1))
    months = (days.groupBy("cpf").agg(F.min("t").alias("since")).withColumn("known", known).filter(F.col("known") <= last)
              .select("cpf", F.explode(F.sequence("known", last, F.expr("INTERVAL 1 MONTH"))).alias("month")))
    both = days.withColumn("bought", F.col("t")).unionByName(
        months.withColumn("t", F.unix_date("month")), allowMissingColumns=True)
    order = Window.partitionBy("cpf").orderBy("t")
    recent, before = order.rangeBetween(-90, -1), order.rangeBetween(Window.unboundedPreceding, -1)
    after = order.rangeBetween(Window.currentRow, Window.unboundedFollowing)

    def total(c: str, over, empty: Column) -> Column:
        return F.coalesce(F.sum(c).over(over), empty)

    return both.select(
        "month", "cpf", total("spent", recent, F.lit(0.0)).alias("spending90"),
        total("n", recent, F.lit(0)).alias("transacoes90"), total("spent", before, F.lit(0.0)).alias("spending_hist"),
        total("n", before, F.lit(0)).alias("transacoes_hist"), (F.col("t") - F.max("bought").over(before)).alias("recencia"),
        F.coalesce(F.min("bought").over(after) < F.unix_date(F.add_months("month", 1)), F.lit(False)).cast("int")
        .alias("active")).filter("month IS NOT NULL")


def proposals_by_day(proposals: DataFrame) -> DataFrame:
    """The last proposal of each customer and day; of full ties, each column's greatest value."""
    answers = ["vl_renda_declarada", *CODED.values()]
    merged = proposals.groupBy(F.col("cd_cpf").alias("cpf"), "dt_created_proposal", "dt_created_user").agg(
        *[F.max(c).alias(c) for c in answers]).withColumn("proposal_day", F.to_date("dt_created_proposal"))
    return latest_per_key(merged, ["cpf", "proposal_day"], [F.col("dt_created_proposal"), F.col("dt_created_user")])


def customer_month_features(spark: SparkSession, root: str, first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH,
                            codes_path: str | None = None) -> DataFrame:
    """One row per month and customer with an earlier purchase; only ``active`` looks into the month.

    Schooling, marital status and state are codes; what they stand for is written to ``codes_path``.
    """
    end = F.add_months(F.lit(last_month).cast("date"), 1)
    days = (stored_purchases(spark, root).filter(F.col("day") < end)
            .groupBy(F.col("nr_cpf").alias("cpf"), F.unix_date("day").alias("t"))
            .agg(F.sum("vl_real").alias("spent"), F.count(F.lit(1)).alias("n")))
    proposals = read_table(spark, root, "proposals")
    codes_path = codes_path or state_folder(spark, "codes", uuid.uuid4().hex)
    value_codes(proposals, CODED).write.parquet(codes_path)
    codes = spark.read.parquet(codes_path)

    rows = purchase_history(days, first_month, last_month).withColumn("eve", F.date_sub("month", 1))
    late = snapshots_by_cpf_day(spark, root).withColumnRenamed("nr_cpf", "cpf")
    rows = asof_backward(rows, late, "cpf", "eve", "dt_snapshot_date", ["nr_days_past_due"])
    rows = asof_backward(rows, proposals_by_day(proposals), "cpf", "eve", "proposal_day",
                         ["vl_renda_declarada", *CODED.values()])
    for name, column in CODED.items():
        own = codes.filter(F.col("attribute") == name).select(F.col("value").alias(column), F.col("code").alias(name))
        rows = rows.join(own, column, "left")
    return rows.select("month", "cpf", "spending90", "transacoes90", "spending_hist", "transacoes_hist", "recencia",
                       F.col("nr_days_past_due").cast("int").alias("days_past_due"),
                       F.col("vl_renda_declarada").alias("renda"), *CODED, "active")
