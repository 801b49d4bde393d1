"""Transaction activity reports: delinquency links, purchase gaps, month-to-date
curves, load delays, category shares, daily series and merchant rankings.

Order-dependent steps always run over an already aggregated table whose size
is bounded by calendar days or categories (one row per customer and day, per
brand and day, per category and merchant), never over raw rows of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.functions.columns import squeeze_ws
from cardpulse.operators.joins import asof_backward
from cardpulse.plans.campaign import latest_snapshot_before
from cardpulse.sources.authorizations import raw_rows, valid_transactions
from cardpulse.sources.tables import read_table

MTD_START = "2024-01-01"
BRANDS = ("A", "B")


def _d(s: str) -> Column:
    return F.to_date(F.lit(s))


def latest_delinquency(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's most recent delinquency snapshot (app user mapped to cpf)."""
    return latest_snapshot_before(spark, root, None).select(
        "cpf", "dt_snapshot_date", F.col("nr_days_past_due").cast("int").alias("nr_days_past_due"),
        "snapshots_that_day")


def snapshots_by_cpf_day(spark: SparkSession, root: str) -> DataFrame:
    """One row per (cpf, snapshot date): the greatest days past due of that date."""
    users = read_table(spark, root, "app_users")
    snaps = read_table(spark, root, "delinquency_snapshots")
    j = snaps.join(users, snaps["id_customer"] == users["id"])
    return j.groupBy(F.col("username").alias("nr_cpf"), "dt_snapshot_date") \
        .agg(F.max("nr_days_past_due").alias("nr_days_past_due"))


def asof_delinquency(spark: SparkSession, root: str) -> DataFrame:
    """Each valid brand-A transaction with the customer's latest snapshot on or before its day."""
    tx = valid_transactions(spark, root, ["A"]).select("id_transaction", "nr_cpf", "dt_autorizacao", "vl_real",
                                                        "day")
    snaps = snapshots_by_cpf_day(spark, root)
    j = asof_backward(tx, snaps, "nr_cpf", "day", "dt_snapshot_date", ["nr_days_past_due"])
    return j.select("id_transaction", "nr_cpf", "dt_autorizacao", "vl_real", "dt_snapshot_date",
                    F.col("nr_days_past_due").cast("int").alias("nr_days_past_due"))


def purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days between each customer's consecutive valid purchase days."""
    days = valid_transactions(spark, root).select(F.col("nr_cpf").alias("cpf"), "day").distinct()
    w = Window.partitionBy("cpf").orderBy("day")
    nxt = F.lead("day").over(w)
    return days.select("cpf", "day", nxt.alias("next_day")) \
        .withColumn("days_to_next", F.datediff("next_day", "day"))


def month_to_date_curve(spark: SparkSession, root: str, start_date: str = MTD_START) -> DataFrame:
    """Per calendar day and brand: distinct active customers and spend since the month start.

    A customer counts once per month, on its first active day; running sums of
    those first-day counts and of daily spend within (brand, month) give the
    month-to-date values without joining every day to every earlier day.
    """
    tx = valid_transactions(spark, root)
    firsts = tx.groupBy("brand", "nr_cpf", F.trunc("day", "month").alias("m")).agg(F.min("day").alias("day")) \
        .groupBy("brand", "day").agg(F.count(F.lit(1)).alias("new_c"))
    spend = tx.groupBy("brand", "day").agg(F.sum("vl_real").alias("spend"))
    act = firsts.join(spend, ["brand", "day"], "full")
    cal = raw_rows(spark, root, ["A"]).filter(F.col("dt_autorizacao").isNotNull()) \
        .select(F.to_date("dt_autorizacao").alias("day")).filter(F.col("day") >= _d(start_date)).distinct()
    grid = cal.select("day", F.explode(F.array(*[F.lit(b) for b in BRANDS])).alias("brand")) \
        .withColumn("in_cal", F.lit(True))
    allrows = grid.join(act, ["brand", "day"], "full")
    w = (Window.partitionBy("brand", F.trunc("day", "month")).orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = allrows.select("brand", "day", "in_cal",
                         F.sum(F.coalesce("new_c", F.lit(0))).over(w).alias("clientes_mtd"),
                         F.sum(F.coalesce("spend", F.lit(0.0))).over(w).alias("spending_mtd"))
    return cum.filter(F.col("in_cal")).select(F.col("day").alias("dia"), "brand",
                                              F.col("clientes_mtd").cast("long").alias("clientes_mtd"),
                                              "spending_mtd")


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c).cast("timestamp"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per brand and load day: rows, rows loaded a day or more after the event, and the longest delay."""
    rows = raw_rows(spark, root)
    lag = F.floor((_micros("dt_carga") - _micros("dt_autorizacao")) / F.lit(86400 * 1_000_000)).cast("int")
    r = rows.select("brand", F.to_date("dt_carga").alias("load_day"), lag.alias("lag_days"))
    return r.groupBy("brand", "load_day").agg(F.count(F.lit(1)).alias("rows"),
                                              F.count(F.when(F.col("lag_days") >= 1, 1)).alias("late_rows"),
                                              F.max("lag_days").alias("max_lag_days"))


def mcc_month_share(spark: SparkSession, root: str) -> DataFrame:
    """Share (percent) of each merchant category in each month's valid spend.

    Spend is pivoted by month (the month list is small and bounded by the
    calendar), missing cells become 0, and the pivot is unpivoted back so
    every (category, month) seen appears once.
    """
    tx = valid_transactions(spark, root).select("ds_mcc", F.trunc("day", "month").alias("month"), "vl_real")
    months = sorted(r[0] for r in tx.select("month").distinct().collect())
    keys = [m.isoformat() for m in months]
    wide = tx.withColumn("mk", F.date_format("month", "yyyy-MM-dd")).groupBy("ds_mcc").pivot("mk", keys) \
        .agg(F.sum("vl_real"))
    if not keys:
        return spark.createDataFrame([], "ds_mcc string, month date, spending double, share_pct double")
    long = wide.select("ds_mcc", F.explode(F.array(*[
        F.struct(F.to_date(F.lit(k)).alias("month"), F.coalesce(F.col(f"`{k}`"), F.lit(0.0)).alias("spending"))
        for k in keys])).alias("s")).select("ds_mcc", "s.month", "s.spending")
    w = Window.partitionBy("month")
    return long.withColumn("share_pct", F.try_divide(F.col("spending") * 100, F.sum("spending").over(w)))


def daily_spend_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily valid brand-A spend over a full calendar with a 7-day mean,
    the sum of the 30 previous days and a running total.

    The window runs over one row per calendar day, a table bounded by the
    length of the period, whatever the number of transactions.
    """
    tx = valid_transactions(spark, root, ["A"])
    daily = tx.groupBy("day").agg(F.sum("vl_real").alias("s"))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    cal = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    d = cal.join(daily, "day", "left").select(F.col("day").alias("dia"), F.coalesce("s", F.lit(0.0)).alias("spending"))
    order = Window.orderBy("dia")
    w7 = order.rowsBetween(-6, 0)
    w30 = order.rowsBetween(-30, -1)
    run = order.rowsBetween(Window.unboundedPreceding, 0)
    return d.select("dia", "spending",
                    F.when(F.count("spending").over(w7) == 7, F.avg("spending").over(w7)).alias("ma7"),
                    F.when(F.count("spending").over(w30) == 30, F.sum("spending").over(w30)).alias("prev30"),
                    F.sum("spending").over(run).alias("running_total"))


def merchant_name(c: Column) -> Column:
    """Upper case, instalment suffix (from the first '*PARC') removed, white space tidied."""
    up = F.upper(c)
    cut = F.regexp_replace(up, r"\*PARC.*$", "")
    return squeeze_ws(cut)


def top_merchants(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Top ``k`` merchants by valid spend within each merchant category."""
    tx = valid_transactions(spark, root, with_merchant=True) \
        .filter(F.col("ds_mcc").isNotNull() & F.col("ds_nome_estabelecimento").isNotNull())
    g = tx.withColumn("merchant", merchant_name(F.col("ds_nome_estabelecimento"))) \
        .groupBy("ds_mcc", "merchant").agg(F.count_distinct("id_transaction").alias("transacoes"),
                                           F.sum("vl_real").alias("spending"),
                                           F.count_distinct("nr_cpf").alias("clientes"))
    w = Window.partitionBy("ds_mcc").orderBy(F.col("spending").desc_nulls_last(), F.col("merchant").asc())
    r = g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return r.select("ds_mcc", "rank", "merchant", "transacoes", "spending", "clientes")


def merchant_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word frequencies in merchant names per category over every delivered brand-A row."""
    a = read_table(spark, root, "auth_brand_a").filter(
        F.col("ds_mcc").isNotNull() & F.col("ds_nome_estabelecimento").isNotNull())
    words = a.select("ds_mcc", F.explode(F.split(F.lower("ds_nome_estabelecimento"), r"\s+")).alias("word")) \
        .filter(F.col("word") != "")
    return words.groupBy("ds_mcc", "word").agg(F.count(F.lit(1)).alias("n"))
