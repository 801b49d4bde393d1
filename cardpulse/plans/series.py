"""Monthly KPI series per business front: long form, per-series forecasts and tests.

Every series (front, KPI) is a short monthly sequence; order-dependent steps
are windows partitioned by series, so each task holds whole series and the
number of series can grow without any one task growing.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.functions.tails import chi2_pvalue
from cardpulse.operators.joins import with_scalars
from cardpulse.operators.ordering import average_ranks
from cardpulse.sources.tables import read_table

KPIS = ("kpi_receita", "kpi_clientes_ativos", "kpi_ticket_medio", "kpi_churn")


def kpi_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per input row and KPI column (null values kept)."""
    k = read_table(spark, root, "kpi_monthly")
    return k.select("frente", "data_ref", F.explode(F.array(*[
        F.struct(F.lit(c).alias("kpi"), F.col(c).alias("value")) for c in KPIS])).alias("s")) \
        .select("frente", "data_ref", "s.kpi", "s.value")


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def seasonal_ar_forecast(long: DataFrame, horizon: int = 12, season: int = 12) -> DataFrame:
    """Seasonal-difference AR(1) forecast per (frente, kpi).

    d_t = y_t - y_{t-s}; phi = Σ d_t d_{t-1} / Σ d_{t-1}²; from the last observed
    month T: d_{T+h} = phi^h d_T (0 when d_T is missing) and
    yhat_{T+h} = y_{T+h-s} + d_{T+h}. Missing months stay missing: lags are
    range frames on a month index, not row offsets.
    """
    y = long.filter(F.col("value").isNotNull()).select("frente", "kpi", "data_ref", "value").distinct() \
        .groupBy("frente", "kpi", "data_ref").agg(F.avg("value").alias("y")) \
        .withColumn("m", _month_index(F.col("data_ref")))
    w = Window.partitionBy("frente", "kpi").orderBy("m")
    y = y.withColumn("y_s", F.first("y").over(w.rangeBetween(-season, -season)))
    y = y.withColumn("d", F.col("y") - F.col("y_s"))
    y = y.withColumn("d_prev", F.first("d").over(w.rangeBetween(-1, -1)))
    stats = y.groupBy("frente", "kpi").agg(
        F.sum(F.col("d") * F.col("d_prev")).alias("num"),
        F.sum(F.when(F.col("d").isNotNull(), F.col("d_prev") * F.col("d_prev"))).alias("den"),
        F.max("m").alias("T"))
    stats = stats.withColumn("phi", F.try_divide(F.col("num"), F.col("den")))
    last = y.select("frente", "kpi", F.col("m").alias("T"), F.col("d").alias("d_T"))
    s = stats.join(last, ["frente", "kpi", "T"], "left")
    h = s.select("frente", "kpi", "T", "phi", "d_T", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    base = y.select("frente", "kpi", F.col("m").alias("bm"), F.col("y").alias("base"))
    h = h.withColumn("bm", F.col("T") + F.col("horizon") - season).join(base, ["frente", "kpi", "bm"], "left")
    d_h = F.when(F.col("d_T").isNull(), F.lit(0.0)).otherwise(F.pow(F.col("phi"), F.col("horizon")) * F.col("d_T"))
    fm = F.col("T") + F.col("horizon")
    month = F.make_date((fm / 12).cast("int"), (fm % 12 + 1).cast("int"), F.lit(1))
    return h.select("frente", "kpi", F.col("horizon").cast("int").alias("horizon"), month.alias("month"),
                    (F.col("base") + d_h).alias("forecast"), "phi")


def forecast_per_series(spark: SparkSession, root: str, horizon: int = 12) -> DataFrame:
    """Twelve-month forecast of every KPI of every front (seasonal-difference autoregression)."""
    return seasonal_ar_forecast(kpi_long(spark, root), horizon)


def friedman(values: DataFrame, block: str, treatment: str, value: str, k: int) -> DataFrame:
    """Friedman Q (tie-corrected) over complete blocks of ``k`` treatments, p-value and verdict."""
    v = values.groupBy(block, treatment).agg(F.avg(value).alias("v")).filter(F.col("v").isNotNull())
    full = v.groupBy(block).agg(F.count(F.lit(1)).alias("c")).filter(F.col("c") == k).select(block)
    v = v.join(full, block)
    r = average_ranks(v, "v", by=[block], out="r")
    rj = r.groupBy(treatment).agg(F.sum("r").alias("R"))
    ties = v.groupBy(block, "v").agg(F.count(F.lit(1)).alias("t")) \
        .agg(F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("tie"))
    n = full.agg(F.count(F.lit(1)).alias("blocks"))
    agg = rj.agg(F.sum(F.col("R") * F.col("R")).alias("sr"))
    s = with_scalars(with_scalars(n, agg), ties)
    nn = F.col("blocks").cast("double")
    q = (12.0 / (nn * k * (k + 1)) * F.col("sr") - 3 * nn * (k + 1)) / (1 - F.col("tie") / (nn * (k ** 3 - k)))
    s = s.select("blocks", F.when(F.col("blocks") > 0, q).alias("q_stat"),
                 F.when(F.col("blocks") > 0, F.lit(k - 1)).cast("long").alias("df"))
    s = s.withColumn("p_value", chi2_pvalue(F.col("q_stat"), F.col("df")))
    return s.withColumn("differ", F.col("p_value") <= 0.05)


def friedman_kpi_months(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Does revenue differ across the months of ``year``, with fronts as blocks?"""
    k = read_table(spark, root, "kpi_monthly").filter(F.year("data_ref") == year) \
        .select("frente", F.month("data_ref").alias("mes"), "kpi_receita")
    return friedman(k, "frente", "mes", "kpi_receita", 12)


def lag_window_forecast(spark: SparkSession, root: str, window: int = 10, train_share: float = 0.8) -> DataFrame:
    """Next-month revenue of each front from its previous ``window`` min-max scaled values.

    Per front, the first 80 % of its months are training months; the scaler
    uses training months only. One linear regressor is fitted over all fronts;
    test windows may reach back into training months. Errors are in original units.
    """
    k = read_table(spark, root, "kpi_monthly").filter(F.col("kpi_receita").isNotNull()) \
        .groupBy("frente", "data_ref").agg(F.avg("kpi_receita").alias("y"))
    w = Window.partitionBy("frente").orderBy("data_ref")
    k = k.withColumn("t", F.row_number().over(w) - 1) \
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("frente")))
    k = k.withColumn("n_train", F.floor(F.col("n") * train_share).cast("int"))
    k = k.withColumn("is_train", F.col("t") < F.col("n_train"))
    tw = Window.partitionBy("frente")
    k = k.withColumn("lo", F.min(F.when(F.col("is_train"), F.col("y"))).over(tw)) \
        .withColumn("hi", F.max(F.when(F.col("is_train"), F.col("y"))).over(tw))
    span = F.when(F.col("hi") > F.col("lo"), F.col("hi") - F.col("lo")).otherwise(F.lit(1.0))
    k = k.withColumn("ys", (F.col("y") - F.col("lo")) / span)
    lags = [F.lag("ys", i).over(w).alias(f"l{i}") for i in range(1, window + 1)]
    k = k.select("*", *lags).filter(F.col("t") >= window)
    feats = [f"l{i}" for i in range(1, window + 1)]
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(k)
    model = LinearRegression(featuresCol="features", labelCol="ys", regParam=0.0).fit(data.filter(F.col("is_train")))
    pred = model.transform(data.filter(~F.col("is_train")))
    pred = pred.withColumn("p", F.col("prediction") * span + F.col("lo"))
    ape = F.abs(F.col("y") - F.col("p")) / F.abs(F.col("y"))
    return pred.groupBy("frente").agg(
        F.count(F.lit(1)).alias("test_points"),
        F.sqrt(F.avg(F.pow(F.col("y") - F.col("p"), 2))).alias("rmse"),
        F.avg(F.abs(F.col("y") - F.col("p"))).alias("mae"),
        (F.avg(ape) * 100).alias("mape"),
        (F.percentile(ape, 0.5) * 100).alias("median_ape"))
