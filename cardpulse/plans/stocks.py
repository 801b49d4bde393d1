"""Next-day closing prices, predicted from the closes before them by one linear model for all tickers."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.sources.tables import read_table

TEST_START = "2024-07-01"
WINDOW = 10


def close_windows(closes: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each close that ends ``window`` closes: their changes relative to it, and the close that follows, if any.

    Relative changes put cheap and dear tickers on one scale without a fitted scaler. A ticker has one row per trading
    day, so its window stays small.
    """
    order = Window.partitionBy("ticker").orderBy("trade_date")
    lags = {f"change{k}": F.lag("close", k).over(order) / F.col("close") - 1 for k in range(1, window)}
    return (closes.withColumns(lags | {"at": F.row_number().over(order), "next_date": F.lead("trade_date").over(order),
                                       "actual": F.lead("close").over(order)})
            .filter(F.col("at") >= window).drop("at").withColumn("gain", F.col("actual") / F.col("close") - 1))


def stock_price_sequence_forecast(spark: SparkSession, root: str, test_start: str = TEST_START,
                                  window: int = WINDOW) -> DataFrame:
    """Per ticker: errors of the predicted closes from ``test_start`` on, and the forecast behind its last close.

    The model learns from closes before ``test_start`` only. Where there are none to learn from, the previous close is
    the prediction. Rows of one ticker and day are copies; closes that are null, NaN or not above 0 are skipped.
    """
    prices = read_table(spark, root, "stock_prices")
    closes = (prices.filter((F.col("vl_close") > 0) & ~F.isnan("vl_close"))
              .groupBy("ticker", "trade_date").agg(F.max("vl_close").alias("close")))
    rows = VectorAssembler(inputCols=[f"change{k}" for k in range(1, window)], outputCol="changes").transform(
        close_windows(closes, window)).checkpoint()
    start = F.lit(test_start).cast("date")
    known = rows.filter(F.col("next_date") < start)
    if known.isEmpty():
        rows = rows.withColumn("predicted", F.col("close"))
    else:
        model = LinearRegression(featuresCol="changes", labelCol="gain", predictionCol="expected", regParam=1e-4).fit(known)
        rows = model.transform(rows).withColumn("predicted", F.col("close") * (1 + F.col("expected")))

    tested = F.col("next_date") >= start
    miss = F.col("actual") - F.col("predicted")
    errors = rows.groupBy("ticker").agg(
        F.count(F.when(tested, 1)).alias("test_days"), F.avg(F.when(tested, miss * miss)).alias("mse"),
        F.avg(F.when(tested, 100 * F.abs(miss) / F.col("actual"))).alias("mape"),
        F.avg(F.when(tested, 100 * F.abs(F.col("actual") - F.col("close")) / F.col("actual"))).alias("naive_mape"),
        F.max(F.when(F.col("next_date").isNull(), F.col("predicted"))).alias("next_close"))
    return (prices.select("ticker").distinct().join(errors, "ticker", "left")
            .select("ticker", F.coalesce("test_days", F.lit(0)).alias("test_days"), F.sqrt("mse").alias("rmse"), "mse",
                    "mape", "naive_mape", "next_close"))
