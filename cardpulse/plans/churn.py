"""Who stays active next month: a model learned one month earlier, saved, and loaded again to score."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.session import state_folder
from cardpulse.sources.curated import stored_purchases

MONTH_START = "2024-12-01"
INPUTS = ("log_spending", "gap", "log_limit", "no_limit")


def activity_before(tx: DataFrame, month_start: str, shift: int = 0) -> DataFrame:
    """Customers of the two months before ``month_start`` moved by ``shift`` months: features, and ``active`` in that month.

    The mean gap between purchase days follows from the first, the last and the number of days.
    """
    month = F.add_months(F.lit(month_start).cast("date"), shift)
    before = (F.col("day") >= F.add_months(month, -2)) & (F.col("day") < month)
    within = (F.col("day") >= month) & (F.col("day") < F.add_months(month, 1))
    days = F.count_distinct(F.when(before, F.col("day")))
    span = F.datediff(F.max(F.when(before, F.col("day"))), F.min(F.when(before, F.col("day"))))
    return tx.filter(before | within).groupBy(F.col("nr_cpf").alias("cpf")).agg(
        days.alias("days"), F.coalesce(F.sum(F.when(before, F.col("vl_real"))), F.lit(0.0)).alias("spending"),
        F.try_divide(span, days - 1).alias("mean_gap_days"), F.max(F.when(before, F.col("vl_limite_disp"))).alias("max_limit"),
        F.max(within.cast("int")).alias("active")).filter("days > 0").drop("days")


def model_inputs(customers: DataFrame) -> DataFrame:
    """The three features as numbers on similar scales; one purchase day counts as a gap of both months."""
    return customers.withColumns({
        "log_spending": F.log1p(F.greatest("spending", F.lit(0.0))), "gap": F.coalesce("mean_gap_days", F.lit(61.0)),
        "log_limit": F.log1p(F.greatest(F.coalesce("max_limit", F.lit(0.0)), F.lit(0.0))),
        "no_limit": F.col("max_limit").isNull().cast("double")})


def churn_next_month(spark: SparkSession, root: str, month_start: str = MONTH_START, model_path: str | None = None) -> DataFrame:
    """Each recent customer's probability to buy in the month from ``month_start``; the model is kept at ``model_path``."""
    tx = stored_purchases(spark, root)
    known = model_inputs(activity_before(tx, month_start, -1)).checkpoint()
    customers = activity_before(tx, month_start)
    if known.isEmpty():
        return customers.withColumn("probability", F.lit(None).cast("double"))
    steps = [VectorAssembler(inputCols=list(INPUTS), outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features"),
             LogisticRegression(labelCol="active", regParam=1e-4)]
    model_path = model_path or state_folder(spark, "models", f"churn-{uuid.uuid4().hex}")
    Pipeline(stages=steps).fit(known).save(model_path)
    scored = PipelineModel.load(model_path).transform(model_inputs(customers))
    return scored.select(*customers.columns, vector_to_array("probability")[1].alias("probability"))
