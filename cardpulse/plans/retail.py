"""Retail invoice analytics: RFM and lifetime-value segments, baskets, product
rules and a validation profile of the invoice table.

Customer-level metrics are one aggregation per customer; equal-frequency bins
use exact distributed percentiles and rank bins use distributed row numbers
(``operators.ordering``), so no step orders all customers in one task.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.operators.joins import with_scalars
from cardpulse.operators.ordering import quantile_row, row_numbers
from cardpulse.plans.campaign import rank_bin
from cardpulse.plans.distribution import quantile_bin
from cardpulse.sources.tables import read_table

RFM_REF_DATE = "2025-01-01"
CLTV_LABELS = {1: "D", 2: "C", 3: "B", 4: "A", 5: "S"}
CLTV_METRICS = ("total_transaction", "total_unit", "total_price", "aov", "cltv")


def sales_lines(spark: SparkSession, root: str, with_customer: bool = True) -> DataFrame:
    """Invoice lines that are sales (cancellations start with 'C'), optionally with a customer."""
    lines = read_table(spark, root, "invoice_lines").filter(~F.col("invoice_no").startswith("C"))
    if with_customer:
        lines = lines.filter(F.col("customer_id").isNotNull())
    return lines


def quintile_edges(df: DataFrame, value: str, prefix: str) -> DataFrame:
    return quantile_row(df, value, [k / 5 for k in range(1, 6)], [f"{prefix}{k}" for k in range(1, 6)]).drop("n")


def _bin(value: str, prefix: str, q: int = 5) -> Column:
    return quantile_bin(F.col(value), [F.col(f"{prefix}{k}") for k in range(1, q + 1)])


def rfm_segment(r: Column, f: Column) -> Column:
    """Named segment of a recency score and a frequency score (each 1..5)."""
    return (F.when((r <= 2) & (f <= 2), "hibernating").when((r <= 2) & f.between(3, 4), "at_risk")
            .when((r <= 2) & (f == 5), "cant_loose").when((r == 3) & (f <= 2), "about_to_sleep")
            .when((r == 3) & (f == 3), "need_attention").when(r.between(3, 4) & (f >= 4), "loyal_customers")
            .when((r == 4) & (f == 1), "promising").when((r == 5) & (f == 1), "new_customers")
            .when((r >= 4) & f.between(2, 3), "potential_loyalists").when((r == 5) & (f >= 4), "champions"))


def line_value_sum() -> Column:
    """Sum of quantity × unit price, exact and order-free.

    A double sum depends on the order rows meet in the aggregation, and the
    per-customer totals feed quantile edges computed in another branch of the
    same plan; a customer sitting on an edge could land in either bin. Line
    values are summed as decimals (6 places) and turned back into doubles.
    """
    return F.sum((F.col("quantity") * F.col("unit_price")).cast("decimal(38,6)")).cast("double")


def rfm_segments(spark: SparkSession, root: str, ref_date: str = RFM_REF_DATE) -> DataFrame:
    """Recency, frequency and monetary scores and named segment per retail customer."""
    lines = sales_lines(spark, root)
    c = lines.groupBy("customer_id").agg(
        F.datediff(F.to_date(F.lit(ref_date)), F.max(F.to_date("invoice_date"))).alias("recency"),
        F.count_distinct("invoice_no").alias("frequency"),
        line_value_sum().alias("monetary"))
    edges = with_scalars(quintile_edges(c, "recency", "r"), quintile_edges(c, "monetary", "m"))
    n = c.agg(F.count(F.lit(1)).alias("n"))
    x = with_scalars(with_scalars(row_numbers(c, ["frequency", "customer_id"]), edges), n)
    x = x.select("customer_id", "recency", "frequency", "monetary",
                 (6 - _bin("recency", "r")).cast("int").alias("r_score"),
                 rank_bin(F.col("rn"), F.col("n"), 5).alias("f_score"),
                 _bin("monetary", "m").cast("int").alias("m_score"))
    x = x.withColumn("rf_code", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string")))
    return x.withColumn("segment", rfm_segment(F.col("r_score"), F.col("f_score")))


def cltv_segments(spark: SparkSession, root: str, margin: float = 0.10) -> DataFrame:
    """Customer lifetime value with five value segments (D lowest .. S highest)."""
    lines = sales_lines(spark, root)
    c = lines.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("total_transaction"),
        F.sum("quantity").cast("long").alias("total_unit"),
        line_value_sum().alias("total_price"))
    st = c.agg(F.count(F.lit(1)).alias("N"),
               F.avg((F.col("total_transaction") > 1).cast("double")).alias("repeat_rate"))
    x = with_scalars(c, st)
    x = x.withColumn("aov", F.col("total_price") / F.col("total_transaction")) \
        .withColumn("purchase_frequency", F.col("total_transaction") / F.col("N")) \
        .withColumn("customer_value", F.col("aov") * F.col("purchase_frequency")) \
        .withColumn("churn_rate", 1 - F.col("repeat_rate")) \
        .withColumn("profit_margin", margin * F.col("total_price")) \
        .withColumn("cltv", F.when(F.col("churn_rate") != 0,
                                   F.col("customer_value") / F.col("churn_rate") * F.col("profit_margin")))
    edges = quintile_edges(x, "cltv", "e")
    y = with_scalars(x, edges)
    labels = F.create_map(*[v for k, lab in CLTV_LABELS.items() for v in (F.lit(k), F.lit(lab))])
    y = y.withColumn("segment", F.when(F.col("cltv").isNotNull(), labels[_bin("cltv", "e")]))
    return y.select("customer_id", "total_transaction", "total_unit", "total_price", "aov", "purchase_frequency",
                    "customer_value", "churn_rate", "profit_margin", "cltv", "segment")


def cltv_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and sum of each value metric per segment, with min-max normalised means."""
    c = cltv_segments(spark, root).filter(F.col("segment").isNotNull())
    long = c.select("segment", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in CLTV_METRICS])).alias("s")) \
        .select("segment", "s.metric", "s.v")
    g = long.groupBy("segment", "metric").agg(F.count(F.lit(1)).alias("customers"), F.avg("v").alias("mean"),
                                              F.sum("v").alias("sum"))
    w = Window.partitionBy("metric")
    lo, hi = F.min("mean").over(w), F.max("mean").over(w)
    return g.withColumn("mean_norm", F.when(hi != lo, (F.col("mean") - lo) / (hi - lo)))


def basket_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each retail customer bought each product: invoices, lines and units."""
    lines = sales_lines(spark, root)
    return lines.groupBy("customer_id", "stock_code").agg(
        F.count_distinct("invoice_no").alias("invoices"), F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("quantity"))


def association_rules(spark: SparkSession, root: str, min_support: float = 0.01, min_confidence: float = 0.05,
                      min_lift: float = 0.8) -> DataFrame:
    """Product rules X -> Y across sales invoices.

    Frequent itemsets come from Spark's parallel FP-growth; every split of a
    frequent itemset into a non-empty antecedent and consequent is then
    scored from the itemset supports (all subsets of a frequent itemset are
    frequent, so both sides are found by an exact join on the sorted items).
    """
    baskets = sales_lines(spark, root, with_customer=False).groupBy("invoice_no") \
        .agg(F.array_sort(F.collect_set("stock_code")).alias("items"))
    total = baskets.agg(F.count(F.lit(1)).alias("T"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    fi = with_scalars(model.freqItemsets.select(F.array_sort("items").alias("items"), "freq"), total) \
        .withColumn("support", F.col("freq") / F.col("T"))
    multi = fi.filter(F.size("items") >= 2)
    masks = multi.select("items", "support", F.explode(F.expr("sequence(1, (1 << size(items)) - 2)")).alias("mask"))
    split = masks.select(
        F.col("support"),
        F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 1)").alias("antecedent"),
        F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 0)").alias("consequent"))
    sup = fi.select(F.col("items").alias("k"), F.col("support").alias("s"))
    r = split.join(sup.withColumnRenamed("s", "s_x"), split["antecedent"] == sup["k"]).drop("k")
    r = r.join(sup.withColumnRenamed("s", "s_y"), r["consequent"] == sup["k"]).drop("k")
    r = r.withColumn("confidence", F.col("support") / F.col("s_x")) \
        .withColumn("lift", F.col("confidence") / F.col("s_y"))
    r = r.filter((F.col("confidence") >= min_confidence) & (F.col("lift") >= min_lift))
    return r.select("antecedent", "consequent", "support", "confidence", "lift")


NUMERIC_KINDS = ("int", "bigint", "double", "float", "smallint", "tinyint", "decimal")


def table_profile(df: DataFrame) -> DataFrame:
    """Validation profile of every column: nulls and distinct values for all; for numeric
    columns min, max, mean, median, std, CV %, Pearson skew and upper-fence outliers."""
    cols = df.columns
    numeric = [f.name for f in df.schema.fields if f.dataType.simpleString().split("(")[0] in NUMERIC_KINDS]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("s"),
                 (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("x"))
        for c in cols])).alias("t")).select("t.column_name", "t.s", "t.x")
    base = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("s").isNull(), 1)).alias("nulls"),
        F.count_distinct("s").alias("distinct_values"), F.min("x").alias("min"), F.max("x").alias("max"),
        F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"))
    nums = long.filter(F.col("column_name").isin(*numeric)) if numeric else long.limit(0)
    q = quantile_row(nums, "x", [0.25, 0.5, 0.75], ["p25", "median", "p75"], by=["column_name"]) \
        .withColumn("fence", F.col("p75") + 1.5 * (F.col("p75") - F.col("p25")))
    # one row per numeric column: broadcast
    o = nums.join(F.broadcast(q.select("column_name", "fence")), "column_name") \
        .groupBy("column_name").agg(F.count(F.when(F.col("x") > F.col("fence"), 1)).alias("outliers"),
                                    F.count("x").alias("nn"))
    out = base.join(q.select("column_name", "median"), "column_name", "left").join(o, "column_name", "left")
    skew = F.try_divide(3 * (F.col("mean") - F.col("median")), F.col("std"))
    return out.select(
        "column_name", "rows", "nulls", "distinct_values", "min", "max", "mean", "median", "std",
        F.try_divide(F.col("std"), F.col("mean")).__mul__(100).alias("cv_pct"),
        skew.alias("skew"),
        F.when(F.col("median").isNull(), F.lit(None)).when(skew > 0, "positive").when(skew < 0, "negative")
        .when(F.col("std").isNotNull(), "symmetric").alias("skew_label"),
        "outliers", F.round(F.try_divide(F.col("outliers") * 100, F.col("nn").cast("double")), 2).alias("outliers_pct"))


def invoice_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Validation profile of every column of the invoice table."""
    return table_profile(read_table(spark, root, "invoice_lines"))
