"""Distribution reports and tests on transaction amounts.

Exact order statistics come from ``operators.ordering`` (distributed prefix
sums over distinct values); per-category fence tables are small (one row per
merchant category, a fixed list) and are broadcast back to the rows.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardpulse.functions.tails import chi2_pvalue, normal_cdf, t_pvalue
from cardpulse.operators.joins import with_scalars
from cardpulse.operators.ordering import (average_rank_table, exact_quantiles, null_safe_join, quantile_bins, quantile_row,
                                          running_total, value_counts)
from cardpulse.session import state_folder
from cardpulse.sources.authorizations import valid_transactions
from cardpulse.sources.curated import stored_purchases
from cardpulse.sources.tables import read_table

PSI_REF_MONTH = "2024-01"
PSI_NEW_MONTH = "2024-07"
PERIOD1 = ("2024-01-01", "2024-03-31")
PERIOD2 = ("2024-04-01", "2024-06-30")


def _d(s: str) -> Column:
    return F.to_date(F.lit(s))


def valid_amounts(spark: SparkSession, root: str, brands=("A", "B")) -> DataFrame:
    return valid_transactions(spark, root, brands).filter(F.col("vl_real").isNotNull())


def amount_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram per brand over the common [min, max] of both brands."""
    v = valid_amounts(spark, root).select("brand", "vl_real")
    rng = v.agg(F.min("vl_real").alias("lo"), F.max("vl_real").alias("hi")) \
        .withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    b = with_scalars(v, rng).withColumn(
        "bin", F.when(F.col("w") == 0, F.lit(1)).otherwise(
            F.least(F.floor((F.col("vl_real") - F.col("lo")) / F.col("w")) + 1, F.lit(bins))).cast("int"))
    counts = b.groupBy("brand", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select("lo", "w", F.explode(F.array(F.lit("A"), F.lit("B"))).alias("brand")) \
        .select("brand", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    g = grid.join(counts, ["brand", "bin"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    w = Window.partitionBy("brand")
    return g.select("brand", "bin", (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lo_edge"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("hi_edge"), "n",
                    F.try_divide(F.col("n"), F.sum("n").over(w).cast("double")).alias("share"))


def box_stats_by_mcc(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of valid brand-A amounts per merchant category."""
    v = valid_amounts(spark, root, ["A"]).select("ds_mcc", "vl_real")
    q = quantile_row(v, "vl_real", [0.25, 0.5, 0.75], ["q1", "median", "q3"], by=["ds_mcc"]) \
        .withColumn("iqr", F.col("q3") - F.col("q1")) \
        .withColumn("lf", F.col("q1") - 1.5 * F.col("iqr")).withColumn("uf", F.col("q3") + 1.5 * F.col("iqr"))
    # one row per merchant category (a fixed list): broadcast to the rows
    j = null_safe_join(v, F.broadcast(q.select("ds_mcc", "lf", "uf")), ["ds_mcc"])
    w = j.groupBy("ds_mcc").agg(
        F.min(F.when(F.col("vl_real") >= F.col("lf"), F.col("vl_real"))).alias("lower_whisker"),
        F.max(F.when(F.col("vl_real") <= F.col("uf"), F.col("vl_real"))).alias("upper_whisker"),
        F.count(F.when((F.col("vl_real") < F.col("lf")) | (F.col("vl_real") > F.col("uf")), 1)).alias("outliers"))
    out = null_safe_join(q, w, ["ds_mcc"])
    return out.select("ds_mcc", "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")


def approx_limit_median(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median of available limit per category (rank error at most n/accuracy)."""
    v = valid_transactions(spark, root, ["A"]).filter(F.col("vl_limite_disp").isNotNull())
    return v.groupBy("ds_mcc").agg(F.count(F.lit(1)).alias("n"),
                                   F.percentile_approx("vl_limite_disp", 0.5, accuracy).alias("approx_median"))


def kernel_density(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of valid brand-A amounts on a fixed grid (Silverman bandwidth).

    Values are compressed to distinct values with counts; each distinct value
    adds its weighted kernel to every grid point and the sums are aggregated
    per grid point, so the work grows with distinct values times grid size.
    """
    v = valid_amounts(spark, root, ["A"]).select("vl_real")
    st = v.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("vl_real").alias("s"),
               F.min("vl_real").alias("lo"), F.max("vl_real").alias("hi"))
    st = st.withColumn("h", 1.06 * F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    vc = v.groupBy("vl_real").agg(F.count(F.lit(1)).alias("c"))
    x = with_scalars(vc, st).select("vl_real", "c", "n", "h", "lo", "hi",
                                    F.explode(F.sequence(F.lit(1), F.lit(points))).alias("j"))
    x = x.withColumn("grid", F.col("lo") + (F.col("j") - 1) * (F.col("hi") - F.col("lo")) / (points - 1))
    u = (F.col("grid") - F.col("vl_real")) / F.col("h")
    x = x.withColumn("k", F.col("c") * F.exp(-0.5 * u * u) / math.sqrt(2 * math.pi))
    g = x.groupBy("j", "grid", "n", "h").agg(F.sum("k").alias("ks"))
    return g.select(F.col("j").cast("int").alias("j"), "grid",
                    (F.col("ks") / (F.col("n") * F.col("h"))).alias("density"), F.col("h").alias("bandwidth"))


def _long(df: DataFrame, cols) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols])).alias("s")) \
        .select("s.column_name", "s.x")


def upper_outliers(long: DataFrame, k: float = 1.5) -> DataFrame:
    """Per column of a (column_name, x) table: non-null count, p25, p75, upper fence and outliers above it."""
    q = quantile_row(long, "x", [0.25, 0.75], ["p25", "p75"], by=["column_name"]) \
        .withColumn("fence", F.col("p75") + k * (F.col("p75") - F.col("p25")))
    # one row per column: broadcast
    j = long.join(F.broadcast(q.select("column_name", "fence")), "column_name")
    o = j.groupBy("column_name").agg(F.count(F.when(F.col("x") > F.col("fence"), 1)).alias("outliers"))
    return q.join(o, "column_name", "left").select(
        "column_name", F.col("n").alias("non_null"), "p25", "p75", "fence",
        F.coalesce("outliers", F.lit(0)).alias("outliers"),
        F.round(F.col("outliers") / F.col("n") * 100, 2).alias("outliers_pct"))


def amount_outlier_report(spark: SparkSession, root: str) -> DataFrame:
    """Upper-fence outliers of amount and available limit over every delivered brand-A row."""
    a = read_table(spark, root, "auth_brand_a")
    return upper_outliers(_long(a, ["vl_real", "vl_limite_disp"]))


def kruskal_wallis(values: DataFrame, group: str, value: str) -> DataFrame:
    """Kruskal-Wallis H with tie correction, its chi-square p-value and verdict."""
    v = values.filter(F.col(value).isNotNull() & F.col(group).isNotNull())
    ranks = average_rank_table(v, value).select(value, "avg_rank", F.col("_c").alias("t"))
    per = v.groupBy(group, value).agg(F.count(F.lit(1)).alias("c"))
    j = per.join(ranks, value)
    rj = j.groupBy(group).agg(F.sum(F.col("avg_rank") * F.col("c")).alias("r"), F.sum("c").alias("nj"))
    a = rj.agg(F.count(F.lit(1)).alias("groups"), F.sum("nj").alias("n"),
               F.sum(F.col("r") * F.col("r") / F.col("nj")).alias("srn"))
    ties = ranks.agg(F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("tie"))
    s = with_scalars(a, ties)
    n = F.col("n").cast("double")
    h = (12.0 / (n * (n + 1)) * F.col("srn") - 3 * (n + 1)) / (1 - F.col("tie") / (n * n * n - n))
    s = s.select("groups", "n", h.alias("h_stat"), (F.col("groups") - 1).alias("df"))
    s = s.withColumn("p_value", chi2_pvalue(F.col("h_stat"), F.col("df")))
    return s.withColumn("differ", F.col("p_value") <= 0.05)


def kruskal_wallis_mcc(spark: SparkSession, root: str) -> DataFrame:
    """Do valid brand-A amounts differ across merchant categories?"""
    return kruskal_wallis(valid_amounts(spark, root, ["A"]), "ds_mcc", "vl_real")


def chi_square_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Goodness of fit of valid brand-A transactions per weekday against a uniform spread."""
    tx = valid_transactions(spark, root, ["A"])
    # ISO weekday 1 = Monday .. 7 = Sunday
    wd = ((F.dayofweek("dt_autorizacao") + 5) % 7) + 1
    c = tx.groupBy(wd.alias("wd")).agg(F.count(F.lit(1)).alias("o"))
    tot = c.agg(F.coalesce(F.sum("o"), F.lit(0)).alias("total"))
    grid = tot.select("total", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("wd"))
    g = grid.join(c, "wd", "left").withColumn("o", F.coalesce("o", F.lit(0)))
    e = F.col("total") / 7.0
    s = g.groupBy("total").agg(F.sum(F.try_divide((F.col("o") - e) * (F.col("o") - e), e)).alias("chi2"))
    s = s.select(F.col("total").cast("long").alias("total"), "chi2", F.lit(6).cast("long").alias("df"))
    s = s.withColumn("p_value", chi2_pvalue(F.col("chi2"), F.col("df")))
    return s.withColumn("uniform", F.col("p_value") > 0.05)


def quantile_bin(x: Column, edges: list[Column]) -> Column:
    """Smallest k (1-based) with x <= edge_k; values above every edge get the last bin."""
    e = None
    for k, edge in enumerate(edges, start=1):
        e = F.when(x <= edge, F.lit(k)) if e is None else e.when(x <= edge, F.lit(k))
    return e.otherwise(F.lit(len(edges)))


def quantile_edges_row(df: DataFrame, value: str, q: int, prefix: str = "e") -> DataFrame:
    """One row with the q equal-frequency edges e1..eq (exact percentiles at k/q)."""
    probs = [k / q for k in range(1, q + 1)]
    return quantile_row(df, value, probs, [f"{prefix}{k}" for k in range(1, q + 1)]).drop("n")


def population_stability(spark: SparkSession, root: str, ref_month: str = PSI_REF_MONTH,
                         new_month: str = PSI_NEW_MONTH) -> DataFrame:
    """PSI of valid brand-A amounts between two months, by reference-decile thresholds."""
    months = [_d(f"{m}-01") for m in (ref_month, new_month)]
    either = F.col("day").between(months[0], F.last_day(months[0])) | F.col("day").between(months[1], F.last_day(months[1]))
    v = stored_purchases(spark, root).filter(either & (F.col("brand") == "A") & F.col("vl_real").isNotNull()) \
        .select(F.date_format("day", "yyyy-MM").alias("m"), "vl_real")
    ref = v.filter(F.col("m") == ref_month)
    edges = quantile_edges_row(ref, "vl_real", 10)
    rb = with_scalars(ref, edges).withColumn(
        "b", quantile_bin(F.col("vl_real"), [F.col(f"e{k}") for k in range(1, 11)]))
    thr = rb.filter(F.col("b") <= 9).groupBy("b").agg(F.max("vl_real").alias("c"))
    thr_row = thr.agg(*[F.max(F.when(F.col("b") == k, F.col("c"))).alias(f"c{k}") for k in range(1, 10)])
    both = v.filter(F.col("m").isin(ref_month, new_month))
    cond = None
    for k in range(1, 10):
        c = F.col(f"c{k}")
        cond = F.when(F.col("vl_real") <= c, F.lit(k)) if cond is None else cond.when(F.col("vl_real") <= c, k)
    binned = with_scalars(both, thr_row).withColumn("bin", cond.otherwise(F.lit(10)))
    counts = binned.groupBy("bin").agg(F.count(F.when(F.col("m") == ref_month, 1)).alias("n1"),
                                       F.count(F.when(F.col("m") == new_month, 1)).alias("n2"))
    totals = binned.agg(F.count(F.when(F.col("m") == ref_month, 1)).alias("t1"),
                        F.count(F.when(F.col("m") == new_month, 1)).alias("t2"))
    grid = with_scalars(thr_row, totals).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(10))).alias("bin"))
    thr_col = F.coalesce(*[F.when(F.col("bin") == k, F.col(f"c{k}")) for k in range(1, 10)])
    g = grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"), thr_col.alias("threshold"),
        F.try_divide(F.coalesce("n1", F.lit(0)), F.col("t1").cast("double")).alias("d1"),
        F.try_divide(F.coalesce("n2", F.lit(0)), F.col("t2").cast("double")).alias("d2"))
    g = g.withColumn("psi_part", F.when((F.col("d1") > 0) & (F.col("d2") > 0),
                                        (F.col("d1") - F.col("d2")) * F.log(F.col("d1") / F.col("d2"))))
    w = Window.partitionBy(F.lit(1))
    g = g.withColumn("psi", F.coalesce(F.sum("psi_part").over(w), F.lit(0.0)))
    return g.withColumn("verdict", F.when(F.col("psi") < 0.1, "none").when(F.col("psi") <= 0.25, "slight")
                        .otherwise("significant"))


def period_spend(spark: SparkSession, root: str, p1=PERIOD1, p2=PERIOD2) -> DataFrame:
    """Per customer active in either period: spend before (period 1) and after (period 2), 0 if none."""
    tx = stored_purchases(spark, root)
    in1 = F.col("day").between(_d(p1[0]), _d(p1[1]))
    in2 = F.col("day").between(_d(p2[0]), _d(p2[1]))
    t = tx.filter(in1 | in2)
    return t.groupBy("nr_cpf").agg(F.coalesce(F.sum(F.when(in1, F.col("vl_real"))), F.lit(0.0)).alias("before"),
                                   F.coalesce(F.sum(F.when(in2, F.col("vl_real"))), F.lit(0.0)).alias("after"))


def paired_before_after(spark: SparkSession, root: str, p1=PERIOD1, p2=PERIOD2, k: float = 5.0) -> DataFrame:
    """Paired t-test of spend after minus before, on customers inside both upper fences."""
    ps = period_spend(spark, root, p1, p2)
    fb = quantile_row(ps, "before", [0.25, 0.75], ["b25", "b75"]).drop("n")
    fa = quantile_row(ps, "after", [0.25, 0.75], ["a25", "a75"]).drop("n")
    j = with_scalars(with_scalars(ps, fb), fa)
    keep = ((F.col("before") > 0) & (F.col("before") < F.col("b75") + k * (F.col("b75") - F.col("b25")))
            & (F.col("after") > 0) & (F.col("after") < F.col("a75") + k * (F.col("a75") - F.col("a25"))))
    j = j.withColumn("keep", keep).withColumn("d", F.col("after") - F.col("before"))
    s = j.agg(F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("keep"), 1)).alias("kept"),
              F.avg(F.when(F.col("keep"), F.col("before"))).alias("mean_before"),
              F.avg(F.when(F.col("keep"), F.col("after"))).alias("mean_after"),
              F.avg(F.when(F.col("keep"), F.col("d"))).alias("md"),
              F.stddev_samp(F.when(F.col("keep"), F.col("d"))).alias("sd"))
    t = F.try_divide(F.col("md"), F.col("sd") / F.sqrt(F.col("kept").cast("double")))
    s = s.select("customers", "kept", F.try_divide(F.col("kept"), F.col("customers").cast("double")).alias("kept_share"),
                 "mean_before", "mean_after",
                 ((F.try_divide(F.col("mean_after"), F.col("mean_before")) - 1) * 100).alias("pct_change"),
                 t.alias("t_stat"), (F.col("kept") - 1).alias("_df"))
    s = s.withColumn("p_value", t_pvalue(F.col("t_stat"), F.col("_df")))
    return s.withColumn("significant", F.col("p_value") <= 0.05).drop("_df")


def movement(before: Column, after: Column) -> Column:
    return (F.when((before == 0) & (after > 0), "only_after").when((before > 0) & (after == 0), "only_before")
            .when((before > 0) & (after > 0) & (after >= before), "increased")
            .when((before > 0) & (after > 0) & (after < before), "reduced").otherwise("none"))


def movement_segments(spark: SparkSession, root: str, p1=PERIOD1, p2=PERIOD2) -> DataFrame:
    """Customers by how their spend moved between the two periods."""
    ps = period_spend(spark, root, p1, p2).withColumn("movement", movement(F.col("before"), F.col("after")))
    g = ps.groupBy("movement").agg(F.count(F.lit(1)).alias("customers"), F.sum("before").alias("spend_before"),
                                   F.sum("after").alias("spend_after"))
    w = Window.partitionBy(F.lit(1))
    return g.select("movement", "customers", (F.col("customers") / F.sum("customers").over(w)).alias("share"),
                    "spend_before", "spend_after")


_FIT_SCHEMA = T.StructType([T.StructField("distribution", T.StringType()), T.StructField("params", T.StringType()),
                            T.StructField("sse", T.DoubleType())])


def _fit_scores(pdf: pd.DataFrame) -> pd.DataFrame:
    """Squared error between histogram density and moment-fitted densities (one small frame)."""
    from math import lgamma
    r = pdf.iloc[0]
    x = np.asarray(r["centers"], dtype=float)
    dens = np.asarray(r["density"], dtype=float)
    mean, sd, lm, ls, lo, hi = (float(r[k]) for k in ("mean", "sd", "lmean", "lsd", "lo", "hi"))
    out = []

    def add(name, params, pdfv):
        out.append((name, params, float(np.sum((dens - pdfv) ** 2))))

    add("normal", f"mu={mean:.6g}, sigma={sd:.6g}", np.exp(-0.5 * ((x - mean) / sd) ** 2) / (sd * math.sqrt(2 * math.pi)))
    pos = x > 0
    ln = np.zeros_like(x)
    ln[pos] = np.exp(-0.5 * ((np.log(x[pos]) - lm) / ls) ** 2) / (x[pos] * ls * math.sqrt(2 * math.pi))
    add("lognormal", f"mu={lm:.6g}, sigma={ls:.6g}", ln)
    if mean > 0:
        k, th = mean * mean / (sd * sd), sd * sd / mean
        g = np.zeros_like(x)
        g[pos] = np.exp((k - 1) * np.log(x[pos]) - x[pos] / th - lgamma(k) - k * math.log(th))
        add("gamma", f"k={k:.6g}, theta={th:.6g}", g)
        lam = 1.0 / mean
        add("exponential", f"lambda={lam:.6g}", np.where(x >= 0, lam * np.exp(-lam * x), 0.0))
    span = hi - lo
    if span > 0:
        m, v = (mean - lo) / span, (sd / span) ** 2
        common = m * (1 - m) / v - 1 if v > 0 else -1
        if common > 0:
            a, b = m * common, (1 - m) * common
            z = np.clip((x - lo) / span, 1e-12, 1 - 1e-12)
            lb = lgamma(a) + lgamma(b) - lgamma(a + b)
            add("beta", f"a={a:.6g}, b={b:.6g}, lo={lo:.6g}, hi={hi:.6g}",
                np.exp((a - 1) * np.log(z) + (b - 1) * np.log(1 - z) - lb) / span)
    return pd.DataFrame(out, columns=["distribution", "params", "sse"])


def fit_distributions(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Candidate distributions for valid brand-A amounts, fitted by moments and ranked by
    squared error against the histogram density (smallest error first).

    Spark reduces the amounts to moments and a histogram; the densities of the
    candidates are then evaluated on that one small row.
    """
    v = valid_amounts(spark, root, ["A"]).select("vl_real")
    st = v.agg(F.count(F.lit(1)).alias("n"), F.avg("vl_real").alias("mean"), F.stddev_samp("vl_real").alias("sd"),
               F.min("vl_real").alias("lo"), F.max("vl_real").alias("hi"),
               F.avg(F.when(F.col("vl_real") > 0, F.log("vl_real"))).alias("lmean"),
               F.stddev_samp(F.when(F.col("vl_real") > 0, F.log("vl_real"))).alias("lsd"))
    st = st.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    b = with_scalars(v, st).withColumn("bin", F.when(F.col("w") == 0, 1).otherwise(
        F.least(F.floor((F.col("vl_real") - F.col("lo")) / F.col("w")) + 1, F.lit(bins))))
    h = b.groupBy("bin").agg(F.count(F.lit(1)).alias("c"))
    grid = st.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    g = grid.join(h, "bin", "left").withColumn("c", F.coalesce("c", F.lit(0)))
    g = g.withColumn("center", F.col("lo") + (F.col("bin") - 0.5) * F.col("w")) \
        .withColumn("dens", F.try_divide(F.col("c"), F.col("n") * F.col("w")))
    row = g.groupBy("mean", "sd", "lmean", "lsd", "lo", "hi").agg(
        F.sort_array(F.collect_list(F.struct("bin", "center", "dens"))).alias("s"))
    row = row.select("mean", "sd", "lmean", "lsd", "lo", "hi", F.col("s.center").alias("centers"),
                     F.col("s.dens").alias("density"), F.lit(1).alias("_k"))
    fits = row.groupBy("_k").applyInPandas(_fit_scores, _FIT_SCHEMA)
    w = Window.partitionBy(F.lit(1)).orderBy("sse")
    return fits.withColumn("rank", F.row_number().over(w))


def quantile_bins_by_group(spark: SparkSession, root: str, edges_path: str | None = None) -> DataFrame:
    """Decile of each valid amount within its merchant category, with the decile's edges.

    The eleven edges of each category are also written to ``edges_path``.
    """
    tx = valid_amounts(spark, root).filter(~F.isnan("vl_real")).select("brand", "id_transaction", "ds_mcc", "vl_real")
    rows, edges = quantile_bins(tx, "vl_real", 10, ["ds_mcc"], ["brand", "id_transaction"])
    edges.select("ds_mcc", *[F.get("edges", F.lit(k)).alias(f"e{k}") for k in range(11)]) \
        .write.parquet(edges_path or state_folder(spark, "exports", f"amount-deciles-{uuid.uuid4().hex}"))
    return rows.select("brand", "id_transaction", "ds_mcc", "vl_real", F.col("bin").cast("int").alias("decile"),
                       F.get("edges", F.col("bin") - 1).alias("lower_edge"), F.get("edges", "bin").alias("upper_edge"))


def amount_normality_by_mcc(spark: SparkSession, root: str) -> DataFrame:
    """One-sided Kolmogorov-Smirnov distances of log amounts from the normal distribution, per merchant category.

    Works on distinct amounts with their counts; how many lie below each is a running sum
    over slices, so a large category is no single task.
    """
    v = valid_amounts(spark, root).filter((F.col("vl_real") > 0) & (F.col("vl_real") < float("inf")) & ~F.isnan("vl_real"))
    counts = running_total(value_counts(v, "vl_real", ["ds_mcc"]), ["vl_real"], "_c", ["ds_mcc"], "upto")
    stats = v.groupBy("ds_mcc").agg(F.count(F.lit(1)).alias("n"), F.avg(F.log("vl_real")).alias("mean_log"),
                                    F.when(F.min("vl_real") == F.max("vl_real"), 0.0)
                                    .otherwise(F.stddev_pop(F.log("vl_real"))).alias("std_log")).checkpoint()
    z = F.try_divide(F.log("vl_real") - F.col("mean_log"), F.col("std_log"))
    share = null_safe_join(counts, stats, ["ds_mcc"]).withColumn("f", normal_cdf(z))
    gaps = share.groupBy("ds_mcc").agg(F.max(F.col("f") - (F.col("upto") - F.col("_c")) / F.col("n")).alias("d_less"),
                                       F.max(F.col("upto") / F.col("n") - F.col("f")).alias("d_greater"))
    return null_safe_join(stats, gaps, ["ds_mcc"]).withColumn("p_less", F.exp(-2 * F.col("n") * F.col("d_less") * F.col("d_less")))
