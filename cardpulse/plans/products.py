"""Product-view studies of session interest: rates and tests per product type,
target encoding, quartile codes, imputation, information value, AUC and
correlations of the product attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.functions.tails import normal_pvalue
from cardpulse.operators.correlation import column_facts, pearson_pairs, spearman_pairs
from cardpulse.operators.joins import with_scalars
from cardpulse.operators.ordering import average_rank_table, exact_quantiles, quantile_row
from cardpulse.plans.distribution import quantile_bin, quantile_edges_row
from cardpulse.sources.tables import read_table

NUMERIC = ("item_price", "altura", "capacidade_l", "largura", "peso", "profundidade")
CATEGORICAL = ("tem_tampa", "tempo_garantia", "tipo_produto", "marca", "cor", "tipo_wok", "para_lava_loucas")
TEXT_IMPUTED = CATEGORICAL
Z95 = 1.959964


def views(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_views")


def _rates(v: DataFrame) -> DataFrame:
    return v.groupBy("tipo_produto").agg(F.count(F.lit(1)).alias("n"),
                                         F.sum("interested").cast("long").alias("x"))


def interest_rate_tests(spark: SparkSession, root: str) -> DataFrame:
    """Pooled two-proportion z-test of interest rate for every pair of product types.

    The per-type table has one row per product type; its pairs are the output.
    """
    r = _rates(views(spark, root)).filter(F.col("tipo_produto").isNotNull())
    a = r.select(F.col("tipo_produto").alias("type_a"), F.col("n").alias("na"), F.col("x").alias("xa"))
    b = r.select(F.col("tipo_produto").alias("type_b"), F.col("n").alias("nb"), F.col("x").alias("xb"))
    p = a.join(b, F.col("type_a") < F.col("type_b"))
    pool = (F.col("xa") + F.col("xb")) / (F.col("na") + F.col("nb"))
    den = F.sqrt(pool * (1 - pool) * (1 / F.col("na") + 1 / F.col("nb")))
    p = p.select("type_a", "type_b", (F.col("xa") / F.col("na")).alias("rate_a"),
                 (F.col("xb") / F.col("nb")).alias("rate_b"),
                 F.try_divide(F.col("xa") / F.col("na") - F.col("xb") / F.col("nb"), den).alias("z"))
    p = p.withColumn("p_value", normal_pvalue(F.col("z")))
    return p.withColumn("similar", F.col("p_value") > 0.05)


def interest_rate_confint(spark: SparkSession, root: str) -> DataFrame:
    """Interest rate per product type with a normal-approximation 95 % interval."""
    r = _rates(views(spark, root))
    r = r.withColumn("rate", F.col("x") / F.col("n")) \
        .withColumn("se", F.sqrt(F.col("rate") * (1 - F.col("rate")) / F.col("n")))
    return r.select("tipo_produto", "n", "x", "rate", "se", (F.col("rate") - Z95 * F.col("se")).alias("lower"),
                    (F.col("rate") + Z95 * F.col("se")).alias("upper"))


def smoothed_mean(df: DataFrame, by: str, target: str, m: float) -> DataFrame:
    """(n_g·mean_g + m·mean) / (n_g + m) per value of ``by`` (null is a value)."""
    overall = df.agg(F.avg(target).alias("_mean"))
    g = df.groupBy(by).agg(F.count(F.lit(1)).alias("n_g"), F.avg(target).alias("mean_g"))
    g = with_scalars(g, overall)
    return g.select(by, "n_g", "mean_g",
                    ((F.col("n_g") * F.col("mean_g") + m * F.col("_mean")) / (F.col("n_g") + m)).alias("smooth"))


def smoothed_target_mean(spark: SparkSession, root: str, m: float = 10.0) -> DataFrame:
    """Smoothed interest rate per brand of product."""
    return smoothed_mean(views(spark, root), "marca", "interested", m)


def category_target_rate(spark: SparkSession, root: str) -> DataFrame:
    """Row share and mean interest of each value of each categorical attribute (null kept)."""
    v = views(spark, root)
    long = v.select("interested", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORICAL])).alias("s")) \
        .select("s.column_name", "s.value", "interested")
    g = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"), F.avg("interested").alias("target_rate"))
    w = Window.partitionBy("column_name")
    return g.select("column_name", "value", "n", (F.col("n") / F.sum("n").over(w)).alias("share"), "target_rate")


def _numeric_long(v: DataFrame, keep=("item_id", "session_id")) -> DataFrame:
    return v.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in NUMERIC])).alias("s")) \
        .select(*keep, "s.column_name", "s.value")


def quartile_letters(spark: SparkSession, root: str) -> DataFrame:
    """Each view's numeric attributes coded A (< p25), B, C, D (>= p75); null stays null."""
    long = _numeric_long(views(spark, root))
    q = quantile_row(long, "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], by=["column_name"])
    # one row per attribute: broadcast
    j = long.join(F.broadcast(q), "column_name", "left")
    x = F.col("value")
    letter = (F.when(x < F.col("p25"), "A").when(x < F.col("p50"), "B").when(x < F.col("p75"), "C")
              .when(x >= F.col("p75"), "D"))
    return j.select("item_id", "session_id", "column_name", "value", letter.alias("letter"))


def fill_values(df: DataFrame, numeric, text) -> DataFrame:
    """One row: exact median of each numeric column and most frequent value of each text column
    (ties broken by the smallest value)."""
    parts = []
    if numeric:
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in numeric]))
            .alias("s")).select("s.*")
        med = exact_quantiles(long, "x", [0.5], by=["column_name"])
        parts.append(med.agg(*[F.max(F.when(F.col("column_name") == c, F.col("q"))).alias(c) for c in numeric]))
    if text:
        tl = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in text])).alias("s")).select("s.*") \
            .filter(F.col("v").isNotNull())
        counts = tl.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("c"))
        w = Window.partitionBy("column_name").orderBy(F.col("c").desc(), F.col("v").asc())
        modes = counts.withColumn("r", F.row_number().over(w)).filter(F.col("r") == 1)
        parts.append(modes.agg(*[F.max(F.when(F.col("column_name") == c, F.col("v"))).alias(c) for c in text]))
    out = parts[0]
    for p in parts[1:]:
        out = with_scalars(out, p)
    return out


def impute(df: DataFrame, fills: DataFrame, numeric, text) -> DataFrame:
    """Replace nulls with the one-row ``fills`` values, keeping every row and column order."""
    f = fills.select(*[F.col(c).alias(f"__f_{c}") for c in list(numeric) + list(text)])
    j = with_scalars(df, f)
    return j.select(*[F.coalesce(F.col(c), F.col(f"__f_{c}")).alias(c) if c in numeric or c in text else F.col(c)
                      for c in df.columns])


def impute_product_views(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing product attributes: numeric with the exact median, text with the mode."""
    v = views(spark, root)
    return impute(v, fill_values(v, NUMERIC, TEXT_IMPUTED), NUMERIC, TEXT_IMPUTED)


def woe_iv(df: DataFrame, x: str, y: str, q: int = 10) -> DataFrame:
    """Weight of evidence and information value of ``q`` equal-frequency bins of ``x``."""
    edges = quantile_edges_row(df.filter(F.col(x).isNotNull()), x, q)
    b = with_scalars(df.filter(F.col(x).isNotNull()), edges) \
        .withColumn("bin", quantile_bin(F.col(x), [F.col(f"e{k}") for k in range(1, q + 1)]))
    g = b.groupBy("bin").agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.count(F.lit(1)).alias("n"),
                             F.sum(y).cast("long").alias("events"))
    g = g.withColumn("non_events", F.col("n") - F.col("events"))
    w = Window.partitionBy(F.lit(1))
    pe = F.try_divide(F.col("events"), F.sum("events").over(w).cast("double"))
    pn = F.try_divide(F.col("non_events"), F.sum("non_events").over(w).cast("double"))
    g = g.withColumn("pe", pe).withColumn("pn", pn)
    g = g.withColumn("woe", F.when((F.col("pe") > 0) & (F.col("pn") > 0), F.log(F.col("pn") / F.col("pe"))))
    g = g.withColumn("iv_part", (F.col("pn") - F.col("pe")) * F.col("woe"))
    g = g.withColumn("iv", F.coalesce(F.sum("iv_part").over(w), F.lit(0.0)))
    return g.select(F.col("bin").cast("int").alias("bin"), "lo", "hi", "n", "events", "non_events", "woe",
                    "iv_part", "iv")


def woe_iv_price(spark: SparkSession, root: str) -> DataFrame:
    """Information value of price deciles for session interest."""
    return woe_iv(views(spark, root), "item_price", "interested", 10)


def rank_auc(long: DataFrame, by: str, value: str, label: str) -> DataFrame:
    """ROC AUC of ``value`` as a score for ``label`` per ``by`` group, from average ranks."""
    t = average_rank_table(long.filter(F.col(value).isNotNull()), value, by=[by],
                           extra_aggs=[F.sum(F.col(label)).alias("_pos")])
    g = t.groupBy(by).agg(F.sum(F.col("avg_rank") * F.col("_pos")).alias("rs"),
                          F.sum("_pos").cast("long").alias("n_pos"), F.sum("_c").alias("_n"))
    g = g.withColumn("n_neg", F.col("_n") - F.col("n_pos"))
    auc = F.try_divide(F.col("rs") - F.col("n_pos") * (F.col("n_pos") + 1) / 2.0,
                       (F.col("n_pos") * F.col("n_neg")).cast("double"))
    return g.select(by, "n_pos", "n_neg", auc.alias("auc"))


def feature_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of each numeric product attribute as a score for session interest."""
    v = views(spark, root)
    long = v.select("interested", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("x")) for c in NUMERIC])).alias("s")) \
        .select("s.feature", "s.x", "interested")
    return rank_auc(long, "feature", "x", "interested")


CORR_COLUMNS = NUMERIC + ("interested",)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson and Spearman correlation of every ordered pair of numeric attributes and interest."""
    v = views(spark, root).select(*CORR_COLUMNS)
    cols = list(CORR_COLUMNS)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    facts = column_facts(v, cols)
    both = pearson_pairs(v, pairs).withColumn("method", F.lit("pearson")) \
        .unionByName(spearman_pairs(v, pairs, facts).withColumn("method", F.lit("spearman")))
    # the result has two rows per column pair (bounded by the column count): read it
    # back once and mirror it, instead of running the ranking plan a second time
    rows = both.select("method", "col_a", "col_b", "n", "corr").collect()
    out = [tuple(r) for r in rows] + [(m, b, a, n, c) for m, a, b, n, c in rows if a != b]
    return spark.createDataFrame(out, "method string, col_a string, col_b string, n long, corr double")


def one_hot(df: DataFrame, cols, sep: str = "_") -> tuple[DataFrame, list[str]]:
    """0/1 column per non-null value of each categorical column (null gives 0 everywhere).

    The value lists are read once from the data: they are the schema of the
    encoded table, bounded by the categories' cardinality.
    """
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in cols])).alias("s")) \
        .select("s.*").filter(F.col("v").isNotNull()).distinct().collect()
    names = []
    exprs = []
    for c in cols:
        for v in sorted(r["v"] for r in values if r["c"] == c):
            nm = f"{c}{sep}{v}"
            names.append(nm)
            exprs.append(F.when(F.col(c) == v, 1).otherwise(0).alias(nm))
    other = [F.col(c) for c in df.columns if c not in cols]
    return df.select(*other, *exprs), names


def find_correlations(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Attribute pairs, categories one-hot encoded, with |Spearman| above ``threshold`` and below 1."""
    v = views(spark, root).drop("item_id", "session_id")
    enc, names = one_hot(v, CATEGORICAL)
    cols = sorted(list(CORR_COLUMNS) + names)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    safe = {c: f"k{i}" for i, c in enumerate(cols)}
    back = F.create_map(*[x for c, k in safe.items() for x in (F.lit(k), F.lit(c))])
    enc = enc.select(*[F.col(f"`{c}`").alias(k) for c, k in safe.items()])
    keys = [(safe[a], safe[b]) for a, b in pairs]
    facts = column_facts(enc, list(safe.values()))
    # binary one-hot columns need no ranking: only numeric pairs are ranked per pair
    s = spearman_pairs(enc, keys, facts)
    s = s.filter((F.abs("corr") > threshold) & (F.abs("corr") != 1))
    return s.select(back[F.col("col_a")].alias("col_a"), back[F.col("col_b")].alias("col_b"), "corr")
