"""End-to-end studies assembled from the library's jobs: the campaign report,
the product-interest case, the customer cluster review, the credit scoring
study and demographic personas.

Each study returns one long DataFrame (section, item, value...) so its parts
stay distributed results; the campaign report also writes every section as a
';'-delimited file.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.functions.columns import band
from cardpulse.functions.tails import normal_pvalue
from cardpulse.operators.correlation import column_facts, pearson_pairs
from cardpulse.operators.joins import with_scalars
from cardpulse.operators.ordering import quantile_row, row_numbers
from cardpulse.plans import campaign as C
from cardpulse.plans.activity import latest_delinquency
from cardpulse.plans import interest as I
from cardpulse.plans import products as P
from cardpulse.plans import profile as PR
from cardpulse.plans.campaign import CAMPAIGN_END, CAMPAIGN_START, export_delimited, rank_bin
from cardpulse.plans.distribution import upper_outliers
from cardpulse.plans.models import SEGMENT_FEATURES, silhouette_by_cluster, standardised_customers
from cardpulse.session import ensure_checkpoint_dir
from cardpulse.sources.tables import read_table

LONG = "section string, item string, value double"


def _long(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame([(s, i, None if v is None else float(v)) for s, i, v in rows], LONG)


def campaign_report(spark: SparkSession, root: str, start: str = CAMPAIGN_START, end: str = CAMPAIGN_END,
                    out_dir: str | None = None) -> DataFrame:
    """Full target/control report: every section computed and written as ';'-delimited text.

    Each section is checkpointed once, then written by all of its partitions in
    parallel (a per-member section can be as large as the campaign), so no
    section is funnelled through a single task. Returns one row per section
    with its row count and folder.
    """
    if out_dir is None:
        out_dir = os.path.join(ensure_checkpoint_dir(spark), "reports", f"campaign-{uuid.uuid4().hex[:8]}")
    sections = {
        "conversion": C.campaign_conversion(spark, root, start, end),
        "lift_tests": C.campaign_lift_tests(spark, root, start, end),
        "prior_bands": C.campaign_prior_bands(spark, root, start, end),
        "daily_curve": C.campaign_daily_curve(spark, root, start, end),
        "first_purchase": C.campaign_first_purchase(spark, root, start, end),
        "recency_conversion": C.campaign_recency_conversion(spark, root, start, end),
        "delinquency_split": C.campaign_delinquency_split(spark, root, start, end),
        "ks_spend": C.ks_spend_by_group(spark, root, start, end),
        "uplift_by_decile": C.uplift_by_decile(spark, root, start, end),
        "profile_marginals": PR.profile_marginals(spark, root, start),
        "segment_lift": PR.segment_lift_report(spark, root, start),
    }

    def write(name, df):
        path = os.path.join(out_dir, name)
        df = df.checkpoint(eager=True)
        export_delimited(df, path, single_file=False)
        return name, df.count(), path

    with ThreadPoolExecutor(max_workers=4) as pool:
        done = list(pool.map(lambda kv: write(*kv), sections.items()))
    return spark.createDataFrame(done, "section string, rows long, path string")


#: Months of each warranty; a lifetime one stands for ten years.
WARRANTY_MONTHS = {"3 meses": 3, "6 meses": 6, "1 ano": 12, "2 anos": 24, "vitalicia": 120}
YES_NO = {"SIM": 1, "NAO": 0}


def recoded_views(views: DataFrame) -> DataFrame:
    """Product views with warranty, lid and dishwasher answers as numbers (null where none is given)."""
    def number(c: str, codes: dict[str, int]) -> Column:
        return F.try_element_at(F.create_map(*[F.lit(x) for kv in codes.items() for x in kv]), F.coalesce(c, F.lit(""))).cast("double")

    return views.withColumns({"garantia_meses": number("tempo_garantia", WARRANTY_MONTHS), "tampa": number("tem_tampa", YES_NO),
                              "lava_loucas": number("para_lava_loucas", YES_NO)})


def product_interest_case(spark: SparkSession, root: str, seed: int = I.SEED) -> DataFrame:
    """Product-interest study: imputation, recoding, outliers, correlations, clusters, encoding,
    scaling, oversampling, two models and their confusion at thresholds 0.5 and 0.7."""
    v = P.views(spark, root)
    rows = []
    nulls = v.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in P.NUMERIC + P.CATEGORICAL]).collect()[0]
    rows += [("nulls_before_impute", c, nulls[c]) for c in P.NUMERIC + P.CATEGORICAL]
    imputed = P.impute(v, P.fill_values(v, P.NUMERIC, P.CATEGORICAL), P.NUMERIC, P.CATEGORICAL)
    after = imputed.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in P.NUMERIC]).collect()[0]
    rows += [("nulls_after_impute", c, after[c]) for c in P.NUMERIC]
    long = imputed.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("x"))
                                              for c in P.NUMERIC])).alias("s")).select("s.*")
    rows += [("upper_outliers", r["column_name"], r["outliers"]) for r in upper_outliers(long).collect()]
    recoded = ("garantia_meses", "tampa", "lava_loucas")
    pairs = [(a, b) for i, a in enumerate(P.NUMERIC) for b in P.NUMERIC[i + 1:]] + [(c, "interested") for c in recoded]
    corr = pearson_pairs(recoded_views(imputed), pairs).collect()
    rows += [("pearson", f"{r['col_a']}~{r['col_b']}", r["corr"]) for r in corr]
    vec = VectorAssembler(inputCols=list(P.NUMERIC), outputCol="raw").transform(imputed)
    vec = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    km = KMeans(k=4, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    sizes = km.transform(vec).groupBy("cluster").agg(F.count(F.lit(1)).alias("n"),
                                                       F.avg("interested").alias("rate")).collect()
    rows += [("cluster_size", str(r["cluster"]), r["n"]) for r in sizes]
    rows += [("cluster_interest_rate", str(r["cluster"]), r["rate"]) for r in sizes]
    prep = I.Prepared(spark, root, seed)
    bal = I.oversample(prep.train, "label", ["item_id", "session_id"], seed).checkpoint()
    rows += [("train_rows_balanced", str(int(r["label"])), r["count"]) for r in bal.groupBy("label").count().collect()]
    models = {"random_forest": I.interest_forest(100, seed),
              "logistic_regression": LogisticRegression(regParam=0.01, maxIter=100)}

    def fit_and_score(name, est):
        scored = I._prob(est.fit(bal).transform(prep.test))
        conf = I.confusion_at(scored.withColumnRenamed("probability_1", "p"), [0.5, 0.7], score="p",
                              label="interested").collect()
        return I.auc_of(scored), conf

    # the two fits are independent jobs over the same checkpointed input: submit them together
    with ThreadPoolExecutor(max_workers=len(models)) as pool:
        done = [(name, pool.submit(fit_and_score, name, est)) for name, est in models.items()]
        results = [(name, f.result()) for name, f in done]
    for name, (auc, conf) in results:
        rows.append(("auc", name, auc))
        for r in conf:
            for k in ("tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1"):
                rows.append((f"confusion_{r['threshold']:.1f}", f"{name}.{k}", r[k]))
    return _long(spark, rows)


def cluster_review(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Customer cluster review: sizes, silhouette, surrogate forest, feature means and
    quartiles, spend rank bins, pairwise proportion tests and feature correlations."""
    data = standardised_customers(spark, root)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    a = model.transform(data).checkpoint(eager=True)
    rows = []
    sil = silhouette_by_cluster(a, k).groupBy("cluster").agg(F.count(F.lit(1)).alias("n"),
                                                             F.avg("silhouette").alias("s")).collect()
    rows += [("size", str(r["cluster"]), r["n"]) for r in sil]
    rows += [("silhouette", str(r["cluster"]), r["s"]) for r in sil]
    raw = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="rawf").transform(a)
    tr = raw.withColumn("label", F.col("cluster").cast("double"))
    forest = RandomForestClassifier(numTrees=50, seed=seed, featuresCol="rawf", labelCol="label").fit(tr)
    acc = forest.transform(tr).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).collect()[0][0]
    rows.append(("surrogate_forest_accuracy", "all", acc))
    rows += [("surrogate_importance", f, float(x)) for f, x in zip(SEGMENT_FEATURES, forest.featureImportances.toArray())]
    for f in SEGMENT_FEATURES:
        q = quantile_row(a, f, [0.25, 0.5, 0.75], ["q1", "q2", "q3"], by=["cluster"]).collect()
        means = {r["cluster"]: r["m"] for r in a.groupBy("cluster").agg(F.avg(f).alias("m")).collect()}
        for r in q:
            rows += [(f"mean_{f}", str(r["cluster"]), means[r["cluster"]]),
                     (f"q1_{f}", str(r["cluster"]), r["q1"]), (f"median_{f}", str(r["cluster"]), r["q2"]),
                     (f"q3_{f}", str(r["cluster"]), r["q3"])]
    n = a.agg(F.count(F.lit(1)).alias("n"))
    rb = with_scalars(row_numbers(a.select("cpf", "cluster", "spending360"), ["spending360", "cpf"]), n) \
        .withColumn("bin", rank_bin(F.col("rn"), F.col("n"), 5))
    top = rb.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("bin") == 5, 1)).alias("x"))
    ta = top.select(F.col("cluster").alias("ca"), F.col("n").alias("na"), F.col("x").alias("xa"))
    tb = top.select(F.col("cluster").alias("cb"), F.col("n").alias("nb"), F.col("x").alias("xb"))
    pool = (F.col("xa") + F.col("xb")) / (F.col("na") + F.col("nb"))
    z = F.try_divide(F.col("xa") / F.col("na") - F.col("xb") / F.col("nb"),
                     F.sqrt(pool * (1 - pool) * (1 / F.col("na") + 1 / F.col("nb"))))
    # one row per cluster: all cluster pairs
    pz = ta.join(tb, F.col("ca") < F.col("cb")).select("ca", "cb", z.alias("z"))
    pz = pz.withColumn("p", normal_pvalue(F.col("z"))).collect()
    rows += [("top_spend_bin_share_z", f"{r['ca']}~{r['cb']}", r["z"]) for r in pz]
    rows += [("top_spend_bin_share_p", f"{r['ca']}~{r['cb']}", r["p"]) for r in pz]
    pairs = [(x, y) for i, x in enumerate(SEGMENT_FEATURES) for y in SEGMENT_FEATURES[i + 1:]]
    rows += [("pearson", f"{r['col_a']}~{r['col_b']}", r["corr"]) for r in pearson_pairs(a, pairs).collect()]
    return _long(spark, rows)


# Schooling codes from the lowest to the highest education.
SCHOOLING_ORDER = ["ILLITERATE", "INCOMPLETE_ELEMENTARY", "COMPLETE_ELEMENTARY", "INCOMPLETE_HIGH_SCHOOL",
                   "COMPLETE_HIGH_SCHOOL", "INCOMPLETE_TECHNICAL", "COMPLETE_TECHNICAL",
                   "INCOMPLETE_HIGHER_EDUCATION", "COMPLETE_HIGHER_EDUCATION", "INCOMPLETE_POST_GRADUATE",
                   "COMPLETE_POST_GRADUATE", "INCOMPLETE_MASTER", "COMPLETE_MASTER", "INCOMPLETE_DOCTORATE",
                   "COMPLETE_DOCTORATE"]


def credit_applicants(spark: SparkSession, root: str, ref_date: str = "2025-01-01", bad_days: int = 30) -> DataFrame:
    """Latest proposal per customer with recoded attributes and a 0/1 target:
    1 when the customer's latest delinquency snapshot is more than ``bad_days`` past due."""
    p = PR.latest_proposals(spark, root)
    codes = F.create_map(*[x for i, c in enumerate(SCHOOLING_ORDER) for x in (F.lit(c), F.lit(i))])
    ref = F.to_date(F.lit(ref_date))
    x = p.select(F.col("cd_cpf").alias("cpf"), PR.gender(F.col("ds_gender")).alias("genero"),
                 F.coalesce(F.upper("ds_marital_status"), F.lit("UNKNOWN")).alias("marital"),
                 F.coalesce(codes[F.col("ds_schooling")], F.lit(-1)).cast("double").alias("schooling_level"),
                 PR.region(F.col("ds_state_abbreviation")).alias("regiao"),
                 F.coalesce(F.col("vl_renda_declarada"), F.lit(0.0)).alias("income"),
                 F.when(F.year("dt_birth") > 1900, F.datediff(ref, "dt_birth") / 365.25).alias("age"))
    d = latest_delinquency(spark, root).select("cpf", "nr_days_past_due")
    x = x.join(d, "cpf").withColumn("target", (F.coalesce(F.col("nr_days_past_due"), F.lit(0)) > bad_days).cast("int"))
    med = quantile_row(x, "age", [0.5], ["m"]).select("m")
    return with_scalars(x, med).withColumn("age", F.coalesce("age", "m")).drop("m", "nr_days_past_due")


def credit_case(spark: SparkSession, root: str, cost_fn: float = 5.0, cost_fp: float = 1.0,
                seed: int = I.SEED) -> DataFrame:
    """Credit scoring study: target rate per attribute value, undersampled training,
    logistic model, and a threshold sweep with the expected cost of errors."""
    x = credit_applicants(spark, root)
    rows = []
    for c in ("genero", "marital", "regiao"):
        for r in x.groupBy(c).agg(F.avg("target").alias("t")).collect():
            rows.append(("target_rate", f"{c}={r[c]}", r["t"]))
    cats = {c: sorted(r[0] for r in x.select(c).distinct().collect()) for c in ("genero", "marital", "regiao")}
    feats = [F.col("income"), F.col("age"), F.col("schooling_level")]
    names = ["income", "age", "schooling_level"]
    for c, lv in cats.items():
        for v in lv[1:]:
            feats.append((F.col(c) == v).cast("double"))
            names.append(f"{c}_{v}")
    data = x.select("cpf", F.col("target").cast("double").alias("label"),
                    *[f.alias(f"f{i}") for i, f in enumerate(feats)])
    data = VectorAssembler(inputCols=[f"f{i}" for i in range(len(names))], outputCol="raw").transform(data)
    split = I.stratified_split(data.select("cpf", "label", "raw"), "label", 0.2, seed).checkpoint(eager=True)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    split = scaler.fit(split.filter(F.col("split") == "train")).transform(split)
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
    minority = train.groupBy("label").count().agg(F.min("count")).collect()[0][0] or 0
    ranked = row_numbers(train.withColumn("_h", F.xxhash64(F.lit(seed), "cpf")), ["_h", "cpf"], by=["label"])
    under = ranked.filter(F.col("rn") <= minority)
    rows.append(("undersampled_rows", "train", under.count()))
    if under.select("label").distinct().count() < 2:
        return _long(spark, rows)
    m = LogisticRegression(maxIter=100, regParam=0.0).fit(under)
    rows += [("coefficient", n, float(b)) for n, b in zip(names, m.coefficients.toArray())]
    scored = m.transform(test).withColumn("p", vector_to_array("probability")[1])
    conf = I.confusion_at(scored.withColumn("y", F.col("label").cast("int")),
                          [round(0.30 + 0.05 * i, 2) for i in range(8)], score="p", label="y").collect()
    for r in conf:
        t = f"{r['threshold']:.2f}"
        for k in ("tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1"):
            rows.append((f"threshold_{t}", k, r[k]))
        rows.append((f"threshold_{t}", "expected_cost", r["fn"] * cost_fn + r["fp"] * cost_fp))
    return _long(spark, rows)


HIGHER_EDUCATION = SCHOOLING_ORDER[SCHOOLING_ORDER.index("INCOMPLETE_HIGHER_EDUCATION"):]
ANY_INCOME = [None, (0, None)]
# Fifteen personas by stage of life and size of the city, after three for the well-off of the
# leading cities: (name, gender, marital status, age range, city size, regions, leading city
# required, income ranges, schooling). Income None means "not declared"; ranges are [lo, hi) with
# hi None for open. The first rule that fits a customer counts.
PERSONAS = [
    ("graduate woman, leading city", "FEMALE", "SINGLE", (25, None), "grande", None, True, [(3000, None)], HIGHER_EDUCATION),
    ("graduate man, leading city", "MALE", "SINGLE", (25, None), "grande", None, True, [(3000, None)], HIGHER_EDUCATION),
    ("wealthy wife, southern leading city", "FEMALE", "MARRIED", (30, None), "grande", ["Sudeste", "Sul"], True,
     [(5000, None)], None),
    ("single woman, city", "FEMALE", "SINGLE", (18, None), "grande", None, False, ANY_INCOME, None),
    ("single woman, mid-sized town", "FEMALE", "SINGLE", (18, None), "medio", None, False, ANY_INCOME, None),
    ("single woman, small town", "FEMALE", "SINGLE", (18, None), "pequeno", None, False, ANY_INCOME, None),
    ("single man, city", "MALE", "SINGLE", (18, None), "grande", None, False, ANY_INCOME, None),
    ("single man, mid-sized town", "MALE", "SINGLE", (18, None), "medio", None, False, ANY_INCOME, None),
    ("single man, small town", "MALE", "SINGLE", (18, None), "pequeno", None, False, ANY_INCOME, None),
    ("wife, city", "FEMALE", "MARRIED", (18, None), "grande", None, False, ANY_INCOME, None),
    ("wife, mid-sized town", "FEMALE", "MARRIED", (18, None), "medio", None, False, ANY_INCOME, None),
    ("wife, small town", "FEMALE", "MARRIED", (18, None), "pequeno", None, False, ANY_INCOME, None),
    ("husband, city", "MALE", "MARRIED", (18, None), "grande", None, False, ANY_INCOME, None),
    ("husband, mid-sized town", "MALE", "MARRIED", (18, None), "medio", None, False, ANY_INCOME, None),
    ("husband, small town", "MALE", "MARRIED", (18, None), "pequeno", None, False, ANY_INCOME, None),
]
REGION_NAMES = {"CENTRO-OESTE": "Centro-Oeste", "NORDESTE": "Nordeste", "NORTE": "Norte", "SUDESTE": "Sudeste",
                "SUL": "Sul"}


def _persona_condition(rule) -> Column:
    _, gender, marital, (amin, amax), size, regions, capital, incomes, schooling = rule
    c = (F.col("gender") == gender) & (F.col("marital") == marital) & (F.col("city_size") == size)
    if amin is not None:
        c = c & (F.col("age") >= amin)
    if amax is not None:
        c = c & (F.col("age") <= amax)
    if regions:
        c = c & F.col("region").isin(*regions)
    if capital:
        c = c & F.coalesce(F.col("is_capital"), F.lit(False))
    inc = None
    for r in incomes:
        if r is None:
            e = F.col("income").isNull()
        else:
            lo, hi = r
            e = F.col("income") >= lo if hi is None else (F.col("income") >= lo) & (F.col("income") < hi)
        inc = e if inc is None else inc | e
    c = c & inc
    if schooling:
        c = c & F.col("schooling").isin(*schooling)
    return F.coalesce(c, F.lit(False))


def persona_segments(spark: SparkSession, root: str, ref_date: str = "2025-01-01",
                     localities: DataFrame | None = None, personas=PERSONAS) -> DataFrame:
    """Persona of each customer's latest proposal by the first matching rule of ``personas`` (null if none).

    City size and whether a city leads its state come from ``localities``
    (nm_locality, city_size, is_capital) when given. Otherwise both are
    estimated from the data: size as the tercile of the number of customers per
    locality (small, medium, large), and the locality with most customers of a
    state as its leading one.
    """
    p = PR.latest_proposals(spark, root)
    ref = F.to_date(F.lit(ref_date))
    base = p.select(F.col("cd_cpf").alias("cpf"), PR.gender(F.col("ds_gender")).alias("gender"),
                    F.upper("ds_marital_status").alias("marital"),
                    F.floor(F.datediff(ref, "dt_birth") / 365.25).alias("age"),
                    PR.region(F.col("ds_state_abbreviation")).alias("_r"),
                    F.when(F.col("vl_renda_declarada") > 0, F.col("vl_renda_declarada")).alias("income"),
                    F.col("ds_schooling").alias("schooling"), "nm_locality",
                    F.col("ds_state_abbreviation").alias("state"))
    names = F.create_map(*[x for k, v in REGION_NAMES.items() for x in (F.lit(k), F.lit(v))])
    base = base.withColumn("region", names[F.col("_r")]).drop("_r")
    if localities is None:
        counts = base.groupBy("nm_locality").agg(F.count(F.lit(1)).alias("n")).filter(F.col("nm_locality").isNotNull())
        edges = quantile_row(counts, "n", [1 / 3, 2 / 3], ["t1", "t2"]).drop("n")
        leading = (base.filter("nm_locality IS NOT NULL AND state IS NOT NULL").groupBy("state", "nm_locality")
                   .agg(F.count(F.lit(1)).alias("n")).groupBy("state")
                   .agg(F.max_by("nm_locality", F.struct("n", "nm_locality")).alias("nm_locality"))
                   .select("nm_locality", F.lit(True).alias("is_capital")).distinct())
        localities = with_scalars(counts, edges).join(leading, "nm_locality", "left").select(
            "nm_locality", band(F.col("n"), [(F.col("n") <= F.col("t1"), "pequeno"),
                                             (F.col("n") <= F.col("t2"), "medio")], "grande").alias("city_size"),
            F.coalesce("is_capital", F.lit(False)).alias("is_capital"))
    x = base.join(localities.select("nm_locality", "city_size", "is_capital"), "nm_locality", "left")
    persona = None
    for rule in personas:
        cond = _persona_condition(rule)
        persona = F.when(cond, F.lit(rule[0])) if persona is None else persona.when(cond, F.lit(rule[0]))
    return x.select("cpf", "gender", "marital", "age", "region", "city_size", "income", persona.alias("persona"))


def publisher_share(audience: DataFrame, billing: DataFrame) -> DataFrame:
    """Yearly share of audience per content provider, from unbilled plus billed monthly audience.

    ``audience`` and ``billing`` hold (ano_mes date, catalog_item_id, contract_id,
    audiencia double). Audience months not yet billed (no billing row for the
    same month, item and contract: an anti join) are added to the billed rows;
    per provider and year: total audience, its share of the year, and the last month seen.
    """
    keys = ["ano_mes", "catalog_item_id", "contract_id"]
    unbilled = audience.join(billing.select(*keys), keys, "left_anti").withColumn("source", F.lit("audience"))
    rows = unbilled.unionByName(billing.withColumn("source", F.lit("billing")), allowMissingColumns=True)
    y = rows.groupBy(F.year("ano_mes").alias("ano"), "contract_id").agg(
        F.coalesce(F.sum("audiencia"), F.lit(0.0)).alias("audiencia"), F.max("ano_mes").alias("max_month"),
        F.sum(F.when(F.col("source") == "billing", F.col("audiencia"))).alias("billed"))
    # one row per year: joined back rather than windowed, so a year is never one task
    years = y.groupBy("ano").agg(F.sum("audiencia").alias("_year_total"))
    return y.join(years, "ano").withColumn(
        "share", F.round(F.try_divide(F.col("audiencia"), F.col("_year_total")), 4)).drop("_year_total")
