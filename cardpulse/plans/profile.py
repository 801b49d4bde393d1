"""Customer profiles: demographic bands, transaction history, contact details,
and the profile tables that compare campaign groups.

The history metrics are one conditional aggregation per customer (a single
pass over the transactions with map-side partial sums); the profile reports
pre-aggregate members to the full cross of dimensions before any further
grouping, so the wide grouping-set expansion runs over a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.functions.columns import band, padded_digits, squeeze_ws, strip_ws
from cardpulse.operators.joins import latest_per_key, with_scalars
from cardpulse.plans.campaign import CAMPAIGN_START
from cardpulse.sources.authorizations import valid_transactions
from cardpulse.sources.members import CONTROL, TARGET, campaign_members
from cardpulse.sources.tables import read_table

REF_DATE = "2025-01-01"
PROFILE_DIMS = ("genero", "regiao", "renda_band", "idade_conta", "faixa_idade", "estado")

# Two-letter states of each region; any other value is "Z-OUTROS".
REGIONS = {
    "CENTRO-OESTE": ["DF", "GO", "MS", "MT"],
    "NORDESTE": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "NORTE": ["AC", "AM", "AP", "PA", "RO", "RR", "TO"],
    "SUDESTE": ["ES", "MG", "RJ", "SP"],
    "SUL": ["PR", "RS", "SC"],
}
OTHER_REGION = "Z-OUTROS"


def _d(s: str) -> Column:
    return F.to_date(F.lit(s))


def history_metrics(tx: DataFrame, ref_date: str) -> DataFrame:
    """Per customer, over valid days before ``ref_date``: 90/360-day and lifetime
    spend and transactions, and days since the last purchase."""
    ref = _d(ref_date)
    h = tx.filter(F.col("day") < ref)
    in90 = F.col("day") >= F.date_sub(ref, 90)
    in360 = F.col("day") >= F.date_sub(ref, 360)
    return h.groupBy(F.col("nr_cpf").alias("cpf")).agg(
        F.coalesce(F.sum(F.when(in90, F.col("vl_real"))), F.lit(0.0)).alias("spending90"),
        F.count(F.when(in90, 1)).alias("transacoes90"),
        F.coalesce(F.sum(F.when(in360, F.col("vl_real"))), F.lit(0.0)).alias("spending360"),
        F.count(F.when(in360, 1)).alias("transacoes360"),
        F.coalesce(F.sum("vl_real"), F.lit(0.0)).alias("spending_hist"),
        F.count(F.lit(1)).alias("transacoes_hist"),
        F.datediff(ref, F.max("day")).alias("recencia"))


def customer_spend_windows(spark: SparkSession, root: str, ref_date: str = REF_DATE) -> DataFrame:
    """Per customer: spend and transactions in the 90 and 360 days before ``ref_date``,
    lifetime totals and recency in days."""
    m = history_metrics(valid_transactions(spark, root), ref_date)
    return m.select("cpf", "spending90", "transacoes90", "spending360", "transacoes360", "spending_hist",
                    "transacoes_hist", "recencia")


def top_mcc_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's merchant categories with the most valid transactions (ties kept)."""
    tx = valid_transactions(spark, root).filter(F.col("ds_mcc").isNotNull())
    per = tx.groupBy(F.col("nr_cpf").alias("cpf"), "ds_mcc").agg(
        F.count_distinct("id_transaction").alias("transacoes"))
    # one row per (customer, category): the window holds at most the category count per customer
    w = Window.partitionBy("cpf")
    return per.withColumn("_m", F.max("transacoes").over(w)).filter(F.col("transacoes") == F.col("_m")).drop("_m")


def gender(c: Column) -> Column:
    return F.when(c.isin("F", "FEMALE"), F.lit("FEMALE")).when(c.isin("M", "MALE"), F.lit("MALE")).otherwise(F.lit(""))


def region(c: Column) -> Column:
    return band(c, [(c.isin(*states), name) for name, states in REGIONS.items()], OTHER_REGION)


def income_band(c: Column) -> Column:
    # declared monthly income bands, upper edge inclusive; null stays null
    return (F.when(c <= 1000, "A").when(c <= 2000, "B").when(c <= 3000, "C").when(c <= 4000, "D")
            .when(c <= 5000, "E").when(c > 5000, "F"))


def years_rounded(days: Column, per: float = 1.0) -> Column:
    """round(days / 30.5 / 12 / per), half away from zero."""
    return F.round(days / 30.5 / 12 / per, 0).cast("int")


def latest_proposals(spark: SparkSession, root: str) -> DataFrame:
    p = read_table(spark, root, "proposals")
    return latest_per_key(p, ["cd_cpf"], [F.col("dt_created_proposal"), F.col("dt_created_user")])


def demographics(spark: SparkSession, root: str, ref_date: str) -> DataFrame:
    ref = _d(ref_date)
    p = latest_proposals(spark, root)
    k = years_rounded(F.datediff(ref, F.col("dt_birth")), 10.0)
    return p.select(
        F.col("cd_cpf").alias("cpf"),
        gender(F.col("ds_gender")).alias("genero"),
        F.col("ds_state_abbreviation").alias("estado"),
        region(F.col("ds_state_abbreviation")).alias("regiao"),
        income_band(F.col("vl_renda_declarada")).alias("renda_band"),
        years_rounded(F.datediff(ref, F.to_date("dt_created_user"))).alias("idade_conta"),
        F.when(k.between(2, 8), k * 10).cast("int").alias("faixa_idade"))


def enrich_profile(spark: SparkSession, root: str, ref_date: str = REF_DATE) -> DataFrame:
    """One row per proposal customer: demographic bands of the latest proposal and
    transaction history as of ``ref_date``."""
    demo = demographics(spark, root, ref_date)
    hist = history_metrics(valid_transactions(spark, root), ref_date)
    j = demo.join(hist, "cpf", "left")
    zero = {"spending_hist": 0.0, "transacoes_hist": 0, "spending90": 0.0, "transacoes90": 0,
            "spending360": 0.0, "transacoes360": 0}
    cols = [F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in zero.items()]
    return j.select("cpf", "genero", "estado", "regiao", "renda_band", "idade_conta", "faixa_idade",
                    "recencia", *cols)


def enrich_contact(spark: SparkSession, root: str) -> DataFrame:
    """Latest contact record per member id: tidy name, lower-case e-mail, digits-only phone."""
    m = read_table(spark, root, "campaign_members").select(padded_digits("cpf", 11).alias("cpf")) \
        .filter(F.col("cpf").isNotNull()).distinct()
    acc = read_table(spark, root, "customer_accounts").select("cpf", "nm_customer", "dt_account_created",
                                                              "email", "nr_phone")
    latest = latest_per_key(acc, ["cpf"], [F.col("dt_account_created"), F.col("email")])
    c = latest.select("cpf", squeeze_ws("nm_customer").alias("nm_customer"),
                      F.lower(strip_ws("email")).alias("email"),
                      F.regexp_replace("nr_phone", r"[^0-9]", "").alias("nr_phone"))
    return m.join(c, "cpf", "left")


def member_profiles(spark: SparkSession, root: str, ref_date: str = CAMPAIGN_START) -> DataFrame:
    """Campaign members (cpf, grupo) with their profile dimensions (null without a proposal)."""
    demo = demographics(spark, root, ref_date)
    return campaign_members(spark, root).join(demo, "cpf", "left")


def profile_counts(spark: SparkSession, root: str, ref_date: str = CAMPAIGN_START) -> DataFrame:
    """Distinct members per group over the full cross of the profile dimensions."""
    mp = member_profiles(spark, root, ref_date)
    return mp.groupBy("grupo", *PROFILE_DIMS).agg(F.count_distinct("cpf").alias("contagem"))


def profile_marginals(spark: SparkSession, root: str, ref_date: str = CAMPAIGN_START) -> DataFrame:
    """One frequency and share table per profile dimension and group, in one pass."""
    full = profile_counts(spark, root, ref_date)
    long = full.select("grupo", "contagem", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in PROFILE_DIMS]))
        .alias("s")).select("s.dimension", "grupo", "s.value", "contagem")
    g = long.groupBy("dimension", "grupo", "value").agg(F.sum("contagem").alias("contagem"))
    w = Window.partitionBy("dimension", "grupo")
    return g.withColumn("share", F.col("contagem") / F.sum("contagem").over(w))


def segment_sets(dims) -> list[list[str]]:
    """Prefixes of length 2..k-1, then each single dimension."""
    dims = list(dims)
    return [dims[:i] for i in range(2, len(dims))] + [[d] for d in dims]


def segment_lift(counts: DataFrame, dims, group_col: str, group: str, count_col: str,
                 min_diff: float, min_n: int) -> DataFrame:
    """Segments whose share of ``group`` differs from the overall share by more than ``min_diff``.

    ``counts`` holds pre-aggregated member counts per (group, dims...). All
    segment sets are computed by one grouping-sets aggregation; the set of a
    row is read from ``grouping_id`` so real nulls stay values.
    """
    dims = list(dims)
    sets = segment_sets(dims)
    k = len(dims)
    base = counts.withColumn("_g", F.when(F.col(group_col) == group, F.col(count_col)).otherwise(F.lit(0)))
    agg = base.groupingSets([[F.col(d) for d in s] for s in sets], *dims).agg(
        F.sum(count_col).alias("n_seg"), F.sum("_g").alias("n_seg_group"), F.grouping_id().alias("_gid"))
    gid_name = {}
    for s in sets:
        gid = sum(1 << (k - 1 - i) for i, d in enumerate(dims) if d not in s)
        gid_name[gid] = s
    names = F.create_map(*[x for gid, s in gid_name.items() for x in (F.lit(gid), F.lit(",".join(s)))])
    seg_parts = {gid: F.concat_ws(" - ", *[F.coalesce(F.col(d).cast("string"), F.lit("")) for d in s])
                 for gid, s in gid_name.items()}
    seg = None
    for gid, e in seg_parts.items():
        seg = F.when(F.col("_gid") == gid, e) if seg is None else seg.when(F.col("_gid") == gid, e)
    tot = counts.agg(F.sum(count_col).alias("total"),
                     F.sum(F.when(F.col(group_col) == group, F.col(count_col))).alias("n_group"))
    out = agg.select(names[F.col("_gid")].alias("dims_used"), seg.alias("segment"), "n_seg", "n_seg_group")
    out = with_scalars(out, tot)
    out = out.select("dims_used", "segment", "n_seg", "n_seg_group",
                     F.coalesce("n_group", F.lit(0)).cast("long").alias("n_group"), "total",
                     (F.col("n_seg_group") / F.col("n_seg")).alias("share_seg"),
                     F.try_divide(F.col("n_group"), F.col("total")).alias("share_all"))
    out = out.withColumn("diff", F.col("share_seg") - F.col("share_all"))
    return out.filter((F.abs("diff") > min_diff) & (F.col("n_seg_group") > min_n))


def segment_lift_report(spark: SparkSession, root: str, ref_date: str = CAMPAIGN_START, group: str = TARGET,
                        min_diff: float = 0.05, min_n: int = 30) -> DataFrame:
    """Profile segments where the target group's share departs from its overall share."""
    mp = member_profiles(spark, root, ref_date)
    counts = mp.groupBy("grupo", *PROFILE_DIMS).agg(F.count(F.lit(1)).alias("_n"))
    return segment_lift(counts, PROFILE_DIMS, "grupo", group, "_n", min_diff, min_n)


MARITAL = {"SINGLE": "Solteiro", "DIVORCED": "Divorciado", "SEPARATE": "Divorciado", "MARRIED": "Casado", "WIDOWER": "Viuvo"}
CROSSTAB_DIMS = ("escolaridade", "estado_civil", "profissao", "top_mcc")


def occupation(c: Column) -> Column:
    return F.trim(F.replace(F.upper(c), F.lit("(A)"), F.lit("")))


def profile_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Target and control members by schooling, marital status, occupation and top category, with whole-group rows."""
    answers = latest_proposals(spark, root).select(
        F.col("cd_cpf").alias("cpf"), F.col("ds_schooling").alias("escolaridade"), F.col("ds_marital_status").alias("status"),
        occupation(F.col("ds_occupation")).alias("profissao"))
    top = top_mcc_per_customer(spark, root).groupBy("cpf").agg(F.min("ds_mcc").alias("top_mcc"))
    marital = F.create_map(*[F.lit(x) for kv in MARITAL.items() for x in kv])
    members = (campaign_members(spark, root).join(answers, "cpf", "left").join(top, "cpf", "left")
               .withColumn("estado_civil", F.coalesce(F.try_element_at(marital, F.coalesce("status", F.lit(""))), F.lit("Outros"))))
    cells = members.select("grupo", F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                                                       for d in CROSSTAB_DIMS])).alias("c")).select("grupo", "c.*")
    counts = cells.groupBy("dimension", "value").agg(*[F.count(F.when(F.col("grupo") == g, 1)).alias(f"n_{g}")
                                                       for g in (TARGET, CONTROL)], F.count(F.lit(1)).alias("n_total"))
    names = [f"n_{g}" for g in (TARGET, CONTROL, "total")]
    whole = Window.partitionBy("dimension")
    counts = counts.select("dimension", "value", F.lit(False).alias("is_total"), *names,
                           *[F.sum(n).over(whole).alias(f"all_{n}") for n in names])
    sizes = members.agg(*[F.count(F.when(F.col("grupo") == g, 1)).alias(f"n_{g}") for g in (TARGET, CONTROL)],
                        F.count(F.lit(1)).alias("n_total"))
    totals = sizes.select(F.explode(F.array(*map(F.lit, CROSSTAB_DIMS))).alias("dimension"), F.lit(None).cast("string").alias("value"),
                          F.lit(True).alias("is_total"), *names, *[F.col(n).alias(f"all_{n}") for n in names])
    return counts.unionByName(totals).select("dimension", "value", "is_total", *names, *[
        F.try_divide(n, F.col(f"all_{n}")).alias(n.replace("n_", "share_")) for n in names])


def proposal_answer_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Cohen's kappa of customers' answers in their last two proposals, for each attribute of the profile."""
    attributes = {"genero": F.nullif(gender(F.col("ds_gender")), F.lit("")), "profissao": occupation(F.col("ds_occupation")),
                  "escolaridade": F.col("ds_schooling"), "estado_civil": F.col("ds_marital_status"),
                  "estado": F.col("ds_state_abbreviation")}
    given = read_table(spark, root, "proposals").select("cd_cpf", "dt_created_proposal", "dt_created_user", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), c.alias("answer")) for a, c in attributes.items()])).alias("a")) \
        .select("cd_cpf", "dt_created_proposal", "dt_created_user", "a.*").filter("answer is not null").distinct()
    latest = Window.partitionBy("attribute", "cd_cpf").orderBy(*[F.desc(c) for c in ("dt_created_proposal", "dt_created_user", "answer")])
    pairs = (given.select("attribute", F.col("answer").alias("last"), F.row_number().over(latest).alias("n"),
                          F.lead("answer").over(latest).alias("before")).filter("n = 1 and before is not null"))
    counts = pairs.groupBy("attribute", "last", "before").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sizes = counts.groupBy("attribute").agg(F.sum("n").alias("customers"),
                                            F.sum(F.when(F.col("last") == F.col("before"), F.col("n")).otherwise(0)).alias("same"))
    margins = counts.select("attribute", F.explode(F.array(
        F.struct(F.col("last").alias("answer"), F.col("n").alias("a"), F.lit(0).cast("long").alias("b")),
        F.struct(F.col("before").alias("answer"), F.lit(0).cast("long").alias("a"), F.col("n").alias("b")))).alias("m")) \
        .groupBy("attribute", "m.answer").agg(F.sum("m.a").alias("a"), F.sum("m.b").alias("b"))
    chance = margins.groupBy("attribute").agg(F.sum(F.col("a").cast("double") * F.col("b")).alias("chance"))
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, attributes))).alias("attribute"))
    n = F.col("customers").cast("double")
    out = names.join(sizes, "attribute", "left").join(chance, "attribute", "left").select(
        "attribute", F.coalesce("customers", F.lit(0)).alias("customers"), (F.col("same") / n).alias("agreement"),
        (F.col("chance") / (n * n)).alias("expected"))
    return out.withColumn("kappa", F.try_divide(F.col("agreement") - F.col("expected"), 1 - F.col("expected")))
