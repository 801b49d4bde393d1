"""Target/control campaign analyses over the curated authorisation feed.

Every job starts from the same two inputs: the cleaned member list (one row
per (cpf, grupo)) and the current, valid transactions of both brands, of which
only the days in question are read from the stored table. The transaction side is always aggregated to one row per customer (or per
customer and day) before it meets the member list, so a very active customer
is a single row by the time it is joined.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.functions.columns import band
from cardpulse.functions.tails import ks_pvalue, t_pvalue
from cardpulse.operators.joins import latest_per_key, with_scalars
from cardpulse.operators.ordering import exact_quantiles, row_numbers, running_totals
from cardpulse.session import ensure_checkpoint_dir
from cardpulse.sources.authorizations import valid_transactions
from cardpulse.sources.curated import stored_purchases
from cardpulse.sources.members import CONTROL, TARGET, campaign_members
from cardpulse.sources.tables import read_table

# Default campaign window (inclusive on both ends).
CAMPAIGN_START = "2024-03-01"
CAMPAIGN_END = "2024-03-31"
METRICS = ("converteu", "spending", "transacoes")


def _d(s: str) -> F.Column:
    return F.to_date(F.lit(s))


def daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per brand, customer, card account and day: valid transactions and spend.

    Two aggregations: latest version per transaction, then per (brand, cpf,
    account, day). Each transaction is one row after the first, so the count
    of rows is the count of distinct transactions.
    """
    tx = valid_transactions(spark, root)
    return (tx.groupBy(F.col("brand").alias("origem_trans"), F.col("nr_cpf").alias("cpf"), "conta_cartao",
                       F.col("day").alias("dia"))
            .agg(F.count(F.lit(1)).alias("transacoes"), F.sum("vl_real").alias("spending")))


def window_activity(tx: DataFrame, start: str, end: str) -> DataFrame:
    """Per customer over [start, end]: distinct transactions, spend, greatest card account."""
    w = tx.filter(F.col("day").between(_d(start), _d(end)))
    return w.groupBy(F.col("nr_cpf").alias("cpf")).agg(
        F.count_distinct("id_transaction").alias("transacoes"),
        F.sum("vl_real").alias("spending"),
        F.max("conta_cartao").alias("conta_cartao"))


def conversion(members: DataFrame, tx: DataFrame, start: str, end: str) -> DataFrame:
    act = window_activity(tx, start, end)
    j = members.join(act, "cpf", "left")
    return j.select(
        "cpf", "grupo",
        F.when(F.col("transacoes").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("converteu"),
        F.coalesce(F.col("transacoes"), F.lit(0)).cast("long").alias("transacoes"),
        F.coalesce(F.col("spending"), F.lit(0.0)).alias("spending"),
        "conta_cartao")


def campaign_conversion(spark: SparkSession, root: str, start: str = CAMPAIGN_START,
                        end: str = CAMPAIGN_END) -> DataFrame:
    """Per member: converted in the window (0/1), distinct transactions, spend, account."""
    return conversion(campaign_members(spark, root), stored_purchases(spark, root), start, end)


def lift_tests(conv: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Group means, lifts and pooled two-sample t-tests per metric, target minus control; apart for each ``by``."""
    long = conv.select(*by, "grupo", "converteu", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("x")) for m in METRICS])).alias("s")) \
        .select(*by, "grupo", "converteu", "s.metric", "s.x")
    is_t, is_c = F.col("grupo") == TARGET, F.col("grupo") == CONTROL
    buyer = F.col("converteu") == 1
    g = long.groupBy(*by, "metric").agg(
        F.count(F.when(is_t, 1)).alias("n_alvo"),
        F.count(F.when(is_c, 1)).alias("n_controle"),
        F.avg(F.when(is_t, F.col("x"))).alias("mean_alvo"),
        F.avg(F.when(is_c, F.col("x"))).alias("mean_controle"),
        F.var_samp(F.when(is_t, F.col("x"))).alias("v1"),
        F.var_samp(F.when(is_c, F.col("x"))).alias("v2"),
        F.avg(F.when(is_t & buyer, F.col("x"))).alias("b1"),
        F.avg(F.when(is_c & buyer, F.col("x"))).alias("b2"))
    n1, n2 = F.col("n_alvo"), F.col("n_controle")
    dfree = n1 + n2 - 2
    sp2 = F.try_divide((n1 - 1) * F.col("v1") + (n2 - 1) * F.col("v2"), dfree.cast("double"))
    se = F.sqrt(sp2 * (F.try_divide(F.lit(1.0), n1.cast("double")) + F.try_divide(F.lit(1.0), n2.cast("double"))))
    t = F.try_divide(F.col("mean_alvo") - F.col("mean_controle"), se)
    lift = (F.try_divide(F.col("mean_alvo"), F.col("mean_controle")) - 1) * 100
    buyers_lift = (F.try_divide(F.col("b1"), F.col("b2")) - 1) * 100
    out = g.select(
        *by, "metric", "n_alvo", "n_controle", "mean_alvo", "mean_controle", lift.alias("lift_zero_filled"),
        # all buyers converted, so among them conversion itself has nothing to compare
        F.when(F.col("metric") == "converteu", lift).otherwise(buyers_lift).alias("lift_among_buyers"),
        t.alias("t_stat"), dfree.alias("_df"))
    out = out.withColumn("p_value", t_pvalue(F.col("t_stat"), F.col("_df")))
    return out.withColumn("significant", F.col("p_value") <= 0.05).drop("_df")


def campaign_lift_tests(spark: SparkSession, root: str, start: str = CAMPAIGN_START,
                        end: str = CAMPAIGN_END) -> DataFrame:
    """Target vs control means, lifts (zero-filled and among buyers) and t-tests."""
    return lift_tests(campaign_conversion(spark, root, start, end))


def _member_days(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    """Per member (cpf, grupo) and window day: distinct transactions and spend."""
    tx = stored_purchases(spark, root).filter(F.col("day").between(_d(start), _d(end)))
    per_day = tx.groupBy(F.col("nr_cpf").alias("cpf"), "day").agg(
        F.count_distinct("id_transaction").alias("tx"), F.sum("vl_real").alias("spend"))
    return per_day.join(campaign_members(spark, root), "cpf")


def campaign_daily_curve(spark: SparkSession, root: str, start: str = CAMPAIGN_START,
                         end: str = CAMPAIGN_END) -> DataFrame:
    """Per window day and group: active members, transactions, spend and their cumulative values."""
    md = _member_days(spark, root, start, end)
    daily = md.groupBy(F.col("day").alias("dia"), "grupo").agg(
        F.count(F.lit(1)).alias("clientes"), F.sum("tx").alias("transacoes"), F.sum("spend").alias("spending"))
    firsts = md.groupBy("cpf", "grupo").agg(F.min("day").alias("dia")) \
        .groupBy("dia", "grupo").agg(F.count(F.lit(1)).alias("novos"))
    grid = (md.sparkSession.range(1)
            .select(F.explode(F.sequence(_d(start), _d(end))).alias("dia"))
            .select("dia", F.explode(F.array(F.lit(TARGET), F.lit(CONTROL))).alias("grupo")))
    g = grid.join(daily, ["dia", "grupo"], "left").join(firsts, ["dia", "grupo"], "left")
    w = Window.partitionBy("grupo").orderBy("dia").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return g.select(
        "dia", "grupo",
        F.coalesce("clientes", F.lit(0)).cast("long").alias("clientes"),
        F.coalesce("transacoes", F.lit(0)).cast("long").alias("transacoes"),
        F.coalesce("spending", F.lit(0.0)).alias("spending"),
        F.sum(F.coalesce("novos", F.lit(0))).over(w).cast("long").alias("clientes_acum"),
        F.sum(F.coalesce("spending", F.lit(0.0))).over(w).alias("spending_acum"))


def campaign_first_purchase(spark: SparkSession, root: str, start: str = CAMPAIGN_START,
                            end: str = CAMPAIGN_END) -> DataFrame:
    """Members by the day of their first window purchase, with their whole-window spend."""
    md = _member_days(spark, root, start, end)
    per_member = md.groupBy("cpf", "grupo").agg(
        F.min("day").alias("first_day"), F.sum("spend").alias("spend"), F.sum("tx").alias("tx"))
    g = per_member.groupBy("first_day", "grupo").agg(
        F.count(F.lit(1)).alias("novos_clientes"), F.sum("spend").alias("spending_periodo"),
        F.sum("tx").cast("long").alias("transacoes_periodo"))
    w = Window.partitionBy("grupo").orderBy("first_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return g.withColumn("novos_acum", F.sum("novos_clientes").over(w).cast("long"))


FREQ_BANDS = ["1", "2", "3", "4", "5"]


def _freq_band(c):
    rules = [(c == int(b), b) for b in FREQ_BANDS] + [(c > 5, ">5")]
    return band(c, rules, "none")


def _spend_band(c):
    # spend bands in currency units, lower bound inclusive
    return band(c, [(c < 300, "<300"), (c < 600, "300-600"), (c < 1000, "600-1000"), (c < 1500, "1000-1500"),
                    (c >= 1500, ">=1500")], "none")


def _limit_band(c):
    # available-limit bands in currency units, lower bound inclusive
    return band(c, [(c < 100, "<100"), (c < 300, "100-300"), (c < 600, "300-600"), (c < 1000, "600-1000"),
                    (c < 1500, "1000-1500"), (c >= 1500, ">=1500")], "no info")


def _conversion_rate_by(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("members"),
                                 F.sum("converteu").cast("long").alias("converted")) \
        .withColumn("conversion_rate", F.col("converted") / F.col("members"))


def campaign_prior_bands(spark: SparkSession, root: str, start: str = CAMPAIGN_START,
                         end: str = CAMPAIGN_END, lookback_days: int = 15) -> DataFrame:
    """Conversion by frequency, spend and median-limit bands of the look-back window before start."""
    tx = stored_purchases(spark, root)
    conv = conversion(campaign_members(spark, root), tx, start, end)
    lb = tx.filter((F.col("day") >= F.date_sub(_d(start), lookback_days)) & (F.col("day") < _d(start)))
    act = lb.groupBy(F.col("nr_cpf").alias("cpf")).agg(
        F.count_distinct("id_transaction").alias("freq"), F.sum("vl_real").alias("spend"))
    lim = exact_quantiles(lb.filter(F.col("brand") == "A").select(F.col("nr_cpf").alias("cpf"), "vl_limite_disp"),
                          "vl_limite_disp", [0.5], by=["cpf"]).select("cpf", F.col("q").alias("limit"))
    m = conv.join(act, "cpf", "left").join(lim, "cpf", "left")
    banded = m.select("grupo", "converteu", F.explode(F.array(
        F.struct(F.lit("frequency").alias("band_type"), _freq_band(F.col("freq")).alias("band")),
        F.struct(F.lit("spend").alias("band_type"), _spend_band(F.col("spend")).alias("band")),
        F.struct(F.lit("limit").alias("band_type"), _limit_band(F.col("limit")).alias("band")))).alias("b")) \
        .select("grupo", "converteu", "b.band_type", "b.band")
    return _conversion_rate_by(banded, ["grupo", "band_type", "band"])


def campaign_band_shift(spark: SparkSession, root: str, start: str = CAMPAIGN_START, end: str = CAMPAIGN_END,
                        lookback_days: int = 15) -> DataFrame:
    """Members of each group by frequency and spend band, in the days before the campaign and during it."""
    first = F.date_sub(_d(start), lookback_days)
    tx = stored_purchases(spark, root).filter(F.col("day").between(first, _d(end)))
    during = F.col("day") >= _d(start)
    per = tx.groupBy(F.col("nr_cpf").alias("cpf")).agg(*[
        agg for name, rows in (("before", ~during), ("during", during))
        for agg in (F.count_distinct(F.when(rows, F.col("id_transaction"))).alias(f"n_{name}"),
                    F.sum(F.when(rows, F.col("vl_real"))).alias(f"s_{name}"))])
    members = campaign_members(spark, root).join(per, "cpf", "left")
    banded = members.select("grupo", F.explode(F.array(*[
        F.struct(F.lit(period).alias("period"), F.lit(kind).alias("band_type"), of(F.col(f"{c}_{period}")).alias("band"))
        for period in ("before", "during") for kind, c, of in (("frequency", "n", _freq_band), ("spend", "s", _spend_band))]))
        .alias("b")).select("grupo", "b.*")
    counts = banded.groupBy("grupo", "band_type", "band").agg(*[
        F.count(F.when(F.col("period") == p, 1)).alias(f"members_{p}") for p in ("before", "during")])
    whole = Window.partitionBy("grupo", "band_type")
    return counts.select("*", *[(F.col(f"members_{p}") / F.sum(f"members_{p}").over(whole)).alias(f"share_{p}")
                                for p in ("before", "during")])


def _number(c: str) -> Column:
    return F.when(~F.isnan(c), F.col(c))


def condition_flags(df: DataFrame, tables: dict[str, tuple[Sequence[tuple[Column, str]], str]]) -> DataFrame:
    """Add one category column for each rule table: the label of the first condition that is true, or the default."""
    return df.withColumns({name: band(F.lit(None), rules, default) for name, (rules, default) in tables.items()})


def column_condition_flags(spark: SparkSession, root: str,
                           tables: dict[str, tuple[Sequence[tuple[Column, str]], str]] | None = None) -> DataFrame:
    """How far each authorisation uses the card's limit, and the bands of its amount and of the limit left."""
    spent, left, used = _number("vl_real"), _number("vl_limite_disp"), _number("used")
    edges = [(300, "<300"), (600, "300-600"), (1000, "600-1000"), (1500, "1000-1500")]
    tables = tables or {
        "limit_use": ([(used == 1, "Full"), (used == 0, "Empty"), ((used > 0) & (used < 1), "Partial")], "Undefined"),
        "spend_band": ([*[(spent < e, label) for e, label in edges], (spent >= 1500, ">=1500")], "none"),
        "limit_band": ([(left < 100, "<100"), (left < 300, "100-300"), *[(left < e, label) for e, label in edges[1:]],
                        (left >= 1500, ">=1500")], "no info")}
    rows = read_table(spark, root, "auth_brand_a").select("id_transaction", "dt_carga", "vl_real", "vl_limite_disp")
    return condition_flags(rows.withColumn("used", F.try_divide(spent, spent + left)), tables)


# Recency bands: upper edge in days (exclusive) and label, then the fallback.
RECENCY_EDGES = [(30, "0-29"), (60, "30-59"), (90, "60-89"), (120, "90-119"), (149, "120-148"),
                 (179, "149-178"), (209, "179-208"), (239, "209-238"), (269, "239-268"), (299, "269-298"),
                 (329, "299-328"), (364, "329-363"), (7200, "364-7199")]
NO_TRANSACTION = "no transaction"


def recency_band(c):
    return band(c, [(c < e, lab) for e, lab in RECENCY_EDGES], NO_TRANSACTION)


def campaign_recency_conversion(spark: SparkSession, root: str, start: str = CAMPAIGN_START,
                                end: str = CAMPAIGN_END) -> DataFrame:
    """Conversion by days between the last purchase before the campaign and its start."""
    tx = stored_purchases(spark, root)
    conv = conversion(campaign_members(spark, root), tx, start, end)
    last = tx.filter(F.col("day") < _d(start)).groupBy(F.col("nr_cpf").alias("cpf")) \
        .agg(F.max("day").alias("last_day"))
    m = conv.join(last, "cpf", "left").withColumn("recency_days", F.datediff(_d(start), F.col("last_day")))
    return _conversion_rate_by(m.withColumn("recency_band", recency_band(F.col("recency_days"))),
                               ["grupo", "recency_band"])


def latest_snapshot_before(spark: SparkSession, root: str, before: str | None = None) -> DataFrame:
    """Per cpf (app user name): latest delinquency snapshot, optionally strictly before a date.

    Several snapshots on the latest date resolve to the greatest days past due
    (a null only when all are null); ``snapshots_that_day`` counts them.
    """
    users = read_table(spark, root, "app_users")
    snaps = read_table(spark, root, "delinquency_snapshots")
    if before is not None:
        snaps = snaps.filter(F.col("dt_snapshot_date") < _d(before))
    j = snaps.join(users, snaps["id_customer"] == users["id"]).select(
        F.col("username").alias("cpf"), "dt_snapshot_date", "nr_days_past_due")
    per_day = j.groupBy("cpf", "dt_snapshot_date").agg(F.max("nr_days_past_due").alias("nr_days_past_due"),
                                                        F.count(F.lit(1)).alias("snapshots_that_day"))
    return latest_per_key(per_day, ["cpf"], [F.col("dt_snapshot_date")])


def delay_band(c):
    return band(c, [(c > 10, "over 10"), (c > 5, "6-10")], "up to 5")


def campaign_delinquency_split(spark: SparkSession, root: str, start: str = CAMPAIGN_START,
                               end: str = CAMPAIGN_END) -> DataFrame:
    """Members by the days-past-due band of their last snapshot before start, split by conversion."""
    conv = campaign_conversion(spark, root, start, end)
    snap = latest_snapshot_before(spark, root, start).select("cpf", "nr_days_past_due")
    m = conv.join(snap, "cpf", "left").withColumn("delay_band", delay_band(F.col("nr_days_past_due")))
    return m.groupBy("grupo", "converteu", "delay_band").agg(F.count(F.lit(1)).alias("members"))


def ks_two_groups(values: DataFrame, group: str, value: str, a: str, b: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic and p-value between groups ``a`` and ``b``.

    Values are compressed to distinct values with per-group counts; the two
    empirical distribution functions are running sums over that table.
    """
    v = values.filter(F.col(value).isNotNull() & F.col(group).isin(a, b))
    counts = v.groupBy(value).agg(F.count(F.when(F.col(group) == a, 1)).alias("c1"),
                                  F.count(F.when(F.col(group) == b, 1)).alias("c2"))
    cum = running_totals(counts, [value], {"k1": "c1", "k2": "c2"})
    sizes = v.agg(F.count(F.when(F.col(group) == a, 1)).alias("n1"),
                  F.count(F.when(F.col(group) == b, 1)).alias("n2"))
    dist = with_scalars(cum, sizes).select(
        F.abs(F.try_divide(F.col("k1"), F.col("n1").cast("double")) -
              F.try_divide(F.col("k2"), F.col("n2").cast("double"))).alias("gap"))
    d = dist.agg(F.max("gap").alias("d_stat"))
    out = with_scalars(sizes, d)
    return out.select(F.col("n1"), F.col("n2"), F.coalesce("d_stat", F.lit(0.0)).alias("d_stat"))


def ks_spend_by_group(spark: SparkSession, root: str, start: str = CAMPAIGN_START,
                      end: str = CAMPAIGN_END) -> DataFrame:
    """KS test of converted members' window spend, target vs control."""
    conv = campaign_conversion(spark, root, start, end).filter(F.col("converteu") == 1)
    ks = ks_two_groups(conv, "grupo", "spending", TARGET, CONTROL)
    ks = ks.withColumn("p_value", ks_pvalue(F.col("n1"), F.col("n2"), F.col("d_stat")))
    return ks.select(F.col("n1").alias("n_alvo"), F.col("n2").alias("n_controle"), "d_stat", "p_value",
                     (F.col("p_value") < 0.05).alias("distinct"))


def rank_bin(rn, n, q: int):
    """Bin of a 1-based row number among n rows into q rank bins (1 when n = 1)."""
    return F.greatest(F.lit(1), F.ceil(F.try_divide((rn - 1) * q, (n - 1).cast("double")))).cast("int")


def uplift_by_decile(spark: SparkSession, root: str, start: str = CAMPAIGN_START, end: str = CAMPAIGN_END,
                     score_days: int = 90) -> DataFrame:
    """Transformed-outcome uplift by decile of spend in the days before the campaign."""
    tx = stored_purchases(spark, root)
    conv = conversion(campaign_members(spark, root), tx, start, end)
    prior = tx.filter((F.col("day") >= F.date_sub(_d(start), score_days)) & (F.col("day") < _d(start))) \
        .groupBy(F.col("nr_cpf").alias("cpf")).agg(F.sum("vl_real").alias("score"))
    m = conv.join(prior, "cpf", "left").withColumn("score", F.coalesce("score", F.lit(0.0))) \
        .withColumn("t", (F.col("grupo") == TARGET).cast("int"))
    stats = m.agg(F.count(F.lit(1)).alias("n"), F.avg("t").alias("p"))
    m = with_scalars(row_numbers(m, ["score", "cpf", "grupo"]), stats)
    m = m.withColumn("z", F.col("converteu") * (F.try_divide(F.col("t"), F.col("p")) -
                                                F.try_divide(1 - F.col("t"), 1 - F.col("p"))))
    m = m.withColumn("decile", rank_bin(F.col("rn"), F.col("n"), 10))
    g = m.groupBy("decile").agg(
        F.count(F.lit(1)).alias("members"), F.sum("t").cast("long").alias("treated"),
        F.avg("score").alias("mean_score"), F.avg("z").alias("uplift"),
        F.avg(F.when(F.col("t") == 1, F.col("converteu"))).alias("_rt"),
        F.avg(F.when(F.col("t") == 0, F.col("converteu"))).alias("_rc"))
    return g.select("decile", "members", "treated", "mean_score", "uplift",
                    (F.col("_rt") - F.col("_rc")).alias("observed_uplift"))


def plain_number(c) -> F.Column:
    """Double as plain decimal text, never with an exponent: rounded to 10
    decimal places (which removes binary summation noise such as
    ``324.28999999999996``) and stripped of trailing zeros, keeping one
    decimal digit. Null stays null (an empty field).
    """
    return F.regexp_replace(c.cast("decimal(38,10)").cast("string"), r"(\.[0-9]*?[0-9])0+$", "$1")


def export_delimited(df: DataFrame, path: str, sep: str = ";", single_file: bool = True) -> None:
    """Write delimited UTF-8 text with a header, replacing what is at ``path``.

    ``single_file`` gathers the rows into one file (one writing task); without
    it every partition writes its own part file in parallel.
    """
    if single_file:
        df = df.repartition(1)  # unlike coalesce, leaves the work before it in many tasks
    df.write.mode("overwrite").option("header", True).option("sep", sep) \
        .option("encoding", "UTF-8").csv(path)


def read_delimited(spark: SparkSession, path: str, columns, sep: str = ";") -> DataFrame:
    """Read a delimited file with a header, every column as text."""
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.read.option("header", True).option("sep", sep).option("encoding", "UTF-8").schema(schema).csv(path)


def export_campaign_file(spark: SparkSession, root: str, start: str = CAMPAIGN_START, end: str = CAMPAIGN_END,
                         out_path: str | None = None) -> DataFrame:
    """Write the conversion table as one ';'-delimited file and return it read back as text."""
    conv = campaign_conversion(spark, root, start, end)
    as_text = conv.select("cpf", "grupo", F.col("converteu").cast("string").alias("converteu"),
                          F.col("transacoes").cast("string").alias("transacoes"),
                          plain_number(F.col("spending")).alias("spending"), "conta_cartao")
    if out_path is None:
        base = ensure_checkpoint_dir(spark)
        stamp = _dt.datetime.now().strftime("%Y%m%dT%H%M%S")
        out_path = os.path.join(base, "exports", f"campaign_conversion-{stamp}-{uuid.uuid4().hex[:8]}")
    export_delimited(as_text, out_path)
    return read_delimited(spark, out_path, as_text.columns)
