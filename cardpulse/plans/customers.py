"""How customers come, stay, leave and pay, over weeks and months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.plans.campaign import delay_band
from cardpulse.sources.authorizations import valid_transactions
from cardpulse.sources.tables import read_table

DELAY_BANDS = ("up to 5", "6-10", "over 10")


def sunday(day: Column) -> Column:
    """First day of the week from Sunday to Saturday that holds ``day``."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def sunday_week(week_start: Column) -> Column:
    """Year of a Sunday and its number among the Sundays of that year, as 2024-01."""
    return F.format_string("%d-%02d", F.year(week_start), F.ceil(F.dayofyear(week_start) / 7))


def weekly_customer_flow(spark: SparkSession, root: str) -> DataFrame:
    """Active, new, kept, returned and lost customers of each brand and week.

    Each customer's weeks stand side by side, so one look at the week before tells how the
    customer came, and one at the week after whether they were lost.
    """
    weeks = valid_transactions(spark, root).select("brand", "nr_cpf", sunday(F.col("day")).alias("week_start")).distinct()
    own = Window.partitionBy("brand", "nr_cpf").orderBy("week_start")
    before, after = F.lag("week_start").over(own), F.lead("week_start").over(own)
    came = F.when(before.isNull(), "new").when(before == F.date_sub("week_start", 7), "kept").otherwise("returned")
    next_week = F.date_add("week_start", 7)
    moves = weeks.select("brand", F.array(
        F.struct("week_start", came.alias("move")),
        F.when(after.isNull() | (after != next_week), F.struct(next_week.alias("week_start"), F.lit("lost").alias("move")))).alias("m"))
    moves = moves.select("brand", F.explode(F.array_compact("m")).alias("m")).select("brand", "m.*")
    counts = moves.groupBy("brand", "week_start").agg(*[F.count(F.when(F.col("move") == m, 1)).alias(m)
                                                        for m in ("new", "kept", "returned", "lost")])
    spans = weeks.groupBy("brand").agg(F.min("week_start").alias("a"), F.max("week_start").alias("b"))
    calendar = spans.select("brand", F.explode(F.expr("sequence(a, b, interval 7 days)")).alias("week_start"))
    full = calendar.join(counts, ["brand", "week_start"], "left").fillna(0)
    return full.select("brand", "week_start", sunday_week(F.col("week_start")).alias("week"),
                       (F.col("new") + F.col("kept") + F.col("returned")).alias("active"), "new", "kept", "returned", "lost")


def acquisition_cohort_value(spark: SparkSession, root: str) -> DataFrame:
    """Of the customers won in each month: how many still buy, and their value so far, month after month."""
    amount = F.when(F.isnan("vl_real"), 0.0).otherwise(F.coalesce("vl_real", F.lit(0.0)))
    months = valid_transactions(spark, root).groupBy("nr_cpf", F.trunc("day", "month").alias("month")).agg(F.sum(amount).alias("value"))
    own = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("nr_cpf")))
    sums = own.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("value").alias("value")).checkpoint()
    last = sums.agg(F.max(F.add_months("cohort_month", F.col("months_since"))).alias("last"))
    grid = (sums.filter("months_since = 0").select("cohort_month", F.col("active").alias("customers")).crossJoin(F.broadcast(last))
            .select("cohort_month", "customers",
                    F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int"))).alias("months_since")))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since")
    full = (grid.join(sums, ["cohort_month", "months_since"], "left").fillna(0, ["active", "value"])
            .withColumn("value_acum", F.sum("value").over(so_far)))
    return full.select("cohort_month", "months_since", "customers", "active", (F.col("active") / F.col("customers")).alias("retention"),
                       "value", "value_acum", (F.col("value_acum") / F.col("customers")).alias("value_per_customer"))


def delinquency_roll_rates(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each payment delay band are in which band a month later."""
    users = read_table(spark, root, "app_users").select(F.col("id").alias("id_customer"), "username")
    snaps = read_table(spark, root, "delinquency_snapshots").join(users, "id_customer")
    latest = snaps.groupBy("username", F.trunc("dt_snapshot_date", "month").alias("month")).agg(
        F.max(F.struct("dt_snapshot_date", "nr_days_past_due")).alias("s"))
    own = Window.partitionBy("username").orderBy("month")
    banded = latest.withColumn("band", delay_band(F.col("s.nr_days_past_due"))).select(
        "month", F.col("band").alias("band_from"), F.lead(F.struct("month", "band")).over(own).alias("then"))
    moves = banded.filter(F.col("then.month") == F.add_months("month", 1)).groupBy(
        "month", "band_from", F.col("then.band").alias("band_to")).agg(F.count(F.lit(1)).alias("customers")).checkpoint()
    bands = F.array(*map(F.lit, DELAY_BANDS))
    grid = (moves.select("month").distinct().withColumn("band_from", F.explode(bands)).withColumn("band_to", F.explode(bands)))
    full = grid.join(moves, ["month", "band_from", "band_to"], "left").fillna(0, ["customers"])
    return full.withColumn("share", F.try_divide("customers", F.sum("customers").over(Window.partitionBy("month", "band_from"))))


def nearest_date_merge(spark: SparkSession, root: str) -> DataFrame:
    """Each delinquency snapshot with its customer's purchase day nearest to it, the earlier one of two equally near.

    A customer's purchase days and snapshots are put in one order, where the nearest days
    are the last one up to a snapshot and the first one behind it.
    """
    days = valid_transactions(spark, root).groupBy(F.col("nr_cpf").alias("cpf"), "day").agg(F.sum("vl_real").alias("spending"))
    users = read_table(spark, root, "app_users").select(F.col("id").alias("id_customer"), F.col("username").alias("cpf"))
    snaps = read_table(spark, root, "delinquency_snapshots").join(users, "id_customer", "left")
    both = snaps.filter("cpf is not null").withColumn("day", F.col("dt_snapshot_date")).unionByName(
        days.select("cpf", "day", F.struct("day", "spending").alias("bought")), allowMissingColumns=True)
    order = Window.partitionBy("cpf").orderBy("day")
    near = both.select("*", F.last("bought", True).over(order.rangeBetween(Window.unboundedPreceding, 0)).alias("last"),
                       F.first("bought", True).over(order.rowsBetween(0, Window.unboundedFollowing)).alias("next"))

    def apart(c: str) -> Column:
        return F.datediff(F.col(f"{c}.day"), F.col("dt_snapshot_date"))

    later = F.col("last").isNull() | (apart("next") < -apart("last"))
    found = near.filter("bought is null").withColumn("near", F.when(later, F.col("next")).otherwise(F.col("last")))
    cols = ["id_customer", "dt_snapshot_date", "nr_days_past_due", "cpf"]
    return (found.select(*cols, F.col("near.day").alias("purchase_day"), apart("near").alias("days_apart"), "near.spending")
            .unionByName(snaps.filter("cpf is null").select(*cols), allowMissingColumns=True))
