"""Join patterns: one-row statistics, latest row per key, backward as-of match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row statistics table to every row.

    The statistics side is a global aggregate (exactly one row), so it is
    broadcast and joined on a constant key: no shuffle of ``df``.
    """
    k = "_one"
    return (df.withColumn(k, F.lit(1))
            .join(F.broadcast(one_row.withColumn(k, F.lit(1))), k)
            .drop(k))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the greatest by ``order`` (a struct max, so ties pick a fixed row).

    The max of a struct is an ordinary aggregate with map-side partial
    aggregation; a key with many rows never collects them in one place.
    """
    payload = [c for c in df.columns if c not in keys]
    order_names = [f"_o{i}" for i in range(len(order))]
    s = F.struct(*[o.alias(n) for o, n in zip(order, order_names)], *[F.col(c) for c in payload])
    agg = df.groupBy(*keys).agg(F.max(s).alias("_v"))
    return agg.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in payload])


def asof_backward(left: DataFrame, right: DataFrame, by: str, left_on: str, right_on: str,
                  right_cols: Sequence[str]) -> DataFrame:
    """For each left row, the right row with the greatest ``right_on <= left_on`` of the same ``by`` key.

    ``right`` must already hold one row per (by, right_on). The match is
    computed on the distinct (by, left_on) pairs only, so a key with a huge
    number of left rows (a house account) costs as many rows as it has
    distinct match points, then the result joins back to ``left`` on
    (by, left_on), a join whose keys are spread over the match points.
    Left rows without a match keep nulls.
    """
    points = left.select(by, left_on).distinct()
    tagged_l = points.select(F.col(by).alias("_k"), F.col(left_on).alias("_t"), F.lit(1).alias("_side"),
                             *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols],
                             F.lit(None).cast(right.schema[right_on].dataType).alias("_rt"))
    tagged_r = right.select(F.col(by).alias("_k"), F.col(right_on).cast(left.schema[left_on].dataType).alias("_t"),
                            F.lit(0).alias("_side"), *right_cols, F.col(right_on).alias("_rt"))
    both = tagged_l.unionByName(tagged_r)
    w = (Window.partitionBy("_k").orderBy("_t", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = both.select("_k", "_t", "_side", F.last("_rt", ignorenulls=True).over(w).alias("_rt"))
    matched = filled.filter(F.col("_side") == 1).drop("_side")
    values = right.select(F.col(by).alias("_k"), F.col(right_on).alias("_rt"), *right_cols)
    matched = matched.join(values, ["_k", "_rt"], "left")
    matched = matched.select(F.col("_k").alias(by), F.col("_t").alias(left_on), F.col("_rt").alias(right_on),
                             *right_cols)
    return left.join(matched, [by, left_on], "left")


def interval_join(points: DataFrame, spans: DataFrame, keys: Sequence[str], day: str, start: str, end: str,
                  bucket_days: int = 32) -> DataFrame:
    """Each point with every span of the same ``keys`` whose days, both ends included, hold its ``day``.

    Spans are dealt into buckets of days and meet only the points of the same bucket, so a
    key with a long history is compared piece by piece.
    """
    def bucket(c: str) -> Column:
        return F.floor(F.datediff(F.col(c), F.lit("1970-01-01").cast("date")) / bucket_days)

    dealt = spans.withColumn("_bucket", F.explode(F.sequence(bucket(start), bucket(end))))
    return (points.withColumn("_bucket", bucket(day)).join(dealt, [*keys, "_bucket"])
            .filter(F.col(day).between(F.col(start), F.col(end))).drop("_bucket"))
