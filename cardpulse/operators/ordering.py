"""Order-dependent operators that stay distributed: running totals, row numbers,
exact quantiles and average ranks.

A window ``OVER (ORDER BY x)`` without a partition key sends every row to one
task. The operators here avoid that with a two-phase prefix sum:

1. range-partition the rows by ``(by..., order...)`` so each task holds a
   contiguous slice of the order;
2. compute the running sum inside each slice (a window keyed by the slice id,
   so every task sorts only its own slice);
3. total each slice (one row per slice and group), turn the totals into
   offsets with a window over that tiny table, and add them back.

Range bounds are sampled per shuffle, so the sliced table is checkpointed
(reliably, to the session's checkpoint folder) before it feeds both the
running sums and the slice totals: both read the same slices, and a lost
executor cannot make a recomputed slice disagree with its offset.

Exact quantiles and average ranks first compress rows to (group, value,
count), so repeated values cost one row, then run the prefix sum over the
distinct values. Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.session import ensure_checkpoint_dir


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null matches null (groups with a null key stay groups)."""
    keys = list(keys)
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        e = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _parts(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _slices(df: DataFrame, order: Sequence[str], weights: Sequence[str | None], by: Sequence[str],
            partitions: int | None) -> tuple[DataFrame, DataFrame]:
    """Rows in slices of their order, and per slice and group what all slices before it hold.

    The rows carry their slice ``_pid`` and running sums ``_l0``, ``_l1``, … within slice and
    group; the second table has the slice's own totals ``_t0``, … and those before it ``_o0``, ….
    """
    by, order = list(by), list(order)
    keyed = df
    for i, w in enumerate(weights):
        keyed = keyed.withColumn(f"_w{i}", F.col(w) if w else F.lit(1).cast("long"))
    ranged = keyed.repartitionByRange(_parts(df, partitions), *[F.col(c).asc_nulls_first() for c in by + order])
    local = ranged.withColumn("_pid", F.spark_partition_id())
    local_w = (Window.partitionBy("_pid", *by).orderBy(*[F.col(c).asc_nulls_first() for c in order])
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for i in range(len(weights)):
        local = local.withColumn(f"_l{i}", F.sum(f"_w{i}").over(local_w))
    ensure_checkpoint_dir(df.sparkSession)
    local = local.checkpoint(eager=True)
    totals = local.groupBy("_pid", *by).agg(*[F.sum(f"_w{i}").alias(f"_t{i}") for i in range(len(weights))])
    off_w = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return local, totals.select("*", *[F.coalesce(F.sum(f"_t{i}").over(off_w), F.lit(0)).alias(f"_o{i}")
                                       for i in range(len(weights))])


def running_totals(df: DataFrame, order: Sequence[str], weights: dict[str, str | None], by: Sequence[str] = (),
                   partitions: int | None = None) -> DataFrame:
    """Add one inclusive running sum per entry of ``weights`` (output name →
    weight column, None meaning 1 per row) in the order of ``order`` within
    each ``by`` group.

    The order columns should make rows unique within a group for the result
    to be deterministic (tied rows are summed in an arbitrary order).
    """
    by, names = list(by), list(weights)
    local, totals = _slices(df, order, [weights[nm] for nm in names], by, partitions)
    offsets = totals.drop(*[f"_t{i}" for i in range(len(names))])
    if not by:
        # one row per slice: bounded by the partition count
        joined = local.join(F.broadcast(offsets), "_pid")
    else:
        joined = null_safe_join(local, offsets, ["_pid", *by])
    for i, nm in enumerate(names):
        joined = joined.withColumn(nm, F.col(f"_l{i}") + F.col(f"_o{i}"))
    drop = ["_pid"] + [f"_{k}{i}" for i in range(len(names)) for k in ("w", "l", "o")]
    return joined.drop(*drop)


def running_total(df: DataFrame, order: Sequence[str], weight: str | None = None, by: Sequence[str] = (),
                  out: str = "cum", partitions: int | None = None) -> DataFrame:
    """Inclusive running sum of one ``weight`` column (1 per row when None) as ``out``."""
    return running_totals(df, order, {out: weight}, by, partitions)


def row_numbers(df: DataFrame, order: Sequence[str], by: Sequence[str] = (), out: str = "rn",
                partitions: int | None = None) -> DataFrame:
    """1-based row number in ``order`` (which must be unique) within ``by`` groups."""
    return running_total(df, order, None, by, out, partitions)


def value_counts(df: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """(by..., value, _c) for non-null values, with map-side partial aggregation."""
    agg = F.sum(weight).alias("_c") if weight else F.count(F.lit(1)).alias("_c")
    return df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(agg)


def average_rank_table(df: DataFrame, value: str, by: Sequence[str] = (), extra_aggs: Sequence = (),
                       partitions: int | None = None) -> DataFrame:
    """Distinct values with their count ``_c`` and average 1-based rank ``avg_rank``.

    Ties share the mean of the ranks they occupy. ``extra_aggs`` are further
    aggregate columns computed per (group, value), e.g. positives for an AUC.
    """
    aggs = [F.count(F.lit(1)).alias("_c"), *extra_aggs]
    vals = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(*aggs)
    cum = running_total(vals, [value], "_c", by, "_cum", partitions)
    return cum.withColumn("avg_rank", F.col("_cum") - F.col("_c") + (F.col("_c") + 1) / 2.0)


def average_ranks(df: DataFrame, value: str, by: Sequence[str] = (), out: str = "rank",
                  partitions: int | None = None) -> DataFrame:
    """Attach the average rank of ``value`` within ``by`` to each row (null value → null rank)."""
    table = average_rank_table(df, value, by, partitions=partitions) \
        .select(*by, value, F.col("avg_rank").alias(out))
    return null_safe_join(df, table, [*by, value], how="left")


def _clean_position(pos):
    r = F.round(pos, 0)
    return F.when(F.abs(pos - r) < F.lit(1e-9), r).otherwise(pos)


def _picked_quantiles(local: DataFrame, totals: DataFrame, value: str, probs: Sequence[float],
                      by: Sequence[str]) -> DataFrame:
    """Quantiles of sliced rows: by..., ``p``, ``q`` and the group's size ``n``.

    The totals tell in which slice an order statistic lies, so it is looked up among that
    slice's rows alone and a huge group stays spread over its slices.
    """
    by = list(by)
    sizes = totals.groupBy(*by).agg(F.sum("_t0").alias("n"))
    pos = (sizes.select(*by, "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
           .withColumn("_pos", _clean_position((F.col("n") - 1) * F.col("p")))
           .withColumn("_frac", F.col("_pos") - F.floor("_pos")))
    ks = pos.select(*by, "p", "n", "_frac", F.explode(F.array(
        F.struct(F.lit("lo").alias("which"), F.floor("_pos").cast("long").alias("k")),
        F.struct(F.lit("hi").alias("which"), F.ceil("_pos").cast("long").alias("k")))).alias("s")) \
        .select(*by, "p", "n", "_frac", "s.*")
    spans = totals.select(*by, "_pid", "_o0", "_t0")
    located = (null_safe_join(ks, spans, by) if by else ks.crossJoin(F.broadcast(spans))) \
        .filter((F.col("_o0") <= F.col("k")) & (F.col("k") < F.col("_o0") + F.col("_t0"))) \
        .withColumn("_at", F.col("k") - F.col("_o0")).drop("_o0", "_t0", "k")
    rows = local.select(*by, "_pid", "_w0", "_l0", F.col(value).alias("_v"))
    picked = null_safe_join(located, rows, ["_pid", *by]) \
        .filter((F.col("_l0") - F.col("_w0") <= F.col("_at")) & (F.col("_at") < F.col("_l0")))
    ends = picked.groupBy(*by, "p", "n", "_frac").agg(F.max(F.when(F.col("which") == "lo", F.col("_v"))).alias("_vlo"),
                                                      F.max(F.when(F.col("which") == "hi", F.col("_v"))).alias("_vhi"))
    return ends.select(*by, "p", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("q"), "n")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    partitions: int | None = None) -> DataFrame:
    """Quantiles with linear interpolation between order statistics.

    For a group of n non-null values sorted ascending (0-based), quantile p is
    at position (n-1)·p: v[floor] + frac·(v[ceil] − v[floor]). Result columns:
    by..., ``p``, ``q``, and ``n``.
    """
    local, totals = _slices(value_counts(df, value, by), [value], ["_c"], by, partitions)
    return _picked_quantiles(local, totals, value, probs, by)


def quantile_bins(df: DataFrame, value: str, bins: int, by: Sequence[str], order: Sequence[str],
                  partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows with their quantile ``bin`` (from 1) within ``by`` groups, and the groups' ``edges`` (array of bins + 1 values).

    A row is in the first bin whose upper edge reaches its value. ``value`` may not be null;
    ``order`` breaks ties. Edges reach the rows through slice and group together, so the
    rows of a huge group are never gathered.
    """
    by = list(by)
    local, totals = _slices(df, [value, *order], [None], by, partitions)
    quantiles = _picked_quantiles(local, totals, value, [k / bins for k in range(bins + 1)], by)
    edges = quantiles.groupBy(*by).agg(F.transform(F.array_sort(F.collect_list(F.struct("p", "q"))), lambda x: x["q"]).alias("edges")) \
        .checkpoint(eager=True)
    per_slice = null_safe_join(totals.select("_pid", *by), edges, by)
    rows = null_safe_join(local.drop("_w0", "_l0"), per_slice, ["_pid", *by]).drop("_pid")
    below = F.size(F.filter(F.slice("edges", 2, bins - 1), lambda e: e < F.col(value)))
    return rows.withColumn("bin", below + 1), edges


def quantile_row(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                 by: Sequence[str] = ()) -> DataFrame:
    """Quantiles as columns ``names`` (one row per group) plus ``n``."""
    q = exact_quantiles(df, value, probs, by)
    aggs = [F.max(F.when(F.col("p") == float(p), F.col("q"))).alias(nm) for p, nm in zip(probs, names)]
    return q.groupBy(*by).agg(F.max("n").alias("n"), *aggs)
