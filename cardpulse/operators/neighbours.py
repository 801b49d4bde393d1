"""Nearest neighbours by locality-sensitive hashing, without comparing all pairs."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Points that a cell holds on average, and how many of them on either side a point is compared with.
CELL, REACH = 64, 32


def near_neighbours(points: DataFrame, columns: Sequence[str], k: int = 5, tables: int = 12, seed: int = 42) -> DataFrame:
    """Distinct points with ``near``: up to ``k`` other points (arrays of the same columns), nearest first.

    ``columns`` should be on similar scales. In each of several tables, two random projections
    put near points into the same cell of a grid; there they are ordered by a third one, and
    each is compared with those next to it. Cells shrink as points grow in number, so the
    work for a point stays the same. A point alone in all its cells has no neighbour.
    """
    distinct = points.select(F.array(*[F.col(c).cast("double") for c in columns]).alias("at")).distinct()
    rnd = random.Random(seed)
    width = 4 / max(1.0, (distinct.count() / CELL) ** 0.5)

    def projection() -> Column:
        weights = [rnd.gauss(0, 1) for _ in columns]
        length = sum(w * w for w in weights) ** 0.5
        return sum((F.col("at")[i] * (w / length) for i, w in enumerate(weights)), F.lit(0.0))

    def cell() -> Column:
        return F.floor((projection() + rnd.random() * width) / width)

    hashed = distinct.select("at", F.explode(F.array(*[
        F.struct(F.lit(t).alias("table"), cell().alias("a"), cell().alias("b"), projection().alias("order"))
        for t in range(tables)])).alias("h")).select("at", "h.*")
    beside = Window.partitionBy("table", "a", "b").orderBy("order", "at").rowsBetween(-REACH, REACH)

    def apart(other: Column) -> Column:
        return F.aggregate(F.zip_with("at", other, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x)

    seen = hashed.select("at", F.collect_list("at").over(beside).alias("others"))
    best = seen.select("at", F.explode(F.slice(F.array_sort(F.transform(
        F.filter("others", lambda o: o != F.col("at")), lambda o: F.struct(apart(o).alias("d"), o.alias("to")))), 1, k)).alias("n"))
    return best.groupBy("at").agg(F.transform(F.slice(F.array_sort(F.collect_set("n")), 1, k), lambda n: n["to"]).alias("near"))
