"""Shards of near-equal size by histogram sort.

Rows are ordered by a hash of their text and then of their id, so a shard is a random
sample of the corpus and copies of a text mostly share one. To find where each shard
ends, the exact bytes below candidate boundaries are counted over all partitions: first
for 1024 evenly spaced boundaries, then for 1024 more inside each gap that still hides
a shard's end, until every end is within ``tolerance`` of its target. Only then do the
rows themselves move, once. What reaches the driver is 1024 sums for each open gap.

A boundary falls inside a group of equal texts only when the group is too large for the
tolerance, and then divides it by id; a text that fills a third of the corpus is spread
over a third of the shards. Each shard is written by several tasks, which know from the
counts how many rows the tasks before them hold.

A null text has no bytes. Rows that agree in text and id can't be told apart and stay in
one shard. Rows without an id are ordered like rows with the same id. With fewer rows
than shards some shards stay empty, and an empty table gives an empty result. Columns of
the input named ``size``, ``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.common import read_table, shuffle_width, stored

HASH_BITS = 60
DIGIT_BITS = 10
LEVELS = 2 * HASH_BITS // DIGIT_BITS


class Boundary(NamedTuple):
    """Rows whose (text hash, id hash) is smaller lie below it."""

    text: int
    id: int


def _shifts(level: int) -> tuple[int, int]:
    """Bits of the text hash and of the id hash that the first ``level`` digits leave open."""
    read = level * DIGIT_BITS
    return max(0, HASH_BITS - read), min(HASH_BITS, 2 * HASH_BITS - read)


def _prefix(level: int) -> tuple[Column, Column]:
    text, own = _shifts(level)
    return F.shiftright("_text", text), F.shiftright("_id", own)


def find_boundaries(keys: DataFrame, shards: int, tolerance: float) -> list[Boundary]:
    """The ``shards - 1`` boundaries that cut ``keys`` (``_text``, ``_id``, ``size``) into equal sizes.

    ``tolerance`` is the accepted distance from a target, as a share of one shard. When no
    boundary is that near, the nearest one is taken.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    targets = [total * k / shards for k in range(1, shards)] if total else []
    gaps = {(0, 0): (0, targets)}  # digits read so far: bytes below, ends that lie inside
    found = []
    for level in range(1, LEVELS + 1):
        if not any(inside for _, inside in gaps.values()):
            break
        (outer_text, outer_id), (text, own) = _prefix(level - 1), _prefix(level)
        is_open = reduce(Column.__or__, [(outer_text == a) & (outer_id == b) for a, b in gaps])
        sums = (keys.filter(is_open).groupBy(outer_text.alias("a"), outer_id.alias("b"), text.alias("c"), own.alias("d"))
                .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect())
        inner: dict[tuple[int, int], tuple[int, list[float]]] = {}
        for gap, parts in groupby(sorted(sums), key=lambda r: (r["a"], r["b"])):
            parts = list(parts)
            below, inside = gaps[gap]
            starts = list(accumulate((p["size"] for p in parts), initial=below))
            for target in inside:
                k = max(j for j in range(len(parts)) if starts[j] <= target)
                last = target - starts[k] > starts[k + 1] - target
                off = min(target - starts[k], starts[k + 1] - target)
                if off <= tolerance * total / shards or parts[k]["n"] == 1 or level == LEVELS:
                    text_shift, id_shift = _shifts(level)
                    step = (last, 0) if id_shift == HASH_BITS else (0, last)
                    found.append(Boundary((parts[k]["c"] + step[0]) << text_shift, (parts[k]["d"] + step[1]) << id_shift))
                else:
                    inner.setdefault((parts[k]["c"], parts[k]["d"]), (starts[k], []))[1].append(target)
        gaps = inner
    return sorted(found)


def _hashed(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS)


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                    tolerance: float = 0.005) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes of the text and one more), ``shard`` and ``slot``, the row's place there from 0."""
    spark = docs.sparkSession
    keyed = docs.withColumns({
        "size": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1,
        "_text": _hashed(F.coalesce(F.col(text_col), F.lit(""))), "_id": _hashed(F.col(id_col))})
    keys = stored(keyed.select("size", "_text", "_id"), "shard-keys")

    above = [(F.col("_text") > b.text) | ((F.col("_text") == b.text) & (F.col("_id") >= b.id))
             for b in find_boundaries(keys, shards, tolerance)]
    shard = reduce(Column.__add__, [a.cast("int") for a in above], F.lit(0))
    tasks = -(-shuffle_width(spark) // shards)
    task = (shard * tasks + F.pmod(F.xxhash64("_id", "_text"), F.lit(tasks))).cast("int")
    rows = dict(keys.groupBy(task.alias("task")).count().collect())
    before = [n for s in range(shards)
              for n in list(accumulate((rows.get(s * tasks + k, 0) for k in range(tasks)), initial=0))[:-1]]

    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # the row's number within its task
    return (keyed.withColumn("_task", task).repartitionById(shards * tasks, "_task")
            .sortWithinPartitions("_text", "_id")
            .withColumns({"shard": F.floor(F.col("_task") / tasks).cast("int"),
                          "slot": F.get(F.lit(before), F.col("_task")).cast("long") + place})
            .drop("_text", "_id", "_task"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in 16 shards of near-equal bytes."""
    return (shard_documents(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                    F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))
