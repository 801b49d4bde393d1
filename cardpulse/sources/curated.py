"""The curated authorisation table as stored files, partitioned by event day.

Deriving the current version of each transaction takes a shuffle of both feeds' whole
history. That is done once and stored; jobs about a period then read the days of that
period alone, as the filter on ``day`` reaches the scan as a partition filter.

Each call first looks for feed files that weren't loaded yet and merges only these,
rewriting the days that they touch. What was loaded is noted after the merge. A load that
stopped half-way is done again, and merging the same rows twice changes nothing. A feed
whose loaded files were replaced or removed is loaded anew into a table of its own. Rows
that can't be keyed are set aside with a reason. One loader may run at a time.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.session import state_folder
from cardpulse.sources.authorizations import (CURATED_COLUMNS, CURATED_SCHEMA, latest_versions, merge_new_loads,
                                              normalise_brand_a, normalise_brand_b, quarantined, stored_transactions,
                                              usable, write_curated)
from cardpulse.sources.schemas import AUTH_BRAND_A, AUTH_BRAND_B
from cardpulse.sources.tables import read_or_empty, table_path

FEEDS = {"auth_brand_a": (AUTH_BRAND_A, normalise_brand_a), "auth_brand_b": (AUTH_BRAND_B, normalise_brand_b)}
# Feed bytes whose rows one task sorts: few enough to do so in memory.
TASK_BYTES = 16 << 20
LOADS = "feed string, path string, length long, modificationTime timestamp, table string, load long"


def _feed_files(spark: SparkSession, root: str) -> set[tuple]:
    """Name, size and age of every file of both feeds; their contents aren't read."""
    return {(feed, *r) for feed in FEEDS
            for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(root, feed))
            .select("path", "length", "modificationTime").collect()}


def _read_files(spark: SparkSession, files: set[tuple]) -> DataFrame:
    """The rows of the given feed files in the common layout."""
    parts = [normalise(spark.read.schema(schema).parquet(*sorted(f[1] for f in files if f[0] == feed)))
             for feed, (schema, normalise) in FEEDS.items() if any(f[0] == feed for f in files)]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


@cache
def _open_table(spark: SparkSession, table: str, load: int) -> DataFrame:
    """The table as of a load. Its many folders are listed once in a session, by as many tasks as can run at a time."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, spark.sparkContext.defaultParallelism)
    try:
        return spark.read.schema(CURATED_SCHEMA).parquet(table)
    finally:
        spark.conf.set(setting, before)


def refresh_curated(spark: SparkSession, root: str, base: str) -> DataFrame:
    """The stored table after merging the feed files that arrived since the last call."""
    log = read_or_empty(spark, f"{base}/loads", LOADS).collect()
    last = max(log, key=lambda r: r["load"], default=None)
    table, load = (last["table"], last["load"] + 1) if last else (None, 0)
    loaded = {tuple(r)[:4] for r in log if r["table"] == table}
    files = _feed_files(spark, root)
    if not loaded <= files:
        table, loaded = None, set()
    new = files - loaded
    if not new:
        return _open_table(spark, table, load - 1) if table else spark.createDataFrame([], CURATED_SCHEMA)
    rows = _read_files(spark, new)
    quarantined(rows).write.mode("overwrite").parquet(f"{base}/quarantine/load={load}")
    if table:
        merge_new_loads(_open_table(spark, table, load - 1), table, rows)
    else:
        table = f"{base}/table-{uuid.uuid4().hex}"
        parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), sum(f[2] for f in new) // TASK_BYTES)
        current = latest_versions(rows.filter(usable()).drop("ds_nome_estabelecimento"), parts)
        write_curated(current.withColumn("day", F.to_date("dt_autorizacao")), table, "append")
    spark.createDataFrame([(*f, table, load) for f in new], LOADS).coalesce(1).write.mode("append").parquet(f"{base}/loads")
    return _open_table(spark, table, load)


def load_authorizations(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Curated table: latest version of each transaction of both brands, usable rows only, up to date with the feeds.

    It is kept in the folder ``base``; by default each ``root`` has its own in the configured
    checkpoint folder.
    """
    base = base or state_folder(spark, "curated", hashlib.sha256(root.encode()).hexdigest()[:16])
    return stored_transactions(refresh_curated(spark, root, base)).select(*CURATED_COLUMNS)


def stored_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Valid transactions of the stored table, for jobs that read a period: filter on ``day`` to prune the scan."""
    return load_authorizations(spark, root).filter("is_valid")
