"""Token ids of a corpus in compact files, and reading them back.

Ids are ranked by how often they occur in the whole corpus, and a rank is written in as
few bytes as it needs. The lengths stand apart from the bytes: each control byte holds
the lengths of four ranks (two bits each, length less one). Decoding looks up lengths by
control byte in a table and gathers the bytes with numpy, without a loop over ids.

The files are Parquet, so they can lie in any store that Spark writes to. A row is a
shard of up to ``SHARD_TOKENS`` ids or one longer document: documents in ascending order
of their id, across shards and parts as well. ``vocabulary`` beside the shards maps ranks
to ids.

A null text is written as an empty one. Documents without an id come first. Rows that
share an id are all written, ordered by their ids' bytes. An empty table gives no shards.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.common import read_table, shared_path, shuffle_width, stored
from cardpulse.llm.tokens import slices, tokenizer_text, word_encoder

SHARD_TOKENS = 1 << 20
END_ID = 2
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ``ranks``."""
    ranks = np.ascontiguousarray(ranks, "<u4")
    size = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros((len(ranks) + 3) // 4 * 4, np.uint8)
    codes[:len(ranks)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]].tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks behind the control and data bytes."""
    size = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    start = np.cumsum(size) - size
    raw = np.frombuffer(data + b"\0\0\0", np.uint8)
    ranks = raw[start].astype(np.uint32)
    for k in range(1, int(size.max(initial=1))):
        longer = np.flatnonzero(size > k)
        ranks[longer] |= raw[start[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


def _sharded(docs: DataFrame, tokenizer_path: str | None, end_id: int) -> DataFrame:
    """(part, start, docs, sizes, ids): shards in order of document id; ``start`` counts ids within the part."""
    spark, parts = docs.sparkSession, shuffle_width(docs.sparkSession)
    at = [k / parts for k in range(1, parts)] or [0.5]
    borders = docs.select(F.percentile_approx("id", at, 10_000)).first()[0] or []
    bounds, tokenizer = np.unique(np.array(borders, np.int64)), tokenizer_text(spark, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer.value)
        for batch in slices(batches):
            ids, begin = encoder.encode(batch.column("text"))
            data, step = ids.tobytes(), encoder.dtype.itemsize
            end = np.array([end_id], encoder.dtype).tobytes()
            key = batch.column("id")
            part = np.searchsorted(bounds, key.fill_null(np.iinfo(np.int64).min).to_numpy())
            rows = [data[a:b] + end for a, b in zip((begin[:-1] * step).tolist(), (begin[1:] * step).tolist())]
            yield pa.record_batch([pa.array(part, pa.int32()), key, pa.array(rows, pa.binary())], ["part", "id", "ids"])

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = word_encoder(tokenizer.value).dtype
        part, start, keys, rows, held = None, 0, [], [], 0

        def out() -> pa.RecordBatch:
            sizes = [len(r) // dtype.itemsize for r in rows]
            return pa.record_batch([pa.array([part], pa.int32()), pa.array([start], pa.int64()),
                                    pa.array([keys], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())),
                                    pa.array([b"".join(rows)], pa.binary())], ["part", "start", "docs", "sizes", "ids"])

        for batch in batches:
            for p, key, ids in zip(*(c.to_pylist() for c in batch.columns)):
                n = len(ids) // dtype.itemsize
                if rows and (p != part or held + n > SHARD_TOKENS):
                    yield out()
                    start, keys, rows, held = start + held if p == part else 0, [], [], 0
                part, held = p, held + n
                keys.append(key)
                rows.append(ids)
        if rows:
            yield out()

    rows = docs.select("id", "text").mapInArrow(encode, "part int, id long, ids binary")
    return (rows.repartition(parts, "part").sortWithinPartitions("part", "id", "ids")
            .mapInArrow(shard, "part int, start long, docs array<long>, sizes array<long>, ids binary"))


def write_token_files(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer_path: str | None = None, end_id: int = END_ID) -> None:
    """Encode each whole text, add ``end_id``, and write the ids to the new folder ``path``."""
    spark = docs.sparkSession
    shards = stored(_sharded(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")),
                             tokenizer_path, end_id), "token-shards")
    dtype = word_encoder(tokenizer_text(spark, tokenizer_path).value).dtype

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for ids in batch.column("ids").to_pylist():
                found = np.bincount(np.frombuffer(ids, dtype))
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = (shards.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "id").collect())  # one row for each id of the vocabulary at most
    by_rank = np.array([r["id"] for r in counts], np.int64)
    rank = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank[by_rank] = np.arange(len(by_rank))
    totals = shards.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before, behind = {}, 0
    for r in totals.orderBy("part").collect():  # one row for each part
        before[r["part"]], behind = behind, behind + r["n"]

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, ids in enumerate(batch.column("ids").to_pylist()):
                part, start = batch.column("part")[k].as_py(), batch.column("start")[k].as_py()
                control, data = encode_ranks(rank[np.frombuffer(ids, dtype)])
                yield pa.record_batch([pa.array([part], pa.int32()), pa.array([before[part] + start], pa.int64()),
                                       batch.column("docs").slice(k, 1), batch.column("sizes").slice(k, 1),
                                       pa.array([control]), pa.array([data])],
                                      ["part", "start", "docs", "sizes", "control", "data"])

    (shards.mapInArrow(compact, "part int, start long, docs array<long>, sizes array<long>, control binary, data binary")
     .write.option("compression", "zstd").partitionBy("part").parquet(f"{path}/shards"))
    spark.createDataFrame([(by_rank.tolist(),)], "ids array<long>").write.parquet(f"{path}/vocabulary")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document in the files; ``ids`` as unsigned 32-bit integers."""
    by_rank = np.array(spark.read.parquet(f"{path}/vocabulary").first()["ids"], "<u4")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(np.array(row["sizes"], np.int64))
                data = memoryview(by_rank[decode_ranks(row["control"], row["data"], int(ends[-1]))].tobytes())
                begins = [0, *ends[:-1].tolist()]
                parts = [data[4 * a:4 * b] for a, b in zip(begins, ends.tolist())]
                columns = [pa.array(row["docs"], pa.int64()), pa.array([row["start"] + b for b in begins], pa.int64()),
                           pa.array(row["sizes"], pa.int64()), pa.array(map(zlib.crc32, parts), pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array(map(bytes, parts), pa.binary())], [*names, "ids"]
                yield pa.record_batch(columns, names)

    shards = spark.read.schema("start long, docs array<long>, sizes array<long>, control binary, data binary, part int") \
        .parquet(f"{path}/shards").drop("part")
    return shards.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long"
                             + ", ids binary" * with_ids)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of every document to files and report each document's place from them."""
    path = shared_path(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path)
    return read_token_files(spark, path, with_ids=False)
