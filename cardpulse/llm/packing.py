"""Packing of documents into training sequences of fixed length.

Only documents longer than a sequence are cut. Pieces are dealt at random into groups of
about ``GROUP_PIECES``, and each group is packed on its own, so no task grows with the
corpus and at most a sequence or two for each group is lost against packing all at once.

Within a group every piece first goes where it fits best, longest first. Then a local
search works on the sequences that aren't full: it moves a piece, exchanges one for one
or two for one, whenever the sum of squared fills grows. That drains the emptiest
sequence into the others until it is gone, and ends when the total length allows no
fewer sequences or no exchange helps.

A null text counts as empty and still has its end id. Rows that share an id, or have
none, are packed like any others. An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.common import read_table, stored
from cardpulse.llm.tokens import slices, tokenizer_text, word_encoder

CAPACITY = 4096
END_ID = 1
GROUP_PIECES = 16_384


def best_fit(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Bins of piece numbers: each piece, longest first, into the bin that it leaves fullest."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # free space and number of each bin that isn't full, sorted
    for k in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = bisect_left(room, (sizes[k], -1))
        if at < len(room):
            free, b = room.pop(at)
            bins[b].append(k)
        else:
            free, b = capacity, len(bins)
            bins.append([k])
        if free > sizes[k]:
            insort(room, (free - sizes[k], b))
    return bins


def drain_bins(bins: list[list[int]], sizes: Sequence[int], capacity: int, most_steps: int = 2000) -> list[list[int]]:
    """Fewer bins by moves and exchanges out of the emptiest one, each of which raises the sum of squared fills.

    Every step gives another bin ``gain`` more from the emptiest bin, the most that some
    move or exchange allows. ``most_steps`` bounds the search, not what is packed.
    """
    size = np.asarray(sizes, np.int64)
    fill = np.array([size[b].sum() for b in bins], np.int64)
    owner = np.empty(len(size), np.int64)
    for b, items in enumerate(bins):
        owner[items] = b
    least = -(-int(size.sum()) // capacity)
    alive = len(bins)
    for _ in range(most_steps):
        if alive <= least:
            break
        low = int(np.where(fill > 0, fill, capacity + 1).argmin())
        mine = np.flatnonzero((owner == low) & (size > 0))
        others = np.flatnonzero((owner != low) & (fill[owner] < capacity))
        if not len(others):
            break
        free = capacity - fill[owner[others]]
        best, step = 0, None
        gives = [((a,), int(size[a])) for a in mine]
        gives += [((a, b), int(size[a] + size[b])) for i, a in enumerate(mine[:32]) for b in mine[i + 1:32]]
        for items, given in gives:
            if given > best and given <= free.max():
                best, step = given, (items, None, owner[others[free.argmax()]])
            gain = given - size[others]
            gain = np.where(gain <= free, gain, 0)
            k = int(gain.argmax())
            if gain[k] > best:
                best, step = int(gain[k]), (items, others[k], owner[others[k]])
        if step is None:
            break
        items, back, to = step
        owner[list(items)] = to
        if back is not None:
            owner[back] = low
        fill[low] -= best
        fill[to] += best
        alive -= fill[low] == 0
    out: dict[int, list[int]] = {}
    for k in np.argsort(owner, kind="stable").tolist():
        out.setdefault(int(owner[k]), []).append(k)
    return list(out.values())


def pack(sizes: Sequence[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Bins of piece numbers, each of at most ``capacity`` in total."""
    return drain_bins(best_fit(sizes, capacity), sizes, capacity)


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
                 tokenizer_path: str | None = None, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids with ``end_id``, cut only if over ``capacity``."""
    tokenizer = tokenizer_text(docs.sparkSession, tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer.value)
        for batch in slices(batches):
            ids, begin = encoder.encode(batch.column("text"))
            data, end = memoryview(ids.astype("<u4").tobytes()), np.array([end_id], "<u4").tobytes()
            rows = []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), begin[:-1].tolist(), begin[1:].tolist()):
                n = b - a + 1
                for piece, start in enumerate(range(0, n, capacity)):
                    last = start + capacity >= n
                    crc = zlib.crc32(data[4 * (a + start):4 * min(a + start + capacity, b)])
                    rows.append((doc, piece, start, min(capacity, n - start), zlib.crc32(end, crc) if last else crc))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (column ``length``) with ``sequence_id`` and ``offset``, gapless from 0 in each sequence."""
    pieces = stored(pieces, "pieces")
    groups = max(1, round(pieces.count() / group_pieces))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "ids_crc32"]).reset_index(drop=True)
        sizes = group["length"].to_numpy()
        sequence, offset = np.empty(len(group), np.int64), np.empty(len(group), np.int64)
        for b, items in enumerate(pack(sizes.tolist(), capacity)):
            sequence[items] = (int(group["_group"][0]) << 32) + b
            offset[items] = np.cumsum(sizes[items]) - sizes[items]
        return group.drop(columns="_group").assign(sequence_id=sequence, offset=offset)

    fields = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return (pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
            .groupBy("_group").applyInPandas(place, f"{fields}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer_path: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence."""
    return pack_pieces(token_pieces(docs, capacity=capacity, tokenizer_path=tokenizer_path), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 ids."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
