"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

A text is cut into words by the tokenizer's split pattern. Documents go through a task in
slices, and each slice brings only the words that the task has not met yet, so a word is
encoded once: it starts as the ids of its bytes, and a fold merges the neighbouring pair
of lowest rank, leftmost first, until no pair has a rank. An id, its place in the word and the
rank of its pair with the next id are packed into one number, so the least number of a word is
the pair to merge.
Ranks come from a map of all mergeable pairs, kept in small buckets so that a lookup
reads a few entries. The vocabulary's size bounds that map (some MB); it is the only
thing sent to all tasks. Decoding looks up each id's piece and concatenates the pieces.

Documents never leave their task, so there is no shuffle, and a lost task is simply run
again. Words of more than ``LONGEST`` bytes, for which a fold over arrays gets slow, are
merged by the tiktoken library instead, with the same result.

A null text counts as empty: no ids, and the digests of nothing.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.common import read_table
from cardpulse.llm.tokens import slices

RANKS = "byte_bpe_50k.tiktoken"
#: The split pattern published with these ranks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONGEST = 128
#: Words a task remembers, some 150 MB; beyond that it starts anew.
MOST_WORDS = 700_000
BUCKETS = 1 << 16
#: Bits of an id, and of an id with its place (below ``LONGEST``); the rank is above them.
ID_BITS, RANK_AT = 20, 28
_ID, _ID_AND_PLACE = (1 << ID_BITS) - 1, (1 << RANK_AT) - 1
#: The rank of a pair that makes no piece.
_NONE = 1 << ID_BITS + RANK_AT


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Piece to rank, by default from the byte-level ranks in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}


def word_cutter() -> Callable[[str], list[str]]:
    """The function that cuts a text into words by ``PATTERN``.

    Texts of Latin-1 characters alone go through the same pattern with its classes written out, which is faster.
    """
    kinds = {kind: "".join(re.escape(c) for c in map(chr, range(256)) if regex.match(kind, c))
             for kind in (r"\s", r"\p{L}", r"\p{N}")}
    latin = PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{''.join(kinds.values())}]").replace(r"\S", f"[^{kinds[r'\s']}]")
    for kind, characters in kinds.items():
        latin = latin.replace(kind, f"[{characters}]")
    narrow, wide = re.compile(latin).findall, regex.compile(PATTERN).findall

    def cut(text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return wide(text)
        return narrow(text)

    return cut


def pair_ranks(ranks: dict[bytes, int]) -> list[list[tuple[int, int]]]:
    """Buckets of (pair key, rank of the merged piece) for every two pieces that make a piece together."""
    buckets: list[list[tuple[int, int]]] = [[] for _ in range(BUCKETS)]
    for piece, rank in ranks.items():
        for i in range(1, len(piece)):
            left, right = ranks.get(piece[:i]), ranks.get(piece[i:])
            if left is not None and right is not None:
                buckets[(left ^ right << 5) % BUCKETS].append((left << ID_BITS | right, rank << RANK_AT))
    return buckets


def byte_pair_ranks(ranks: dict[bytes, int]) -> np.ndarray:
    """The rank of every two bytes."""
    pairs = np.full((256, 256), _NONE, np.int64)
    for piece, rank in ranks.items():
        if len(piece) == 2:
            pairs[piece[0], piece[1]] = rank << RANK_AT
    return pairs


def packed_bytes(words: list[bytes], byte_ids: np.ndarray, pairs: np.ndarray) -> pa.ListArray:
    """Each word as the numbers that ``merge_word`` starts from, one for each byte."""
    flat = np.frombuffer(b"".join(words), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes)
    rank = np.append(pairs[flat[:-1], flat[1:]], _NONE)
    rank[ends - 1] = _NONE  # a word's last byte has no next one
    place = np.arange(len(flat)) - np.repeat(ends - sizes, sizes)
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                    pa.array(rank[:len(flat)] | place << ID_BITS | byte_ids[flat]))


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _rank(table: Column, left: Column, right: Column) -> Column:
    bucket = F.get(table, left.bitwiseXOR(F.shiftleft(right, 5)).bitwiseAND(BUCKETS - 1).cast("int"))
    return F.coalesce(F.try_element_at(bucket, F.shiftleft(left, ID_BITS).bitwiseOR(right)), F.lit(_NONE))


def merge_word(table: Column, word: Column) -> Column:
    """The ids of one word of ``packed_bytes``, in the lowest ``ID_BITS`` of its numbers."""
    def step(state: Column, _: Column) -> Column:
        def merge(lowest: Column, at: Column) -> Column:
            new, before, behind = F.shiftright(lowest, RANK_AT), F.get(state, at - 2), F.get(state, at + 1)
            merged = _rank(table, new, behind.bitwiseAND(_ID)).bitwiseOR(lowest.bitwiseAND(_ID_AND_PLACE - _ID)).bitwiseOR(new)
            before = _rank(table, before.bitwiseAND(_ID), new).bitwiseOR(before.bitwiseAND(_ID_AND_PLACE))
            rest = F.slice(state, at + 2, F.size(state))
            return F.when(at > 1, F.concat(F.slice(state, F.lit(1), at - 2), F.array(before, merged), rest)) \
                .otherwise(F.concat(F.array(merged), rest))

        return _let(F.array_min(state), lambda lowest: F.when(lowest < _NONE, _let(
            F.array_position(state, lowest).cast("int"), lambda at: merge(lowest, at))).otherwise(state))

    return F.aggregate(word, word, step)


def encode_and_decode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None,
                      with_ids: bool = True) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256, ids, decoded) of each whole text.

    Digests are of the ids as little-endian unsigned 32-bit integers and of the decoded bytes.
    """
    spark, ranks = docs.sparkSession, read_ranks(ranks_path)
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
    byte_pairs = byte_pair_ranks(ranks)
    shared = spark.sparkContext.broadcast(ranks)
    table = spark.createDataFrame(pa.table({
        "ranks": pa.array([pair_ranks(ranks)], pa.list_(pa.map_(pa.int64(), pa.int64()))),
        "pieces": pa.array([pieces], pa.list_(pa.binary()))}))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = word_cutter()
        number: dict[str, int] = {}
        for batch in slices(batches):
            if len(number) > MOST_WORDS:
                number = {}
            first = len(number)
            places = [[number.setdefault(w, len(number)) for w in cut(t or "")]
                      for t in batch.column("text").to_pylist()]
            data = [w.encode("utf-8", "surrogatepass") for w in islice(number, first, None)]
            short = packed_bytes([w if len(w) <= LONGEST else b"" for w in data], byte_ids, byte_pairs)
            yield pa.record_batch([
                pa.array([batch.column("id").to_pylist()], pa.list_(pa.int64())),
                pa.array([[np.array(p, "<u4").tobytes() for p in places]], pa.list_(pa.binary())),
                pa.ListArray.from_arrays(pa.array([0, len(data)], pa.int32()), short),
                pa.array([[(k, w) for k, w in enumerate(data, first) if len(w) > LONGEST]],
                         pa.map_(pa.int32(), pa.binary())),
                pa.array([first], pa.int32()),
            ], ["docs", "places", "words", "long_words", "first"])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        long_words = None
        found: list[bytes] = []
        decoded: list[bytes] = []
        for batch in batches:
            for k in range(len(batch)):
                first = batch.column("first")[k].as_py()
                if first == 0:
                    found, decoded = [], []
                if first != len(found):
                    raise RuntimeError("slices of a task came in another order than they were cut")
                ids = batch.column("ids")[k].values
                if len(ids):
                    flat = (ids.flatten().to_numpy(zero_copy_only=False) & _ID).astype("<u4").tobytes()
                    ends = (4 * np.cumsum(ids.value_lengths().to_numpy().astype(np.int64))).tolist()
                    found += [flat[a:b] for a, b in zip([0, *ends], ends)]
                    decoded += batch.column("decoded")[k].as_py()
                for place, word in batch.column("long_words")[k].as_py():
                    long_words = long_words or tiktoken.Encoding("ranks", pat_str=r"(?s).+", mergeable_ranks=shared.value,
                                                                 special_tokens={})
                    own = long_words._encode_single_piece(word)
                    found[place], decoded[place] = np.array(own, "<u4").tobytes(), long_words.decode_bytes(own)
                rows = []
                for places in batch.column("places")[k].as_py():
                    at = np.frombuffer(places, "<u4").tolist()
                    rows.append((b"".join([found[p] for p in at]), b"".join([decoded[p] for p in at])))
                columns = [batch.column("docs")[k].values, pa.array([len(a) // 4 for a, _ in rows], pa.int64()),
                           pa.array([hashlib.sha256(a).hexdigest() for a, _ in rows], pa.string()),
                           pa.array([hashlib.sha256(b).hexdigest() for _, b in rows], pa.string())]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns += [pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)]
                    names += ["ids", "decoded"]
                yield pa.record_batch(columns, names)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        words, "docs array<long>, places array<binary>, words array<array<long>>, long_words map<int, binary>, first int")
    encoded = rows.crossJoin(F.broadcast(table)).withColumn(  # one row: the vocabulary
        "ids", F.transform("words", lambda w: merge_word(F.col("ranks"), w)))
    decoded = encoded.select("docs", "places", "long_words", "first", "ids", F.transform("ids", lambda ids: F.aggregate(
        ids, F.lit(b""), lambda text, i: F.concat(text, F.get(F.col("pieces"), i.bitwiseAND(_ID).cast("int"))))).alias("decoded"))
    return decoded.mapInArrow(texts, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
                              + ", ids binary, decoded binary" * with_ids)


def document_byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digests of every document's ids and of the text decoded from them."""
    return encode_and_decode(read_table(spark, tables_dir, "documents"), with_ids=False)
