"""Near-duplicate documents: a similarity join on sets of word n-grams with a prefix tree.

Words are lower-cased (A-Z) and split at white space. A document's set holds its distinct
five-word shingles, as 64-bit hashes; a shorter text is one shingle. Two documents are
linked when their sets have a Jaccard similarity of 0.75 or more, and the result is one
row per document with the smallest document id it is connected with.

1. Documents with equal sets form a class, and its smallest id stands for all of them.
2. Each class shows its ``SKETCH`` smallest hashes. Similar sets have three in four of them in
   common on average; a class that shares fewer than ``SHARED`` with any other has no partner
   and is done. Sets no larger than the sketch are held to the least number that a similar set
   shows of them for certain (``shown_overlap``).
3. The others show all their hashes, ordered by how many classes hold them, rare ones first. A
   similar pair must meet in the rare part of that order, so only this part is searched. A
   passage that a third of all documents share is in none of their rare parts, unless it is most
   of the text. The hashes that no other class holds are lost to any overlap, which bounds how
   large a partner can be (``reach``). A family of texts that each differ from a common one in
   words of their own is mostly told apart by that: a member with too many of them has no partner
   in the family, and makes no pairs with it.
4. Every class is compared with the first class of each of its rare shingles, best matches
   first. This links groups of copies of any size with as many comparisons as they have members.
5. Shingles whose classes are still in several components are worked off: every class outside
   the largest of these components is compared with all classes of the others, so that no link
   between components is missed. Families of texts that are half alike share many rare shingles
   without being similar. What remains of the sets behind a shared shingle, and signatures of
   ``MINIMA`` least hashes, tell them apart before a pair is made.

The sketch misses a similar pair of larger sets with a probability below 1e-8, as binomial tails
show, and none with a set that is no larger than the sketch. The signatures miss a similar pair
with a probability below 1e-8 as well.

Comparisons are exact. The sets to compare with one class form a prefix tree in the common
order: the overlap found along a path is used for all sets that share it, and a branch is
left once the shingles that remain cannot reach the overlap needed.

A text without words, or null, has an empty set and no links. Rows that share an id are
taken as one document with the first of its sets; rows without an id get a row of their own
with no component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.llm.common import read_table, stored
from cardpulse.llm.components import components
from cardpulse.llm.tokens import forget_words, slices

N = 5
SKETCH = 48
SHARED = 16
PIVOTS = 2
MINIMA = 512
#: Similar sets agree in 13/16 of their two-bit minima on average, and differ in more than this many once in 10^8 pairs.
MOST_DIFFERENT = 148
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, n: int = N) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = pc.dictionary_encode(split.flatten())
    distinct = words.dictionary.to_pylist()
    own = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct), np.uint64, len(distinct))
    hashes = own[words.indices.to_numpy(zero_copy_only=False)]
    real = np.array([w != "" for w in distinct], bool)[words.indices.to_numpy(zero_copy_only=False)]
    borders = (split.offsets.to_numpy() - split.offsets[0].as_py()).tolist()
    for a, b in zip(borders, borders[1:]):
        h = hashes[a:b][real[a:b]]  # splitting leaves an empty word at white space on either end
        width = min(n, len(h))
        if not width:
            yield h
            continue
        mixed = np.full(len(h) - width + 1, width, np.uint64)
        for k in range(width):
            mixed = (mixed ^ h[k:len(h) - width + 1 + k]) * _ODD
            mixed ^= mixed >> np.uint64(29)
        yield np.unique(mixed)


_FACTORS = np.random.default_rng(5).integers(0, 1 << 63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)


def signature(hashes: np.ndarray, step: int = 2048) -> np.ndarray:
    """Two bits of the least of ``hashes`` in each of ``MINIMA`` orders: all the first bits, then all the second ones."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max)
    for a in range(0, len(hashes), step):
        np.minimum(least, (hashes[a:a + step, None] * _FACTORS).min(0), out=least)
    mixed = (least ^ least >> np.uint64(32)) * _ODD
    return np.packbits([mixed >> np.uint64(63), mixed >> np.uint64(62) & np.uint64(1)]).view(np.int64)


def required_overlap(a: int, b: int) -> int:
    """The smallest intersection with which sets of these sizes are 75 % similar: 100 i >= 75 (a + b - i)."""
    return -(-75 * (a + b) // 175)


class PrefixTree:
    """Ordered sets sharing their common beginnings, kept as sorted rows with the depth each shares with the last."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.order = sorted(range(len(sets)), key=lambda k: sets[k][:256].tolist())
        self.sets = sets
        self.depth = [0]
        for a, b in zip(self.order, self.order[1:]):
            m = min(len(sets[a]), len(sets[b]))
            differ = np.flatnonzero(sets[a][:m] != sets[b][:m])
            self.depth.append(int(differ[0]) if len(differ) else m)

    def similar(self, probe: np.ndarray, step: int = 128) -> list[int]:
        """Numbers of the sets that are 75 % similar to ``probe``."""
        found = []
        overlap = np.zeros(1, np.int64)  # overlap[d]: shared shingles among the first d of the current path
        for k, depth in zip(self.order, self.depth):
            s = self.sets[k]
            known = min(depth, len(overlap) - 1)
            path, need = [overlap[:known + 1]], required_overlap(len(s), len(probe))
            shared = int(overlap[known])
            while known < len(s) and shared + min(len(s) - known, len(probe) - shared) >= need:
                part = s[known:known + step]
                at = np.searchsorted(probe, part)
                hits = np.cumsum(probe[np.minimum(at, len(probe) - 1)] == part)
                path.append(shared + hits)
                shared, known = shared + int(hits[-1]), known + len(part)
            overlap = np.concatenate(path)
            if known == len(s) and shared >= need:
                found.append(k)
        return found


def _sets(docs: DataFrame, sketch: int | None = SKETCH, signed: bool = False) -> DataFrame:
    """(doc_id, n_shingles, digest, sketch, signature) of each document; the signature is null unless asked for.

    Without a size, the sketch is the whole set.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        for batch in slices(batches):
            found = list(shingle_sets(batch.column("text")))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(map(len, found), pa.int64()),
                 pa.array((hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in found), pa.binary()),
                 pa.array([s[:sketch].view(np.int64) for s in found], pa.list_(pa.int64())),
                 pa.array([signature(s) if signed else None for s in found], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "sketch", "signature"])

    return docs.mapInArrow(sets, "doc_id long, n_shingles long, digest binary, sketch array<long>, signature array<long>")


def shown_overlap(n: Column, sketch: int) -> Column:
    """The fewest shingles that a set of ``n`` <= ``sketch`` has in common with the sketch of a similar set.

    The overlap is 3/4 n or more. A set of m > ``sketch`` hides m - ``sketch`` of its shingles, which leaves at least
    3/7 (n + m) - (m - ``sketch``), and m is at most 4/3 n.
    """
    return F.least(F.ceil(n * 0.75), sketch - F.floor(n / 3))


def _shared_shingles(sets: DataFrame, needed: Column) -> DataFrame:
    """(doc_id, key, holders, n_shingles, needed) of the sketched shingles that several of ``sets`` hold, for sets with
    enough of them (``needed``) to have a partner."""
    shown = sets.select("doc_id", "n_shingles", F.explode("sketch").alias("key"))
    common = shown.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    keys = stored(shown.join(common, "key").select("doc_id", "key", "holders", "n_shingles",
                                                   needed.cast("int").alias("needed")), "shared-shingles")
    enough = keys.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.max("needed").alias("least")).filter("n >= least")
    return keys.join(enough.select("doc_id"), "doc_id")


def _may_link() -> Column:
    """Whether two sets (``n_shingles`` and ``n``) can be similar if the shingle at ``rank`` and ``r`` is the first
    they share. Behind it, an overlap is at most what remains of the smaller rest."""
    small, large = F.least("n_shingles", "n"), F.greatest("n_shingles", "n")
    rest = F.least(F.col("n_shingles") - F.col("rank"), F.col("n") - F.col("r")) + 1
    return (4 * small >= 3 * large) & (175 * rest >= 75 * (small + large))


def _signatures_agree() -> Column:
    """Whether ``signature`` and ``s`` agree in as many of their minima as those of similar sets."""
    half = MINIMA // 64
    differ = [F.get("signature", F.lit(k)).bitwiseXOR(F.get("s", F.lit(k))) for k in range(2 * half)]
    return sum(F.bit_count(a.bitwiseOR(b)) for a, b in zip(differ[:half], differ[half:])) <= MOST_DIFFERENT


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (u, v) of ``texts`` (doc_id, text) that are similar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        for batch in slices(batches):
            u, v = batch.column("u").to_numpy(), batch.column("v").to_numpy()
            sets = list(shingle_sets(batch.column("text")))
            starts = np.flatnonzero(np.concatenate([[True], v[1:] != v[:-1]]))
            probes = shingle_sets(batch.column("probe").take(pa.array(starts)))
            keep = [a + k for a, b, probe in zip(starts.tolist(), [*starts[1:].tolist(), len(v)], probes)
                    for k in PrefixTree(sets[a:b]).similar(probe)]
            yield pa.record_batch([pa.array(u[keep]), pa.array(v[keep])], ["u", "v"])

    members = pairs.join(texts.withColumnRenamed("doc_id", "u"), "u")
    probes = texts.select(F.col("doc_id").alias("v"), F.col("text").alias("probe"))
    return members.join(probes, "v").select("u", "v", "text", "probe").mapInArrow(compare, "u long, v long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs``."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = stored(_sets(docs).drop("signature"), "shingle-sets")
    classes = stored(sets.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest")
                     .agg(F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("n_shingles"),
                          F.any_value("sketch").alias("sketch")), "shingle-classes")
    size = F.col("n_shingles")
    sketched = F.when(size <= SKETCH, shown_overlap(size, SKETCH)).otherwise(SHARED)
    maybe = _shared_shingles(classes, sketched).select("doc_id").distinct()
    texts = stored(docs.join(maybe, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate-texts")
    rare = Window.partitionBy("doc_id").orderBy("holders", "key")
    candidates = stored(_sets(texts, None, signed=True), "candidate-sets")
    keys = _shared_shingles(candidates, F.ceil(size * 0.75))
    shared = F.count(F.lit(1)).over(Window.partitionBy("doc_id"))
    keys = stored(keys.withColumn("shared", shared)  # the others are held by one class only: rarest
                  .withColumns({"rank": F.row_number().over(rare) + size - F.col("shared"), "before": F.lag("key").over(rare),
                                "reach": F.floor(F.col("shared") * 7 / 3) - size})
                  .filter(F.col("rank") <= size - F.col("needed") + 1)
                  .select("key", "before", "doc_id", "n_shingles", "rank", "reach"), "rare-shingles")

    first = keys.groupBy("key").agg(F.min("doc_id").alias("v"))
    best = Window.partitionBy("u").orderBy(F.desc("shared"), "v")
    stars = (keys.join(first, "key").filter("doc_id > v").groupBy(F.col("doc_id").alias("u"), "v")
             .agg(F.count(F.lit(1)).alias("shared")).withColumn("at", F.row_number().over(best))
             .filter(F.col("at") <= PIVOTS).select("u", "v"))
    found = components(_linked(stars, texts))

    placed = stored(keys.join(found, keys["doc_id"] == found["node"], "left")
                    .select("key", "before", "doc_id", "n_shingles", "rank", "reach",
                            F.coalesce("component", "doc_id").alias("component")),
                    "placed-shingles")
    parts = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("size"), F.min("n_shingles").alias("smallest"))
    largest = parts.groupBy("key").agg(F.max_by("component", F.struct("size", "component")).alias("largest"),
                                       F.min("smallest").alias("smallest"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    apart = stored(placed.join(largest, "key").filter("reach >= smallest").drop("reach", "smallest").join(candidates.select("doc_id", "signature"), "doc_id"), "apart-shingles")
    loose = apart.filter("component <> largest").select(
        "key", F.col("doc_id").alias("v"), F.col("component").alias("c"), F.col("n_shingles").alias("n"),
        F.col("rank").alias("r"), F.col("signature").alias("s"), F.col("before").alias("b"))
    # two sets that share the shingle before this one as well have met there
    met = (apart.join(loose, "key").filter(F.col("component") != F.col("c"))
           .filter(F.coalesce(F.col("before") != F.col("b"), F.lit(True)) & _may_link() & _signatures_agree())
           .filter("component = largest OR doc_id > v")
           .select(F.col("doc_id").alias("u"), "v").distinct())
    found = components(found.select(F.col("node").alias("u"), F.col("component").alias("v")).union(_linked(met, texts)))

    member = sets.select("doc_id", "n_shingles", "digest")
    named = classes.select("digest", F.col("doc_id").alias("class_id"))
    placed = named.join(found, named["class_id"] == found["node"], "left") \
        .select("digest", F.coalesce("component", "class_id").alias("component_id"))
    return (member.join(placed, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the document of the smallest id from each group of near-duplicates, in all its columns."""
    found = near_duplicates(docs, id_col, text_col)
    later = found.filter("component_id <> doc_id").select(F.col("doc_id").alias("_later")).distinct()
    return docs.join(later, docs[id_col] == later["_later"], "left_anti")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
