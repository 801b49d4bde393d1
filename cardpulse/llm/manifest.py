"""A hash tree over a data set, and proofs that single rows belong to it.

Each row is hashed field by field into a leaf. The leaves of one source, by ascending id,
form a tree in which up to 16 neighbours share a parent; the roots of all sources form the
tree above. Whoever holds the root can check a row against it with the row's proof: the
digests beside its path.

Proofs for all rows at once would fetch the upper digests again for every row. Instead
the leaves are taken in blocks of 4096 neighbours. A block works out which digests
outside it its proofs need altogether, fetches these once, derives the digests inside it
from its own leaves, and writes out every row's proof.

A null field is hashed differently from an empty one. Rows without an id come first, and
rows of the same id are ordered by their digest. Rows without a source are a source of
their own, which comes first. An empty table gives an empty result. Only the given fields
count: other columns may change, and never appear in the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardpulse.llm.common import stored
from cardpulse.operators.ordering import row_numbers

FANOUT = 16
BLOCK_LEVELS = 3
BLOCK = FANOUT ** BLOCK_LEVELS
#: The tree over all sources; the trees of single sources count from 0.
TOP = -1
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Iterable[Column]) -> Column:
    """Hash of the fields, each as its length in bytes, a colon and its text, or a dash for null."""
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")),
                                        F.lit("-")) for f in fields]), 256)


def numbered_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``source``, ``id``, ``leaf``) with ``tree``, their place ``pos`` in it and its size ``n``, for their source."""
    sources = leaves.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    trees = stored(row_numbers(sources, ["source"], out="tree").withColumn("tree", F.col("tree") - 1), "trees")
    rows = leaves.alias("l").join(trees.alias("t"), F.expr("l.source <=> t.source")).select("l.*", "t.tree", "t.n")
    numbered = row_numbers(rows.drop("source"), ["id", "leaf"], by=["tree"], out="pos")
    return stored(numbered.withColumn("pos", F.col("pos") - 1), "leaves")


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``tree``, ``n``, ``pos``, ``digest``) and all nodes above them, each with its level and the level's size ``n``."""
    run = F.transform(F.sort_array(F.collect_list(F.struct("pos", "digest"))), lambda x: x["digest"])
    size, levels = leaves.agg(F.max("n")).first()[0] or 0, [leaves.select("tree", "n", "pos", "digest")]
    while size > 1:
        size = -(-size // FANOUT)
        parents = (levels[-1].filter("n > 1")
                   .groupBy("tree", F.ceil(F.col("n") / FANOUT).alias("n"), F.floor(F.col("pos") / FANOUT).alias("pos"))
                   .agg(F.sha2(F.concat_ws("", run), 256).alias("digest")))
        levels.append(stored(parents, "tree-nodes"))
    return reduce(DataFrame.unionByName, [nodes.withColumn("level", F.lit(k)) for k, nodes in enumerate(levels)])


def missing_nodes(first: int, last: int, n: int) -> list[tuple[int, int]]:
    """Level and place of all digests outside leaves ``first`` to ``last`` of ``n`` that proofs for these need."""
    missing, level = [], 0
    while n > 1:
        start, end = first - first % FANOUT, min(n, last - last % FANOUT + FANOUT)
        missing += [(level, p) for p in (*range(start, first), *range(last + 1, end))]
        first, last, n, level = first // FANOUT, last // FANOUT, -(-n // FANOUT), level + 1
    return missing


#: ``missing_nodes`` of a block in its own tree and, for the root of that tree, in the one above.
_needed = F.udf(lambda tree, first, last, n, n_trees: [(tree, *x) for x in missing_nodes(first, last, n)]
                + [(TOP, *x) for x in missing_nodes(tree, tree, n_trees)],
                T.ArrayType(T.StructType([T.StructField("at", T.LongType()), T.StructField("level", T.IntegerType()),
                                          T.StructField("pos", T.LongType())])))


def digest(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels_above(first: int, digests: Sequence[str], n: int, others: dict[tuple[int, int], str]) -> tuple[list, str]:
    """For each level, where it starts and its digests, as far as proofs for these leaves need them; and the root."""
    levels, level, digests = [], 0, list(digests)
    while n > 1:
        last = first + len(digests) - 1
        start, end = first - first % FANOUT, min(n, last - last % FANOUT + FANOUT)
        digests = ([others[level, p] for p in range(start, first)] + digests
                   + [others[level, p] for p in range(last + 1, end)])
        levels.append((start, digests))
        digests = [digest(digests[k:k + FANOUT]) for k in range(0, len(digests), FANOUT)]
        first, n, level = start // FANOUT, -(-n // FANOUT), level + 1
    return levels, digests[0]


def fold(levels: list, pos: int, own: str) -> tuple[str, list[str]]:
    """The root that follows from digest ``own`` at place ``pos``, and the siblings on its way."""
    siblings = []
    for start, digests in levels:
        k = pos - start
        run = k - k % FANOUT
        left, right = digests[run:k], digests[k + 1:run + FANOUT]
        siblings += left + right
        own, pos = digest([*left, own, *right]), pos // FANOUT
    return own, siblings


def _prove_block(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    leaves = leaves.sort_by("pos")
    tree, n, n_trees, first = (leaves[c][0].as_py() for c in ("tree", "n", "n_trees", "pos"))
    others: dict[bool, dict] = {True: {}, False: {}}
    for at, level, pos, found in zip(*(fetched[c].to_pylist() for c in ("at", "level", "pos", "digest"))):
        others[at == TOP][level, pos] = found
    own, subroot = levels_above(first, leaves["leaf"].to_pylist(), n, others[False])
    top, root = levels_above(tree, [subroot], n_trees, others[True])
    proofs, folded = [], []
    for pos, leaf, received in zip(*(leaves[c].to_pylist() for c in ("pos", "leaf", "received"))):
        below, siblings = fold(own, pos, received)
        end, upper = fold(top, tree, below)
        proofs.append(digest(siblings + upper))
        folded.append(end)
    same = [[x] * len(folded) for x in (subroot, root)]
    return pa.table([leaves["id"], leaves["leaf"], *same, proofs, folded, [f == root for f in folded]],
                    names=["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])


def verify_documents(docs: DataFrame, received: str, fields: Sequence[str] = FIELDS, id_col: str = "doc_id",
                     source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Whether each row still belongs to the tree over ``docs`` with the text of column ``received`` in place of its own.

    One row per document: its id, its leaf, the roots of its source and of all, the hash of its
    proof's digests, the root that follows from the received text, and whether that is the true one.
    """
    now = [F.col(received if f == text_col else f) for f in fields]
    leaves = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                leaf_digest([F.col(f) for f in fields]).alias("leaf"), leaf_digest(now).alias("received")),
                    "digests")
    rows = numbered_leaves(leaves).withColumn("block", F.floor(F.col("pos") / BLOCK))
    own = tree_nodes(rows.withColumnRenamed("leaf", "digest"))
    subroots = stored(own.filter("n = 1").select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("pos"), "digest"),
                      "subroots")
    n_trees = F.lit(subroots.count()).cast("long")
    nodes = own.filter(F.col("level") >= BLOCK_LEVELS).unionByName(tree_nodes(subroots.withColumn("n", n_trees)))

    rows = rows.withColumn("n_trees", n_trees)
    needed = (rows.groupBy("tree", "block", "n", "n_trees").agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
              .select(F.col("tree").alias("for_tree"), F.col("block").alias("for_block"),
                      F.explode(_needed("tree", "first", "last", "n", "n_trees")).alias("x"))
              .select("for_tree", "for_block", "x.*"))
    fetched = needed.join(nodes.withColumnRenamed("tree", "at").drop("n"), ["at", "level", "pos"])
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.groupBy("tree", "block").cogroup(fetched.groupBy("for_tree", "for_block"))
            .applyInArrow(_prove_block, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, "
                                        "folded_root string, verified boolean")
            .withColumnRenamed("id", id_col))
