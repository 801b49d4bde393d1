"""Sharding, filter audit, hash tree, secrets and token ids against brute-force versions, odd rows included."""

import hashlib
import itertools
import os
import random
import re
import time
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardpulse.llm import filter_audit, manifest, secrets, sharding, tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, shard string, pos int, id int, received string"


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: null and empty texts, copies, a repeated row, a long text, one source with most of the rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéßдom", k=rng.randint(1, 8))) for _ in range(400)]
    texts = [None, "", "A B", "same text " * 30, "ÄA B#", "x" * 9000, " ".join(rng.choices(words, k=9000))]
    texts += [" ".join(rng.sample(words, k=rng.randint(90, 160))) for _ in range(40)]
    texts += [" ".join(rng.sample(words, k=120)).upper(), " ".join(rng.sample(words, k=120)) + " $"]
    out = []
    for i in range(700):
        text = texts[3] if i % 3 == 0 else rng.choice(texts)
        source = "big" if i % 2 else rng.choice([None, "", "a", "é", "z", f"s{i % 40}"])
        out.append((i * 7 % 701, text, rng.choice(["en", "de", None, ""]), source, None if i % 9 == 0 else i, "own", 1, 2, "x"))
    return [*out, out[5]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_have_near_equal_bytes(spark, docs, rows, no_docs):
    found = sharding.shard_documents(docs, 7).collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(r[:2] for r in rows)
    size, slots = Counter(), defaultdict(list)
    for r in found:
        assert r["size"] == len((r["text"] or "").encode()) + 1
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert set(size) == set(range(7)) and max(size.values()) - min(size.values()) <= 2 * max(r["size"] for r in found)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {(r["doc_id"], r["shard"], r["text"]) for r in found} \
        == {(r["doc_id"], r["shard"], r["text"]) for r in sharding.shard_documents(docs.repartition(2), 7).collect()}
    assert sharding.shard_documents(no_docs).isEmpty()
    few = sharding.shard_documents(spark.createDataFrame([(None, "a"), (None, "a"), (1, None)], "doc_id long, text string"))
    assert few.count() == 3


def test_copies_share_a_shard_when_sizes_allow(spark):
    table = spark.createDataFrame([(i, f"text {i // 4} " * 9) for i in range(8000)], "doc_id long, text string")
    found = sharding.shard_documents(table, 4, tolerance=0.01).collect()
    shards = defaultdict(set)
    for r in found:
        shards[r["text"]].add(r["shard"])
    assert all(len(s) == 1 for s in shards.values())
    sizes = Counter()
    for r in found:
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) < 1.02 * min(sizes.values())


def fails(rows):
    """The failed filters of every row, by the rules as stated."""
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, lang, *_ in rows:
        text = text or ""
        w = text.split()
        yield i, lang or "", "".join(f for f, bad in zip("ABCDE", (
            len(w) < 100, 100 * len(set(w)) < 80 * len(w), 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            any(c in "#$%&*|" for c in text), i > first[text])) if bad)


def test_filter_audit_matches_running_every_order(spark, docs, rows, no_docs):
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 600, 3)] + [(3, 1, 0), (9, None, None)]
    good, toxic = ({i for i, *v in labels if v[k] == 1} for k in (0, 1))
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    want, total = {}, Counter()
    failed = list(fails(rows))
    for order in map("".join, itertools.permutations("ABCDE")):
        left = failed
        for step, f in enumerate(order, 1):
            out, left = [x for x in left if f in x[2]], [x for x in left if f not in x[2]]
            for part in ("", "de", "en"):
                gone = [x for x in out if x[1] == part]
                total[part, f] += len(gone)
                alone = sum(x[1] == part and x[2] == f for x in failed)
                want[part, order, step] = [sum(x[1] == part for x in left), len(gone),
                                           sum(x[1] == part and f in x[2] for x in failed) - len(gone), alone,
                                           sum(x[0] in good for x in gone), sum(x[0] in toxic for x in gone)]
    want = {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit_filters(docs, table).collect()} == want
    assert filter_audit.audit_filters(no_docs, table).isEmpty()


def tree(leaves):
    """Root and the siblings of every leaf, level by level."""
    hashed = lambda x: hashlib.sha256("".join(x).encode()).hexdigest()
    nodes, beside, at = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for k, p in enumerate(at):
            beside[k] = beside[k] + [nodes[j] for j in range(p // 16 * 16, min(len(nodes), p // 16 * 16 + 16)) if j != p]
        nodes = [hashed(nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
        at = [p // 16 for p in at]
    return nodes[0], beside


def test_proofs_match_the_whole_tree(spark, docs, rows, no_docs, monkeypatch):
    hashed = lambda x: hashlib.sha256("".join(x).encode()).hexdigest()
    leaf = lambda *r: hashed("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r)
    sources = defaultdict(list)
    for i, text, lang, source, n, *_ in rows:
        sources[source].append((i, leaf(i, source, lang, n, text)))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([d for _, d in sorted(sources[s])]) for s in order]
    root, above = tree([t[0] for t in trees])
    want = Counter((i, d, t[0], root, hashed(own + up)) for s, t, up in zip(order, trees, above)
                   for (i, d), own in zip(sorted(sources[s]), t[1]))
    changed = docs.withColumn("received", F.when(F.col("doc_id") % 4 == 0, F.lower("text")).otherwise(F.col("text")))
    other = {r[0] for r in rows if r[0] % 4 == 0 and r[1] and r[1].lower() != r[1]}
    for levels in (3, 1):  # small blocks need more digests from outside
        monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
        monkeypatch.setattr(manifest, "BLOCK", 16 ** levels)
        found = manifest.verify_documents(changed, "received").collect()
        assert Counter(tuple(r[:5]) for r in found) == want
        assert other and {r["doc_id"] for r in found if not r["verified"]} == other
        assert all((r["folded_root"] == root) == r["verified"] for r in found)
    assert manifest.verify_documents(no_docs, "received").isEmpty()


def test_missing_digests_suffice_for_any_range():
    leaves = [f"{k:064x}" for k in range(300)]
    root, beside = tree(leaves)
    nodes, level = {}, list(leaves)
    for depth in range(4):
        nodes |= {(depth, p): d for p, d in enumerate(level)}
        level = [manifest.digest(level[k:k + 16]) for k in range(0, len(level), 16)]
    for first, last in ((0, 299), (0, 0), (5, 40), (250, 299), (299, 299)):
        need = manifest.missing_nodes(first, last, 300)
        levels, end = manifest.levels_above(first, leaves[first:last + 1], 300, {k: nodes[k] for k in need})
        assert end == root and all(manifest.fold(levels, p, leaves[p]) == (root, beside[p]) for p in range(first, last + 1))


def test_secret_scan_takes_linear_time():
    """A long value behind a match that it overlaps; the tokens are made up for the test."""
    found = secrets.scanner(secrets.RULES)
    text = "token=secret:" + "a" * 1_000_000 + " token=secret:abcdefgh9 password=hunter2hunter"
    began = time.process_time()
    spans = found.find(text)
    assert time.process_time() - began < 20
    rule = next(r for r in secrets.RULES if r.kind == "assign")
    want = [m.span() for m in re.finditer(rule.whole, text) if len(m[rule.group]) >= rule.least]
    assert [s[1:] for s in spans if s[0] == "assign"] == want and want


def test_ids_of_many_scripts_equal_the_library():
    """Random words over all letters, marks and stops, among them letters that fall apart when normalised."""
    path = f"{os.environ['TOKENIZER_DIR']}/{tokens.WORD_TOKENIZER}"
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    with open(path, encoding="utf-8") as f:
        encoder = tokens.WordEncoder(f.read())
    rng = random.Random(3)
    letters = [chr(c) for c in range(0x21, 0x3000) if chr(c).isprintable()]
    texts = ["ড়. İ. xİ, क़! é. ́ ab"]
    texts += [" ".join("".join(rng.choices(letters, k=rng.randint(1, 4))) + rng.choice(["", ".", "?!", "$$", "_)", "'s,"]) for _ in range(60))
              for _ in range(300)]
    ids, at = encoder.encode(pa.array(texts))
    for k, text in enumerate(texts):
        assert ids[at[k]:at[k + 1]].tolist() == library.encode(text, add_special_tokens=False).ids, text
