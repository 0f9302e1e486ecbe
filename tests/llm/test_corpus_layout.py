"""Periodic runs, shards and manifests against plain Python."""

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_rows import DOCS, documents, pairs
from pyspark.sql import functions as F

from shelfcast.llm.jobs import collapsed_documents, document_shards, proved_documents
from shelfcast.llm.manifest import prove_rows
from shelfcast.llm.periodic_runs import collapse_runs, find_runs
from shelfcast.llm.sharding import curve_steps, hilbert_shards, write_shards


def runs_of(words):
    """(start, stop, period) of every run, by trying each period at each place."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b, q) for (a, b), q in found.items())


def test_runs_of_random_texts():
    rng = random.Random(5)
    for _ in range(400):
        texts = []
        for _ in range(rng.randint(1, 4)):
            words = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randint(0, 80))]
            texts.append((words + [7]) * rng.randint(2, 6) if rng.random() < 0.4 else words)
        text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        got = find_runs(np.array(sum(texts, []), np.int64), text)
        offsets = np.cumsum([0, *map(len, texts)])
        want = [(a + o, b + o, q) for t, o in zip(texts, offsets) for a, b, q in runs_of(t)]
        assert list(zip(*(c.tolist() for c in got))) == want


def test_collapsed_texts_match_plain_python(spark):
    df = documents(spark)
    got = {r.doc_id: r for r in collapsed_documents(df).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for doc, text in pairs(df):
        words = text.encode().split()
        runs = runs_of(words)
        gone = {i for a, b, q in runs for i in range(a + q, b)}
        best = max(runs, key=lambda r: (r[1] - r[0], -r[0], -r[2]), default=None)
        row = (best[0], best[1] - best[0], best[2], 1000 * (best[1] - best[0]) // best[2]) if best else (None,) * 4
        listed = "".join(f"{a},{b - a},{q}\n" for a, b, q in runs)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        assert tuple(got[doc]) == (doc, len(runs), *row, digest(listed), digest(kept))
    assert sum(r.n_runs for r in got.values()) > 0


def test_a_text_of_600_000_words_collapses(spark):
    text = " ".join(f"w{i % 7}" for i in range(300_000)) + " " + " ".join(f"x{i}" for i in range(300_000))
    row = collapse_runs(spark.createDataFrame([(None, text)], "doc_id long, text string")).first()
    assert row.doc_id is None and [tuple(r) for r in row.runs] == [(0, 300_000, 7)] and len(row.kept.split()) == 300_007


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_neighbours(dimensions, bits):
    steps, places = curve_steps(dimensions), {}
    for point in itertools.product(range(1 << bits), repeat=dimensions):
        index = state = 0
        for level in reversed(range(bits)):
            part, state = steps[(state << dimensions) + sum((p >> level & 1) << i for i, p in enumerate(point))]
            index = (index << dimensions) + part
        places[index] = point
    assert len(places) == 1 << bits * dimensions
    assert all(sum(abs(a - b) for a, b in zip(places[i], places[i + 1])) == 1 for i in range(len(places) - 1))


def test_shards_are_even_and_narrow(spark, tmp_path):
    rng = random.Random(2)
    # A third of the rows share all dimensions, and some have none.
    rows = [(i, "a", 5, 5.0) if i % 3 == 0 else (i, None, None, None) if i % 50 == 1 else
            (i, rng.choice("abcdefgh"), rng.randrange(1000), rng.random()) for i in range(4000)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "id long, kind string, size int, part double, slot string")
    placed = hilbert_shards(df, ["kind", "size", "part"], ties=["id"], shards=32)
    got = placed.collect()
    slots = defaultdict(set)
    for r in got:
        slots[r.shard].add(r.slot)
    assert sorted(r.id for r in got) == list(range(4000))
    assert all(slots[s] == set(range(125)) for s in range(32))
    # A filter on any one dimension needs few of the shards.
    write_shards(placed, f"{tmp_path}/shards")
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert back.count() == 4000
    ranges = back.groupBy("shard").agg(*[f(c).alias(f"{c}_{n}") for c in ("kind", "size", "part") for n, f in (("low", F.min), ("high", F.max))]).collect()
    for column, value in (("kind", "g"), ("size", 700), ("part", 0.6)):
        assert sum(r[f"{column}_low"] is not None and r[f"{column}_low"] <= value <= r[f"{column}_high"] for r in ranges) <= 16


def test_document_shards_of_odd_rows(spark, tmp_path):
    df = documents(spark).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang")))
    df = df.union(df).union(df.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = document_shards(spark, str(tmp_path)).collect()
    counts = Counter(r.shard for r in got)
    assert len(got) == df.count() and max(counts.values()) - min(counts.values()) <= 1
    assert len({(r.shard, r.slot) for r in got}) == len(got)


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The top of a tree and each node's way to it: (run, place) per level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            ways[i].append((nodes[place // 8 * 8 : place // 8 * 8 + 8], place % 8))
            at[i] = place // 8
        nodes = [digest(nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], ways


def manifest(rows):
    """{leaf: (subroot, root, proof, root as received)} of (doc_id, lang, text, received text)."""
    leaf = lambda r, text: digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[1], text))
    trees = defaultdict(list)
    for r in rows:
        trees[r[1]].append((r[0] is not None, r[0] or 0, leaf(r, r[2]), leaf(r, r[3])))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops = {lang: climb([r[2] for r in sorted(trees[lang])]) for lang in order}
    root, last = climb([tops[lang][0] for lang in order])
    out = {}
    for lang, end in zip(order, last):
        for (*_, own, received), way in zip(sorted(trees[lang]), tops[lang][1]):
            siblings, node = [], received
            for run, place in way + end:
                siblings += run[:place] + run[place + 1 :]
                node = digest([*run[:place], node, *run[place + 1 :]])
            out[own] = (tops[lang][0], root, digest(siblings), node)
    return out


@pytest.mark.parametrize("sizes", [(1,), (9, 1, 600), (512, 513, 4097)])
def test_manifest_matches_plain_python(spark, sizes):
    rows = [(i * 7919 % 10_007, [None, "de", "en"][t], f"Text {t} {i}") for t, n in enumerate(sizes) for i in range(n)]
    rows = [(*r, r[2].lower() if i % 3 == 0 else r[2]) for i, r in enumerate(rows)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, received string")
    want = manifest(rows)
    got = prove_rows(df, ["doc_id", "lang", "text"], received={"text": "received"}).collect()
    assert {r.leaf: (r.subroot, r.root, r.proof_sha256, r.folded_root) for r in got} == want and len(got) == len(rows)
    assert sum(not r.verified for r in got) == -(-len(rows) // 3)


def test_manifest_of_odd_rows(spark):
    df = documents(spark).withColumn("received", F.col("text"))
    df = df.union(df).union(df.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    got = proved_documents(df, "received").collect()
    assert len(got) == df.count() and all(r.verified for r in got) and len({r.root for r in got}) == 1
    lost = proved_documents(df.withColumn("received", F.lit(None).cast("string")), "received")
    assert lost.where("verified").count() == df.where("text is null").count()


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], DOCS)
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    assert collapsed_documents(empty).collect() == []
    assert document_shards(spark, str(tmp_path)).collect() == []
    assert proved_documents(empty.withColumn("received", F.col("text")), "received").collect() == []
