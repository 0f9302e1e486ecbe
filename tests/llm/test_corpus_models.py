"""Neighbour recall, held-out quality, packing and archive round trips, and the whole pipeline."""

import hashlib
import os
import random

import numpy as np
import pytest
from corpus_rows import documents, pairs

import corpus_pipeline
from shelfcast.llm.jobs import archived_pages
from shelfcast.llm.neighbours import nearest
from shelfcast.llm.packing import pack_sequences
from shelfcast.llm.quality import fit_quality, score_quality
from shelfcast.llm.warc import read_archives, write_archives

VECTORS = "vec_id long, embedding array<double>"


def test_most_true_neighbours_are_found(spark):
    x = np.random.default_rng(2).standard_normal((600, 24))
    x[50:60] = x[40]  # equal vectors: ties go to the smaller id
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [1.0, 2.0])]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, VECTORS)
    got = {}
    for r in nearest(df, df.where("vec_id % 20 = 0"), k=20, block=250).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    recall = []
    for q in range(0, 600, 20):
        score = (x * x[q]).sum(axis=1)
        want = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:20]
        recall.append(len(set(want) & set(got[q])) / 20)
    assert np.mean(recall) >= 0.9 and set(got) == set(range(0, 600, 20))
    assert got[40][:10] == list(range(50, 60))
    assert nearest(df.limit(0), df).count() == 0


def test_packed_pieces_join_up_to_the_texts(spark):
    df = documents(spark).withColumnRenamed("words", "cluster")
    rows = pack_sequences(df.withColumn("cluster", df["text"]), capacity=100, group_bytes=20_000).collect()
    source = {r.doc_id: r.source for r in df.collect()}
    texts, pieces = dict(pairs(df)), {}
    for r in rows:
        assert r.n_words <= 100 and r.n_words == sum(p.n for p in r.pieces) == len(r.text.encode().split())
        assert len({source[d] for d in r.doc_ids}) == len(r.doc_ids)
        assert len({texts[d] for d in r.doc_ids}) == len(r.doc_ids)
        for p in r.pieces:
            pieces.setdefault(p.doc_id, []).append((p.start, p.n))
    for doc, text in texts.items():
        at = 0
        for start, n in sorted(pieces.get(doc, [])):
            assert start == at
            at += n
        assert at == len(text.encode().split())


def test_archives_give_back_every_page(spark, tmp_path):
    big = "<p>é</p>" * 200
    pages = [(1, "http://a.example/x y", big), (2, None, big), (7, "u\r\nX: 1", big), (3, "u", None), (4, "u", ""), (5, "u", "s\r\n\r\nWARC/1.1"), (6, "u", "s")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/a")
    df = read_archives(spark, f"{tmp_path}/a")
    rows = {int(r.record_id[10:-1]): r for r in df.collect()}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        data, r = (html or "").encode(), rows[page]
        assert r.payload_digest == "sha1:" + hashlib.sha1(data).hexdigest() and r.payload_length == str(len(data))
        assert (r.type, r.refers_to) == (("revisit", "<urn:page:7>") if page in (1, 2) else ("response", None))
        assert r.payload == (None if page in (1, 2) else data)
    revisits = df.where("type = 'revisit'")
    plan = revisits._jdf.queryExecution().executedPlan().toString()
    assert revisits.count() == 2 and "= revisit" not in plan  # the source applies the filter itself
    assert read_archives(spark, f"{tmp_path}/a", payload=False).where("payload is not null").count() == 0


def test_an_archive_may_hold_no_records(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).collect() == []


def test_pages_without_an_id_are_archived(spark, tmp_path):
    big = "<p>é</p>" * 200
    pages = [(None, "u", big), (None, "u", big), (None, None, None), (-4, "u", big), (9, "u", big)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in archived_pages(spark, str(tmp_path)).collect()]
    size = len(big.encode())
    want = [(None, size, "response", None)] * 2 + [(None, 0, "response", None), (-4, size, "revisit", 9), (9, size, "response", None)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_quality_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.selectExpr("doc_id", "quality as label")
    model = fit_quality(docs, labels.where("doc_id % 4 != 0"))
    rows = score_quality(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    assert np.mean([(r.score >= 0.3) == r.label for r in rows]) >= 0.95


@pytest.mark.parametrize("labels", [[], [(0, 1), (3, 1), (6, None)]])
def test_quality_without_two_kinds_of_labels(spark, labels):
    model = fit_quality(documents(spark), spark.createDataFrame(labels, "doc_id long, label int"))
    assert len({r.score for r in score_quality(documents(spark), model).collect()}) == 1


def test_pipeline_keeps_clean_documents_once(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    kept = [d for r in corpus_pipeline.run(spark, folder).collect() for d in set(r.doc_ids)]
    assert len({docs[d] for d in kept}) == len(set(kept)) > len(docs) / 2


def test_stages_keep_rows_with_null_and_repeated_ids_apart(spark, tmp_path):
    line = lambda seed, n=40: " ".join(f"w{random.Random(seed * 1000 + i).randint(0, 999)}" for i in range(n))
    leak, secret = line(1, 12), "deadbeefdeadbeef"  # made up for the test
    texts = [(None, line(2)), (None, f"{line(3)} {leak}"), (7, line(4)), (7, line(4)), (7, f"{line(5)} {leak}"), (8, line(4)),
             (7, f"{line(6)} {secret}"), (None, f"{secret} {line(7)}"), (9, None), (10, "")]
    docs = documents(spark, [])
    docs = spark.createDataFrame([(d, t, None, "s", 0, 1, "k", 2, 3, 4, 5, 6, 7) for d, t in texts], docs.schema)
    tables = {"labels": "doc_id long, quality int", "benchmark": "item_id long, text string"}
    for name, schema in tables.items():
        rows = [(1, leak)] if name == "benchmark" else []
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
    hidden = lambda t: t and t.replace(secret, "[secret]")
    want = [(d, hidden(t)) for d, t in [texts[0], texts[2], *texts[6:9]]]
    order = lambda rows: sorted(rows, key=str)
    assert order((r.doc_id, r.text) for r in left.collect()) == order(want)
    packed = corpus_pipeline.STAGES[-1][1](spark, left, str(tmp_path)).collect()
    assert order(d for r in packed for d in r.doc_ids) == order(d for d, t in want if t)
