import math
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import retrieval as rt
from shelfcast.plans import retrieval as jobs

DOC_SCHEMA = "doc_id long, title string, content string, type string, source string, tags array<string>"


def test_tfidf_hand_worked(spark):
    docs = spark.createDataFrame(
        [(1, "", "apple banana", None, "a", []), (2, "", "apple cherry", None, "a", [])], DOC_SCHEMA
    )
    queries = spark.createDataFrame([(10, "banana"), (11, "durian")], "task_id long, q string")
    postings, vocab = rt.tfidf_index(docs, stop_words=[])
    hits = rt.tfidf_topk(postings, vocab, queries, "task_id", F.col("q"), k=5, threshold=0.1, stop_words=[])
    rows = hits.collect()
    assert [(r.task_id, r.doc_id) for r in rows] == [(10, 1)]
    assert rows[0].similarity == pytest.approx(0.814802, abs=1e-6)


def _brute_index(docs: pd.DataFrame, stop):
    tokens = {}
    for r in docs.itertuples():
        text = " ".join([r.title if r.title is not None else "Untitled", r.content if r.content is not None else "",
                         " ".join(list(r.tags) if r.tags is not None else [])])
        toks = [t for t in re.findall(r"[^\W]{2,}", text.lower()) if t not in stop]
        tokens[r.doc_id] = Counter(toks)
    total = Counter()
    dfc = Counter()
    for c in tokens.values():
        total.update(c)
        dfc.update(set(c))
    vocab = sorted(total, key=lambda t: (-total[t], t))[:1000]
    n = len(docs)
    idf = {t: math.log((1 + n) / (1 + dfc[t])) + 1 for t in vocab}
    post = {}
    for d, c in tokens.items():
        w = {t: c[t] * idf[t] for t in c if t in idf}
        norm = math.sqrt(sum(v * v for v in w.values()))
        for t, v in w.items():
            post[(d, t)] = v / norm
    return post, idf


def test_tfidf_index_matches_brute_force(spark, sf001):
    stop = set(rt.default_stop_words())
    docs = pd.read_parquet(f"{sf001}/knowledge_docs.parquet")
    want, _ = _brute_index(docs, stop)
    got = {(r.doc_id, r.term): r.weight for r in jobs.tfidf_index(spark, sf001, out_dir=None).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_tfidf_topk_matches_brute_force(spark, sf001):
    stop = set(rt.default_stop_words())
    docs = pd.read_parquet(f"{sf001}/knowledge_docs.parquet")
    tasks = pd.read_parquet(f"{sf001}/competitions.parquet")
    post, idf = _brute_index(docs, stop)
    by_doc = {}
    for (d, t), w in post.items():
        by_doc.setdefault(d, {})[t] = w
    want = set()
    for r in tasks.itertuples():
        q = Counter(t for t in re.findall(r"[^\W]{2,}", (r.description or "").lower()) if t not in stop and t in idf)
        qw = {t: c * idf[t] for t, c in q.items()}
        norm = math.sqrt(sum(v * v for v in qw.values()))
        if norm == 0:
            continue
        sims = [(round(sum(qw[t] / norm * by_doc.get(d, {}).get(t, 0.0) for t in qw), 9), d) for d in by_doc]
        sims.sort(key=lambda x: (-x[0], x[1]))
        for rank, (s, d) in enumerate(sims[:5], 1):
            if s > 0.2:
                want.add((r.task_id, rank, d))
    got = {(r.task_id, r.rank, r.doc_id) for r in jobs.tfidf_topk(spark, sf001).collect()}
    assert got == want


def test_keyword_topk_matches_brute_force(spark, sf001):
    docs = pd.read_parquet(f"{sf001}/knowledge_docs.parquet")
    tasks = pd.read_parquet(f"{sf001}/competitions.parquet")
    want = set()
    for r in tasks.itertuples():
        terms = (r.description or "").lower().split()
        scored = []
        for d in docs.itertuples():
            text = ((d.title if d.title is not None else "Untitled") + " " + (d.content or "")).lower()
            s = sum(1 for t in terms if len(t) > 3 and t in text)
            if s > 0:
                scored.append((s, d.doc_id))
        scored.sort(key=lambda x: (-x[0], x[1]))
        for rank, (s, d) in enumerate(scored[:5], 1):
            want.add((r.task_id, rank, d, s, round(s / len(terms), 9)))
    got = {(r.task_id, r.rank, r.doc_id, r.score, round(r.similarity, 9)) for r in jobs.keyword_topk(spark, sf001).collect()}
    assert got == want


def test_keyword_hand_worked(spark):
    docs = spark.createDataFrame([(1, "Oil prices", None, None, "a", [])], DOC_SCHEMA)
    queries = spark.createDataFrame([(7, "oil price price")], "task_id long, q string")
    r = rt.keyword_topk(docs, queries, "task_id", F.col("q")).collect()
    assert [(x.doc_id, x.score) for x in r] == [(1, 2)]
    assert r[0].similarity == pytest.approx(2 / 3)


def test_context_renders_or_says_none(spark, sf001):
    rows = {r.task_id: r.context for r in jobs.knowledge_context(spark, sf001).collect()}
    tasks = pd.read_parquet(f"{sf001}/competitions.parquet")
    assert set(rows) == set(tasks.task_id)
    for text in rows.values():
        assert text == rt.NO_KNOWLEDGE or re.match(r"1\. \[[^\]]*\] ", text)
        if text != rt.NO_KNOWLEDGE:
            assert re.search(r"Relevance: \d\.\d{3}$", text)


def test_search_context_falls_back_to_keywords(spark, out_dir):
    spark.createDataFrame(
        [(1, "Sales", "seasonal forecasting of sales", ["trees"], "note"), (2, None, None, [], None),
         (3, "Oil", "crude oil price", [], "note")],
        "doc_id long, title string, content string, tags array<string>, type string",
    ).write.parquet(f"{out_dir}/knowledge_docs.parquet")
    spark.createDataFrame(
        [(1, "forecasting sales"), (2, "FORECASTING   Sales"), (3, "casting easonal"), (4, None), (5, "  "), (6, "zebra")],
        "query_id long, query string",
    ).write.parquet(f"{out_dir}/search_queries.parquet")
    got = {r.query_id: r for r in jobs.knowledge_context_keyword(spark, out_dir).collect()}
    assert [got[i].method for i in range(1, 7)] == ["tfidf", "tfidf", "keyword", "none", "none", "none"]
    assert got[1].context == got[2].context and got[1].context.startswith("1. [note] Sales\n")
    assert got[3].n_hits == 1 and got[3].context.endswith("Relevance: 1.000")
    assert got[4].n_hits == 0 and got[4].context == rt.NO_KNOWLEDGE


def test_pairs_that_cannot_pass_are_not_scored(spark, sf001):
    from shelfcast.session import read_table

    docs, tasks = read_table(spark, sf001, "knowledge_docs"), read_table(spark, sf001, "competitions")
    postings, vocab = rt.tfidf_index(docs)
    q = rt._normalised(rt.term_counts(tasks, "task_id", jobs.task_query(tasks), rt.default_stop_words()), "task_id",
                       vocab.select("term", "idf")).withColumnRenamed("weight", "_wq")
    entries = postings.withColumnRenamed("weight", "_wd")
    sharing = {(r.task_id, r.doc_id): r.s for r in q.join(entries, "term").groupBy("task_id", "doc_id").agg(
        F.sum(F.col("_wq") * F.col("_wd")).alias("s")).collect()}
    for threshold in (0.2, 0.6):
        want = {k: pytest.approx(s, abs=1e-9) for k, s in sharing.items() if s > threshold}
        got = {(r.task_id, r.doc_id): r.similarity for r in rt.similar_pairs(q, entries, "task_id", threshold).collect()}
        assert got == want
        scored = rt.promising_pairs(q, entries, "task_id", threshold)[0].count()
        assert len(want) <= scored < 0.8 * len(sharing)
