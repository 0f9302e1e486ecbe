import random
from collections import defaultdict

from shelfcast.operators import matches


def test_best_matches_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(matches, "QUERIES", 7)
    monkeypatch.setattr(matches, "ENTRIES", 11)
    rng = random.Random(3)
    texts = lambda n: {i: {t: rng.randint(1, 3) / 4 for t in rng.sample("abcdefgh", rng.randint(1, 4))} for i in range(n)}
    asked, kept = texts(30), texts(60)
    rows = lambda found: [(i, t, w) for i, terms in found.items() for t, w in terms.items()]
    got = defaultdict(list)
    for r in matches.best_matches(spark.createDataFrame(rows(asked), "query_id long, term string, _wq double"),
                                  spark.createDataFrame(rows(kept), "doc_id long, term string, _wd double"), "query_id", 4, 0.25).collect():
        got[r.query_id].append((r["rank"], r.doc_id, r.similarity))
    for i, terms in asked.items():
        scores = {d: sum(w * found.get(t, 0) for t, w in terms.items()) for d, found in kept.items()}
        best = sorted((-s, d) for d, s in scores.items() if s > 0.25)[:4]
        assert sorted(got[i]) == [(n + 1, d, -s) for n, (s, d) in enumerate(best)]


def test_best_matches_shuffles_only_the_best_of_each_block(spark, monkeypatch, capsys):
    monkeypatch.setattr(matches, "QUERIES", 2)
    monkeypatch.setattr(matches, "ENTRIES", 2)
    q = spark.createDataFrame([(i, "a", 0.5) for i in range(9)], "query_id long, term string, _wq double")
    entries = spark.createDataFrame([(i, "a", 0.5) for i in range(9)], "doc_id long, term string, _wd double")
    best = matches.best_matches(q, entries, "query_id", 3, 0.0)
    best.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1  # by query, to rank
    assert {(r.query_id, r["rank"], r.doc_id) for r in best.collect()} == {(i, n + 1, n) for i in range(9) for n in range(3)}
