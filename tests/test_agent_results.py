import datetime as dt
import math
import re
from collections import defaultdict

import pytest

from shelfcast.operators.code_examples import name_words, similar_task_code
from shelfcast.operators.compare import success_rates
from shelfcast.operators.leaderboard import rank_by_error
from shelfcast.operators.runs import score_runs
from shelfcast.plans import retrieval, runs


def test_success_rates_count_each_run_once(spark, sf001):
    got = {(r.agent_type, r.competition_name): r for r in runs.agent_success_rates(spark, sf001).collect()}
    rows = {r.run_id: r for r in spark.read.parquet(f"{sf001}/agent_runs.parquet").collect()}
    groups = defaultdict(list)
    for r in rows.values():
        groups[r.agent_type, r.competition_name].append(r)
        groups[r.agent_type, None].append(r)
    assert set(got) == set(groups)
    for key, members in groups.items():
        done = [r for r in members if r.submission_file_path is not None]
        times = [r.execution_time for r in members if r.execution_time is not None and not math.isnan(r.execution_time)]
        assert got[key].n_runs == len(members)
        assert got[key].success_pct == pytest.approx(100 * len(done) / len(members))
        assert got[key].valid_pct == pytest.approx(100 * sum(r.execution_error is None for r in done) / len(members))
        assert got[key].mean_execution_time == (pytest.approx(sum(times) / len(times)) if times else None)
    table = spark.read.parquet(f"{sf001}/agent_runs.parquet")
    again = success_rates(score_runs(table.union(table)))
    assert {(r.agent_type, r.competition_name): r.n_runs for r in again.collect()} == {k: r.n_runs for k, r in got.items()}


def test_ranking_of_odd_predictions(spark):
    nan, inf = float("nan"), float("inf")
    predictions = spark.createDataFrame([
        (1, 1, 4.0), (1, 2, -3.0), (2, 1, nan), (2, 2, inf), (3, 1, 4.0), (3, 1, 4.0), (3, 2, 0.0), (3, 9, 7.0), (4, 1, 0.0), (4, 2, None),
    ], "run_id bigint, id bigint, sales double")
    outcomes = spark.createDataFrame([(1, 4.0), (2, 0.0)], "id bigint, outcome double")
    listed = spark.createDataFrame([(i,) for i in (5, 4, 3, 2, 1)], "run_id bigint")
    got = {r.run_id: (r.n_scored, r.rmsle, r.rank) for r in rank_by_error(predictions, outcomes, listed).collect()}
    assert got == {1: (2, 0.0, 1), 3: (3, 0.0, 2), 4: (1, pytest.approx(math.log(5)), 3), 2: (0, None, 4), 5: (0, None, 5)}
    assert rank_by_error(predictions, outcomes, listed.limit(0)).count() == 0


def words(name):
    return {w.lower() for w in re.findall(r"[^\W_]+", name)}


def expected_examples(tasks, scored, k, threshold):
    out = {}
    for task in tasks:
        found, mine = [], words(task.title)
        for r in scored:
            other = words(r.competition_name)
            similarity = len(mine & other) / len(mine | other) if mine | other else 0
            if r.success and r.submission_valid and (r.generated_code or "").strip() and similarity > threshold:
                found.append((-similarity, -round(r.overall_score, 9), r.run_id, r.generated_code))
        seen = set()
        kept = [f for f in sorted(found) if not (f[3].strip() in seen or seen.add(f[3].strip()))]
        out.update({(task.task_id, i): (f[2], -f[0], f[3]) for i, f in enumerate(kept[:k], 1)})
    return out


@pytest.mark.parametrize("k, threshold", [(5, 0.1), (2, 0.4)])
def test_examples_match_a_search_of_all_runs(spark, sf001, k, threshold):
    got = {(r.task_id, r.rank): (r.run_id, r.similarity, r.code) for r in retrieval.similar_task_code(spark, sf001, k, threshold).collect()}
    tasks = spark.read.parquet(f"{sf001}/competitions.parquet").collect()
    scored = score_runs(spark.read.parquet(f"{sf001}/agent_runs.parquet")).collect()
    assert got == expected_examples(tasks, scored, k, threshold)
    assert got or threshold > 0.1


def test_the_same_program_is_shown_once_across_names(spark):
    run = "run_id bigint, competition_name string, success boolean, submission_valid boolean, overall_score double, generated_code string"
    scored = spark.createDataFrame([
        (i, name, i != 7, i != 8, score, code) for i, (name, score, code) in enumerate([
            ("Store Sales", 50.0, "a"), ("STORE-SALES!", 50.0, " a\n"), ("sales store", 40.0, "b"), ("store sales 2024", 99.0, "b"),
            ("store sales 2024", 99.0, "c"), ("store sales 2024", 98.0, "d"), ("store sales", 97.0, " \n"), ("store sales", 97.0, "e"),
            ("store sales", 97.0, "f"), ("weather", 97.0, "g"), ("--", 97.0, "h"), ("store sales", 97.0, None)])], run)
    tasks = spark.createDataFrame([(1, "Sales, Store"), (2, "?!"), (3, "Été ÉTÉ store_sales")], "task_id bigint, title string")
    got = {(r.task_id, r.rank): r.run_id for r in similar_task_code(tasks, scored, 3).collect()}
    assert got == {(1, 1): 0, (1, 2): 2, (1, 3): 4, (3, 1): 0, (3, 2): 2, (3, 3): 4}
    assert tasks.select(name_words("title").alias("w")).collect()[2].w == ["sales", "store", "été"]


def test_candidates_are_ranked_without_their_code(spark):
    tasks = spark.createDataFrame([(1, "Tea sales")], "task_id long, title string")
    runs = spark.createDataFrame([(7, "tea-sales", True, True, "fit()", 0.5)],
                                 "run_id long, competition_name string, success boolean, submission_valid boolean, generated_code string, overall_score double")
    found = similar_task_code(tasks, runs)
    ranking = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "apart" in line]
    assert ranking and not any(re.search(r"\b(code|generated_code)#", line) for line in ranking)
    assert [(r.run_id, r.code) for r in found.collect()] == [(7, "fit()")]
