"""Whole jobs over the data folder, checked by what they promise about their results."""

import csv
import io
import os

import pandas as pd
import pytest
from shelfcast.plans import intake, runs


def test_profiles_match_plain_python(spark, sf001, out_dir):
    files = pd.read_parquet(os.path.join(sf001, "dataset_files.parquet"))
    got = {r.source: r for r in intake.profile_dataset(spark, sf001, out_dir).collect()}
    plain = files[files.path.str.endswith(".csv")]
    assert set(plain.path) == {s for s in got if "!" not in s}
    for path, content in zip(plain.path, plain.content):
        header, *rows = [r for r in csv.reader(io.StringIO(content.decode())) if r]
        r = got[path]
        assert (r.dataset, r.file) == tuple(path.rsplit("/", 1))
        assert (r.n_rows, r.n_columns, [c.name for c in r.columns]) == (len(rows), len(header), header)
        missing = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")
        assert [c.null_count for c in r.columns] == [sum(row[i] in missing for row in rows) for i in range(len(header))]


def test_intake_has_one_row_per_folder(spark, sf001, out_dir):
    got = {r.dataset: r for r in intake.dataset_intake(spark, sf001, f"{out_dir}/a").collect()}
    paths = pd.read_parquet(os.path.join(sf001, "dataset_files.parquet"), columns=["path"]).path
    ready = {r.dataset: r.ready for r in intake.bundle_readiness(spark, sf001, f"{out_dir}/b").collect()}
    sizes = {}
    for r in intake.profile_dataset(spark, sf001, f"{out_dir}/c").collect():
        folder = r.source.split("!")[0].rsplit("/", 1)[0]
        n, rows = sizes.get(folder, (0, 0))
        sizes[folder] = n + 1, rows + r.n_rows
    assert set(got) == {p.rsplit("/", 1)[0] for p in paths}
    for folder, r in got.items():
        assert r.ready == ready[folder] and (r.n_tables, r.n_rows) == sizes.get(folder, (0, 0))
        assert (r.problem_type == "time_series_forecasting") or not r.ready


def test_report_agrees_with_its_sections(spark, sf001, out_dir):
    got = {r.competition_name: r for r in runs.agent_comparison_report(spark, sf001, out_dir).collect()}
    ranked = runs.rank_overall(spark, sf001).toPandas()
    assert set(got) == set(ranked.competition_name)
    best = {r.competition_name: r for r in runs.best_by_metric(spark, sf001).where("metric = 'total_time'").collect()}
    for name, part in ranked.groupby("competition_name"):
        r, top = got[name], part[part["rank"] == 1].iloc[0]
        assert r.n_runs == len(part) and (r.best_run.run_id, r.best_run.overall_score) == (top.run_id, top.overall_score)
        assert len(r.chart) == part.agent_type.nunique()
        assert [b.agent_type for b in r.best_performers if b.metric == "total_time"] == [best[name].agent_type]


def test_step_logs_are_scored_per_run(spark, sf001):
    got = {r.run_id: r for r in runs.orchestrated_run_scoring(spark, sf001).collect()}
    steps = pd.read_parquet(os.path.join(sf001, "run_steps.parquet"))
    rolled = {r.run_id: r for r in runs.rollup_steps_job(spark, sf001).collect()}
    assert set(got) == set(steps.run_id)
    for run, part in steps.groupby("run_id"):
        r, seconds = got[run], part.duration_seconds.sum()
        assert (r.llm_calls, r.success) == (rolled[run].llm_calls, rolled[run].success)
        assert r.total_seconds == pytest.approx(seconds)
        assert r.efficiency == pytest.approx((max(0, 100 - seconds / 3) + max(0, 100 - r.llm_calls * 10)) / 2)
        if not rolled[run].code:
            assert (r.code_quality_score, r.comments_ratio, r.model_complexity) == (0, 0, "unknown")
