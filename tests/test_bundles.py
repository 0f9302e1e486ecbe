"""Task folders made up here, from files to submissions."""

import glob
import random
import re

import numpy as np
import pytest

from shelfcast.operators.boosting import grow_trees
from shelfcast.plans.bundles import bundle_submissions, planned_folders

FILES = "path string, task_id long, content binary"


def csv(header, rows):
    return "\n".join([header, *(",".join("" if v is None else str(v) for v in r) for r in rows)]) + "\n"


def folders():
    rng = random.Random(4)
    people = [(i, rng.randint(18, 80), rng.choice(["north", "south", None])) for i in range(600)]
    bought = [int(age > 50) if rng.random() < 0.9 else int(age <= 50) for _, age, _ in people]
    price = [2.5 * age + (20 if region == "north" else 0) for _, age, region in people]
    files = {
        "/t/yes/train.csv": csv("who,age,region,target", [(*p, b + 1) for p, b in zip(people[:400], bought)]),
        "/t/yes/test.csv": csv("who,age,region", people[400:]),
        "/t/yes/sample_submission.csv": csv("who,target", [(i, 0) for i in (599, 450, 77777, 400)]),
        "/t/cost/my_train.csv": csv("who,age,region,cost", [(*p, c) for p, c in zip(people[:400], price)]),
        "/t/cost/the_test.csv": csv("who,age,region", people[400:]),
        "/t/one/train.csv": csv("id,age,label", [(1, 5, 3), (2, 6, 3), (3, 7, None)]),
        "/t/one/test.csv": csv("id,age", [(4, 5), (5, None)]),
        "/t/shop/train.csv": csv("id,date,store_nbr,family,sales", [
            (1, "2017-08-07", 1, "TEA", 4), (2, "2017-08-14", 1, "TEA", 8), (3, "2017-08-08", 1, "TEA", 30), (4, "2017-08-08", 2, "RICE", -9)]),
        "/t/shop/test.csv": csv("id,date,store_nbr,family", [
            (11, "2017-08-21", "1.0", "TEA"), (12, "2017-08-22", 1, "TEA"), (13, "2017-08-23", 1, "TEA"), (14, "2017-08-23", 2, "RICE")]),
        "/t/shop/sample_submission.csv": csv("row,units", [(14, 0), (99, 0), ("11.0", 0)]),
        "/t/half/train.csv": csv("id,x", [(1, 2)]),
    }
    return {k: v.encode() for k, v in files.items()}, dict(zip((p[0] for p in people), zip(bought, price)))


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    at = tmp_path_factory.mktemp("bundles")
    files, truth = folders()
    spark.createDataFrame([(p, 1, bytearray(c)) for p, c in files.items()], FILES).write.parquet(f"{at}/bundle_files.parquet")
    rows = bundle_submissions(spark, str(at), f"{at}/out").collect()
    return {d: [r for r in rows if r.dataset == d] for d in {r.dataset for r in rows}}, truth, f"{at}/out"


def test_every_folder_gets_its_method(answers):
    found, truth, _ = answers
    assert {d: {r.method for r in rows} for d, rows in found.items()} == {
        "/t/yes": {"classify"}, "/t/cost": {"regress"}, "/t/one": {"mean"}, "/t/shop": {"sales"}}
    assert [(r.id, r.prediction) for r in sorted(found["/t/one"])] == [("4", 3.0), ("5", 3.0)]


def test_sales_follow_weekday_means(answers):
    got = {r.id: r.prediction for r in answers[0]["/t/shop"]}
    # Mondays: 6, and never below 0; an id that no test row has gets the mean of 6, 30, 14 and 0.
    assert got == {"14": 0.0, "99": 12.5, "11.0": 6.0}


def test_trees_beat_the_mean(answers):
    found, truth, _ = answers
    cost = {int(r.id): r.prediction for r in found["/t/cost"]}
    assert set(cost) == set(range(400, 600))
    real = np.array([truth[i][1] for i in cost])
    assert np.mean((np.array(list(cost.values())) - real) ** 2) < 0.05 * real.var()
    chance = {r.id: r.prediction for r in found["/t/yes"]}
    assert set(chance) == {"599", "450", "77777", "400"} and all(0 <= p <= 1 for p in chance.values())


def test_submissions_keep_the_templates_form(spark, answers):
    _, _, out = answers
    files = glob.glob(f"{out}/submissions/*/*.txt")
    texts = {f.split("%2F")[-1].split("/")[0]: open(f).read().splitlines() for f in files}
    assert len(files) == 4 and texts["shop"] == ["row,units", "14,0", "99,12.5", "11.0,6"]
    assert [line.split(",")[0] for line in texts["yes"]] == ["who", "599", "450", "77777", "400"]
    assert texts["one"] == ["id,label", "4,3", "5,3"]
    assert [tuple(r) for r in spark.read.json(f"{out}/without_submission").collect()] == [("/t/half", "no readable test rows")]
    assert {r.dataset: r.n_rows for r in spark.read.json(f"{out}/means").collect()}["/t/shop"] == 3


def test_one_tree_takes_the_best_cut():
    rng = np.random.default_rng(1)
    bins, label = rng.integers(0, 6, (200, 3)), rng.normal(size=200)
    got = grow_trees(bins, np.ones(200, int), label, False, rounds=1, depth=1, rate=1.0)
    errors = {}
    for f in range(3):
        for cut in range(5):
            side = bins[:, f] <= cut
            guess = np.where(side, label[side].mean(), label[~side].mean())
            errors[((guess - label) ** 2).sum()] = guess
    assert np.allclose(got, errors[min(errors)])


def test_summed_rows_count_like_single_ones():
    rng = np.random.default_rng(2)
    bins = rng.integers(0, 3, (300, 2))
    label = (rng.random(300) < bins[:, 0] / 3).astype(float)
    single = grow_trees(bins, np.ones(300, int), label, True, rounds=20)
    kinds, at = np.unique(bins, axis=0, return_inverse=True)
    at = at.ravel()
    summed = grow_trees(kinds, np.bincount(at), np.bincount(at, label), True, rounds=20)
    assert np.allclose(single, summed[at])


def test_whole_tables_are_read_row_by_row(spark, tmp_path):
    files = spark.createDataFrame([(p, 1, bytearray(c)) for p, c in folders()[0].items()], FILES)
    files.write.parquet(f"{tmp_path}/bundle_files.parquet")
    read, planned = planned_folders(spark, str(tmp_path))
    # A Parquet scan would hold thousands of tables in memory at a time.
    assert read.inputFiles() == planned.inputFiles() == []
    assert planned.count() == 4
