import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import ranking
from shelfcast.operators.compare import rank_overall


@pytest.fixture
def ranges(spark, monkeypatch):
    """The tables that are written while rows are numbered; small ranges are not joined up meanwhile."""
    seen, write = [], ranking.written

    def watched(df, name):
        seen.append(write(df, name))
        return seen[-1]

    monkeypatch.setattr(ranking, "written", watched)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield seen
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def spread(table, condition):
    """How many ranges hold rows of a kind, and the share of the largest."""
    sizes = [r["count"] for r in table.where(condition).groupBy(F.shiftright("_at", 33)).count().collect()]
    return len(sizes), max(sizes) / sum(sizes)


def test_places_overall_and_in_groups(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "a", "b", None]), rng.randrange(50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id long").repartition(5)
    got = {r.id: r.position for r in ranking.numbered(df, [F.col("v").desc(), "id"]).collect()}
    assert got == {r[2]: i for i, r in enumerate(sorted(rows, key=lambda r: (-r[1], r[2])))}
    got = {r.id: r.at for r in ranking.numbered(df, ["v", "id"], "at", by=["g"]).collect()}
    want = {}
    for g in ("a", "b", None):
        want |= {r[2]: i for i, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: r[1:]))}
    assert got == want
    assert ranking.numbered(df.limit(0), ["v"], by=["g"]).collect() == []


def test_runs_with_one_score_are_ranked_in_several_tasks(spark, ranges):
    df = spark.range(20_000).select(F.col("id").alias("run_id"), F.lit("c").alias("competition_name"),
                                    F.lit(50.0).alias("overall_score"), F.timestamp_seconds(F.col("id") * 7919 % 20_000).alias("started_at"))
    got = rank_overall(df).where(F.col("rank") != F.unix_seconds("started_at") + 1)
    assert got.count() == 0
    tasks, largest = spread(ranges[0], "overall_score = 50")
    assert tasks >= 6 and largest < 0.3
