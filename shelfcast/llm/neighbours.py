"""Nearest neighbours by inner product from a forest of sorted hash strings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 32


def hash_strings(vectors: np.ndarray, trees: int, seed: int = 7) -> np.ndarray:
    """A hash string of 32 random-hyperplane bits per vector and tree, as (trees, n) integers."""
    planes = np.random.default_rng(seed).standard_normal((trees * BITS, vectors.shape[1]))
    bits = np.packbits((vectors @ planes.T > 0).reshape(len(vectors), trees, BITS), axis=2)
    return np.ascontiguousarray(bits).view(">u4")[:, :, 0].T.astype(np.int64)


def search_forest(ids, vectors, query_ids, queries, k: int, trees: int, share: float):
    """The ``k`` best of the candidates that each query's descent finds: (query_id, vec_id, score) arrays.

    Each tree is the sorted array of its hash strings. A query goes down every tree to
    the longest prefix it shares with any vector, then all trees go up together, one
    bit at a time, until at least ``share`` of the vectors are candidates. All vectors
    under a prefix are taken, so equal vectors are found together.
    """
    strings, own = hash_strings(vectors, trees), hash_strings(queries, trees)
    order = np.argsort(strings, axis=1, kind="stable")
    arrays = np.take_along_axis(strings, order, axis=1)
    goal = max(min(len(ids), k + 1), int(np.ceil(share * len(ids))))
    ranges = np.empty((BITS + 1, trees, 2, len(queries)), np.int64)
    for up in range(BITS + 1):
        for t in range(trees):
            low = own[t] >> up << up
            ranges[up, t] = np.searchsorted(arrays[t], low), np.searchsorted(arrays[t], low + (1 << up))
    found = []
    for q in range(len(queries)):
        sizes = (ranges[:, :, 1, q] - ranges[:, :, 0, q]).sum(axis=1)
        for up in range(int(np.searchsorted(sizes, goal)), BITS + 1):
            taken = np.zeros(len(ids), bool)
            for t in range(trees):
                taken[order[t, ranges[up, t, 0, q] : ranges[up, t, 1, q]]] = True
            if taken.sum() >= goal:
                break
        at = np.flatnonzero(taken & (ids != query_ids[q]))
        rough = vectors[at] @ queries[q]
        if len(at) > k:
            close = rough >= np.partition(rough, len(at) - k)[len(at) - k] - 1e-9 * (1 + np.abs(rough).max())
            at = at[close]
        # Summed the same way for every row, so equal vectors get equal scores.
        score = (vectors[at] * queries[q]).sum(axis=1)
        best = np.lexsort((ids[at], -score))[:k]
        found.append((np.full(len(best), query_ids[q]), ids[at][best], score[best]))
    return [np.concatenate(x) for x in zip(*found)]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 8, share: float = 0.7, block: int = 16384
) -> DataFrame:
    """The ``k`` vectors of largest inner product found for each query: (query_id, rank, vec_id, score).

    Both tables have (vec_id, embedding). Scores are exact, in double precision, ties
    go to the smaller vec_id, and a query never finds its own id. Vectors that are
    null, empty, all zero, or hold a null or non-finite number take no part; a query
    meets only vectors of its own length. Equal rows count once. Too few vectors give
    short lists, none give no row.

    The index is dealt into shards of about ``block`` vectors, each with its own
    forest, and blocks of queries visit every shard; the shards' best are merged.
    ``share`` is the part of a shard that a query's ascent collects: vectors without
    clusters need most of it for a recall of 0.9, clustered ones far less.
    """
    number = F.col("embedding")
    usable = lambda df: (
        df.select("vec_id", number.cast("array<double>").alias("embedding")).where(
            F.exists("embedding", lambda x: x != 0)
            & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
        .dropDuplicates(["vec_id"]).withColumn("dims", F.size("embedding")))
    index, asked = usable(vectors), usable(queries)
    shards = max(1, -(-index.count() // block))
    blocks = max(1, -(-asked.count() // block))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = index.withColumn("shard", deal(shards)).withColumn("part", every(blocks))
    asked = asked.withColumn("part", deal(blocks)).withColumn("shard", every(shards))

    def search(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if held.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        query, vec, score = search_forest(
            held["vec_id"].to_numpy(), np.stack(held["embedding"]), wanted["vec_id"].to_numpy(),
            np.stack(wanted["embedding"]), k, trees, share)
        return pd.DataFrame({"query_id": query, "vec_id": vec, "score": score})

    keys = ["dims", "shard", "part"]
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
