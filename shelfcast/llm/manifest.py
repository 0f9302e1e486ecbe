"""A Merkle manifest of a dataset: one root for all rows, and a proof for each of them."""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import small_side, stored
from shelfcast.operators.ranking import numbered

WIDTH = 8  # nodes under one parent
HEIGHT = 3  # levels inside a superblock, which thus holds 512 leaves

_RESULT = ("doc_id string, leaf string, subroot string, root string, proof_sha256 string, "
           "folded_root string, verified boolean")


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of the fields, each written as its length in bytes, a colon and its text; null is a dash."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _levels(leaves: list[str], height: int) -> list[list[str]]:
    """The nodes of ``height`` + 1 levels, from the leaves up."""
    levels = [leaves]
    for _ in range(height):
        below = levels[-1]
        levels.append([_hash(below[i : i + WIDTH]) for i in range(0, len(below), WIDTH)])
    return levels


def _height(leaves: int, most: int) -> int:
    """Levels above the leaves of a tree, ``most`` at most."""
    height = 0
    while leaves > 1 and height < most:
        leaves, height = -(-leaves // WIDTH), height + 1
    return height


def _climb(nodes: DataFrame, largest: int) -> DataFrame:
    """Add ``top`` and ``path`` to ``nodes(tree, n, at, digest)``, where a tree has ``n`` nodes, ``largest`` at most.

    ``top`` is the digest that is left of a tree. ``path`` has one entry per level from the
    node to there: the run of nodes that share its parent, and its place in the run.
    """
    done = nodes.where("n = 1").select(
        "tree", "at", F.col("digest").alias("top"), F.array().cast("array<struct<run:array<string>,place:int>>").alias("path"))
    if largest <= 1:
        return done
    runs = stored(
        nodes.where("n > 1").groupBy("tree", "n", F.expr(f"at div {WIDTH}").alias("at"))
        .agg(F.array_sort(F.collect_list(F.struct("at", "digest")))["digest"].alias("run")), "tree-level")
    above = _climb(
        runs.select("tree", F.expr(f"(n + {WIDTH - 1}) div {WIDTH}").alias("n"), "at", F.sha2(F.array_join("run", ""), 256).alias("digest")),
        -(-largest // WIDTH))
    return done.union(
        runs.join(above, ["tree", "at"])
        .select("tree", F.col("at").alias("parent"), "run", "top", "path", F.posexplode("run").alias("place", "digest"))
        .select("tree", (F.col("parent") * WIDTH + F.col("place")).alias("at"), "top",
                F.concat(F.array(F.struct("run", "place")), "path").alias("path")))


def _block_top(block: pd.DataFrame) -> pd.DataFrame:
    """The one node that is left of a superblock."""
    block = block.sort_values("at")
    n, at = int(block["n"].iloc[0]), int(block["at"].iloc[0])
    top = _levels(list(block["leaf"]), _height(n, HEIGHT))[-1][0]
    return pd.DataFrame({"tree": [block["tree"].iloc[0]], "n": [-(-n // WIDTH**HEIGHT)], "at": [at // WIDTH**HEIGHT], "digest": [top]})


def _prove_block(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proof and check of every leaf of a superblock, from its own nodes and those on its way to the root."""
    block = block.sort_values("at")
    levels = _levels(list(block["leaf"]), _height(int(block["n"].iloc[0]), HEIGHT))
    beyond = [(list(step["run"]), int(step["place"])) for step in outer["path"].iloc[0]]
    subroot, root = outer["subroot"].iloc[0], outer["root"].iloc[0]
    # The siblings outside the block are the same for all its leaves.
    beyond_siblings = "".join(d for run, place in beyond for i, d in enumerate(run) if i != place)
    proofs, folded = [], []
    for i, received in enumerate(block["received"]):
        siblings, node, at = [], received, i
        for level in levels[:-1]:
            start, place = at // WIDTH * WIDTH, at % WIDTH
            run = level[start : start + WIDTH]
            siblings += run[:place] + run[place + 1 :]
            node, at = _hash([*run[:place], node, *run[place + 1 :]]), at // WIDTH
        for run, place in beyond:
            node = _hash([*run[:place], node, *run[place + 1 :]])
        proofs.append(_hash([*siblings, beyond_siblings]))
        folded.append(node)
    return pd.DataFrame({
        "doc_id": block["doc_id"], "leaf": block["leaf"], "subroot": subroot, "root": root,
        "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]})


def prove_rows(rows: DataFrame, fields: list[str], tree: str = "lang", received: Mapping[str, str] | None = None) -> DataFrame:
    """Manifest of ``rows``, with a check of what was received of each row against the root.

    Every row is a leaf, the digest of its ``fields``. The rows of each value of ``tree``,
    in order of doc_id, form a tree in which runs of eight nodes share a parent; the tops of
    these trees, in order of the value and null first, form one more tree up to the root.
    ``received`` names, for some fields, the columns that hold the values as received.

    Returns doc_id, leaf, subroot (top of the row's own tree), root, proof_sha256 (digest of
    the siblings on the way to the root), folded_root (the root that follows from the
    received row and those siblings) and verified (whether both roots agree). Rows
    without a doc_id come first; rows with one doc_id are ordered by their digest, and equal
    rows are leaves of their own. An empty table has no root and gives no rows.

    Trees are cut into superblocks of 512 leaves. Only the top of each goes up to the higher
    levels; the nodes on its way to the root come back and meet its leaves in one group.
    """
    received = received or {}
    as_received = [F.col(received.get(f, f)) for f in fields]
    leaf = leaf_digest([F.col(f) for f in fields])
    changed = F.lit(False)
    for f, column in received.items():
        changed = changed | ~F.col(f).eqNullSafe(F.col(column))
    # Null sorts first and never equals a value.
    leaves = stored(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"), "doc_id",
        leaf.alias("leaf"), F.when(changed, leaf_digest(as_received)).alias("received")), "leaves")
    leaves = numbered(leaves, ["tree", "doc_id", "leaf"], "place")
    starts = leaves.groupBy("tree").agg(F.min("place").alias("start"), F.count("*").alias("n"))
    leaves = leaves.join(small_side(starts), "tree").select(
        # Ids travel as text: a column of numbers with nulls would lose digits in pandas.
        "tree", "n", (F.col("place") - F.col("start")).alias("at"), F.col("doc_id").cast("string").alias("doc_id"), "leaf", F.coalesce("received", "leaf").alias("received")
    ).withColumn("block", F.expr(f"at div {WIDTH ** HEIGHT}"))

    tops = stored(leaves.select("tree", "n", "at", "leaf", "block").groupBy("tree", "block").applyInPandas(
        _block_top, "tree string, n bigint, at bigint, digest string"), "superblocks")
    inner = stored(_climb(tops, tops.agg(F.max("n")).first()[0] or 0), "paths")
    subroots = numbered(inner.where("at = 0").select("tree", F.col("top").alias("digest")), ["tree"], "at")
    n = subroots.count()
    outer = _climb(subroots.select(F.lit(0).alias("tree"), F.lit(n).cast("bigint").alias("n"), "at", "digest"), n)
    outer = subroots.join(outer.select("at", F.col("top").alias("root"), F.col("path").alias("last")), "at")
    ways = inner.join(outer.select("tree", "root", "last"), "tree").select(
        "tree", F.col("at").alias("block"), F.col("top").alias("subroot"), "root", F.concat("path", "last").alias("path"))
    proved = leaves.groupBy("tree", "block").cogroup(ways.groupBy("tree", "block")).applyInPandas(_prove_block, _RESULT)
    return proved.withColumn("doc_id", F.col("doc_id").cast(rows.schema["doc_id"].dataType))
