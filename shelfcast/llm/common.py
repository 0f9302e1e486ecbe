"""Helpers shared by the corpus operators: word splitting, stored intermediates, linked groups."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import written as stored

# Runs of ASCII letters and digits or of any character beyond ASCII, after lower-casing.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter alone; null becomes empty text."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: Column) -> Column:
    """The lower-cased words of a text, in order, as an array."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(WORD_PATTERN), F.lit(0))


def small_side(df: DataFrame, most: int = 500_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most`` rows; beyond that Spark picks the join."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def linked_groups(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Connected components of ``links(a, b)``: one row (node, component) per linked node.

    ``component`` is the smallest node that can be reached. Each round hooks every
    node's neighbours to its smallest neighbour, which shortens paths by a constant
    factor, so the number of rounds grows with the logarithm of the longest path.
    Rounds are aggregates and joins; nothing is gathered per component.
    """
    edges = stored(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    state = None
    for _ in range(max_rounds):
        # Large star: link every larger neighbour to the smallest node around.
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = (
            both.where("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        )
        # Small star: link the node and its smaller neighbours to the smallest of them.
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (
            large.join(low, "u")
            .select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("low").alias("v")),
                                      F.struct(F.col("u"), F.col("low").alias("v")))).alias("e"))
            .select("e.*").where("u != v").distinct()
        )
        edges = stored(small, "links")
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            tops = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(tops)
    raise RuntimeError(f"links did not settle in {max_rounds} rounds")
