"""Find license notices in text by an exact containment join with notice templates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import split_words

# Names that identify a license where their words stand consecutively, with its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Opening sentences of common public license notices, with their labels.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files, to deal in the Software without restriction": "mit-notice",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
    "with the License": "apache-notice",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation": "gpl-notice",
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met": "bsd-notice",
    "This work is licensed under the Creative Commons Attribution 4.0 International License. To view a copy "
    "of this license, visit http://creativecommons.org/licenses/by/4.0/": "cc-by",
    "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License. To "
    "view a copy of this license, visit http://creativecommons.org/licenses/by-nc/4.0/": "cc-by-nc",
    "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License. To "
    "view a copy of this license, visit http://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
}

# Short names that stand for a notice where their words stand consecutively.
SHORT_NAMES = {
    "CC BY 4.0": "cc-by",
    "CC BY-NC 4.0": "cc-by-nc",
    "CC BY-SA 4.0": "cc-by-sa",
}

STRIDE = 64  # blocks start every 64 words and hold 128, so each 64 words lie whole in one


def _templates(documents: DataFrame, threshold: float) -> tuple[list[str], list[tuple]]:
    """All template words from rarest to most frequent in the corpus, and the templates in that order.

    A template is (label, whether it is one of PHRASES, words in text order if they must stand
    consecutively, distinct words by rarity, words needed).
    """
    spark = documents.sparkSession
    given = [(t, label, names is PHRASES, names is not NOTICES) for names in (PHRASES, NOTICES, SHORT_NAMES) for t, label in names.items()]
    split = spark.createDataFrame(given, "text string, label string, base boolean, joined boolean").select(
        "label", "base", "joined", split_words(F.col("text")).alias("words")).collect()
    vocabulary = sorted({w for t in split for w in t.words})
    known = F.array(*[F.lit(w) for w in vocabulary])
    # One count per template word comes back, however large the corpus is.
    counts = dict(
        documents.select(F.explode_outer(F.array_intersect(known, split_words(F.col("text")))).alias("word"))
        .where("word is not null").groupBy("word").count().collect()
    )
    ranked = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    rank = {w: i for i, w in enumerate(ranked)}
    templates = []
    for t in split:
        words = sorted(set(t.words), key=rank.__getitem__)
        needed = len(words) if t.joined else math.ceil(threshold * len(words))
        templates.append((t.label, t.base, t.words if t.joined else None, words, needed))
    return ranked, templates


def find_licenses(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document: license phrases, their places, and notices that a text block contains.

    A block matches a notice if it holds at least ``threshold`` of the notice's
    distinct words; phrases and short names count where their words stand consecutively.
    Notices of one family, such as the Creative Commons ones, differ in few words: of
    those that match one passage only the one that matches best stays, the longer one if
    two match equally well. Returns doc_id, n_words, places (label, word) of phrases, matches
    (label, containment). Null and empty texts have no words and no license; rows
    that repeat a doc_id and its text count once.

    Words are ordered by the number of documents that hold them. A block that
    contains enough of a template must share one of its rarest words (prefix), hold
    enough template words (length) and have enough left after a shared one
    (position); only blocks that pass are compared in full. Templates are constants
    of this module, so they are sent to every task.
    """
    ranked, templates = _templates(documents, threshold)
    prefix = sorted({w for *_, words, needed in templates for w in words[: len(words) - needed + 1]})
    rare, known = (F.array(*[F.lit(w) for w in ws]) for ws in (prefix, ranked))
    table = documents.sparkSession.createDataFrame(
        [(word, i, *template) for template in templates for words, needed in [template[-2:]]
         for i, word in enumerate(words[: len(words) - needed + 1])],
        "word string, i int, label string, base boolean, phrase array<string>, words array<string>, needed int")
    words = F.col("words")
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(words) - 1) / STRIDE).cast("int")),
        lambda b: F.struct((b * STRIDE).alias("first"), F.slice(words, b * STRIDE + 1, 2 * STRIDE).alias("text")))
    held = (
        documents.select("doc_id", split_words(F.col("text")).alias("words"))
        .select("doc_id", F.size("words").cast("long").alias("n_words"), F.explode_outer(
            F.when(F.arrays_overlap("words", rare), F.filter(blocks, lambda b: F.arrays_overlap(b["text"], rare)))).alias("block"))
        .select("doc_id", "n_words", "block", F.array_intersect(known, F.col("block.text")).alias("tokens"))
        .select("doc_id", "n_words", "block", "tokens", F.posexplode_outer("tokens").alias("j", "word"))
    )
    left = F.least(F.size("table.words") - F.col("i"), F.size("tokens") - F.col("j")) - 1
    joined = held.join(
        F.broadcast(table.alias("table")),
        (held["word"] == F.col("table.word")) & (F.size("tokens") >= F.col("needed"))
        & (F.least("i", "j") + 1 + left >= F.col("needed")), "left")
    shared = F.size(F.array_intersect("tokens", "table.words"))
    size = F.size("phrase")
    # A place belongs to the block in whose first half it starts.
    places = F.filter(
        F.sequence(F.lit(0), F.least(F.lit(STRIDE - 1), F.size("block.text") - size)),
        lambda s: F.slice(F.col("block.text"), s + 1, size) == F.col("phrase"))
    match = F.when(shared >= F.col("needed"), F.struct(
        "label", "base", (shared / F.size("table.words")).alias("containment"), F.size("table.words").alias("size"), "block.first",
        F.when(F.col("phrase").isNotNull(), F.transform(places, lambda s: s + F.col("block.first"))).alias("places")))
    matches = joined.select("doc_id", "n_words", match.alias("match")).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.collect_set("match").alias("found"))
    phrases = F.filter("found", lambda m: m["base"])
    # Phrases whose words do not stand together are no matches; blocks up to one stride apart overlap.
    notices = F.filter("found", lambda m: ~m["base"] & (m["places"].isNull() | (F.size(m["places"]) > 0)))
    family = lambda m: F.substring_index(m["label"], "-", 1)
    better = lambda a, b: (a["containment"] > b["containment"]) | ((a["containment"] == b["containment"]) & (a["size"] > b["size"]))
    best = F.filter("notices", lambda m: ~F.exists("notices", lambda o: (
        family(o) == family(m)) & (F.abs(o["first"] - m["first"]) <= STRIDE) & o["places"].isNull() & m["places"].isNull() & better(o, m)))
    matches = matches.withColumn("notices", notices)
    return matches.select(
        "doc_id", "n_words",
        F.array_distinct(F.flatten(F.transform(phrases, lambda m: F.transform(
            m["places"], lambda p: F.struct(m["label"].alias("label"), p.alias("word")))))).alias("places"),
        F.array_distinct(F.transform(best, lambda m: F.struct(
            m["label"].alias("label"), m["containment"].alias("containment")))).alias("matches"),
    )
