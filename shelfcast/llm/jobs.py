"""Corpus jobs of (spark, data folder): each applies one operator to a whole table and digests its result."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.byte_repeats import remove_repeated_bytes
from shelfcast.llm.licenses import find_licenses
from shelfcast.llm.manifest import prove_rows
from shelfcast.llm.neighbours import nearest
from shelfcast.llm.packing import pack_sequences
from shelfcast.llm.passages import contamination
from shelfcast.llm.periodic_runs import collapse_runs
from shelfcast.llm.quality import fit_quality, score_quality
from shelfcast.llm.secrets import RULES, content_address, scan_versions
from shelfcast.llm.sharding import hilbert_shards
from shelfcast.llm.simhash import near_duplicates
from shelfcast.llm.warc import read_archives, write_archives
from shelfcast.llm.word_repeats import remove_repeated_passages
from shelfcast.session import read_table, shared_dir

QUALITY_CUT = 0.3  # documents scoring less are rejected


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of the shared directory that no other run uses."""
    return f"{shared_dir(spark)}/shelfcast/{name}-{uuid.uuid4().hex}"


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word windows of the benchmark items, and whose."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), near=True)
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "near_ids")


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of up to 1,024 words packed from all documents; exact copies are kept apart."""
    documents = read_table(spark, data_dir, "documents")
    return pack_sequences(documents.withColumn("cluster", F.xxhash64("text")))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in each document, with the places of the phrases."""
    found = find_licenses(read_table(spark, data_dir, "documents"))
    labels = lambda *parts: F.array_join(F.array_sort(F.array_distinct(F.concat(*parts))), ",")
    base, places = F.col("places.label"), F.col("places.word")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(base, F.col("matches.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("matches.containment"), F.lit(0.0))).alias("score"),
    )


def bytes_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings that occurred earlier."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest doc_id of its near-duplicate group."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document; every fifth label, by a checksum of doc_id, is held out of the fit."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(documents, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and report each record."""
    folder = new_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.length("payload"), F.col("payload_length").cast("int")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def passages_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 35-word passages that also stand elsewhere."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", (F.col("n_words") - F.size(F.filter(F.split("kept", " "), lambda w: w != ""))).cast("long").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Counts and places of the secrets in each document.

    With the ``ledger`` of an earlier run only new texts, and rules of a new version, are
    scanned; without one the run starts a ledger of its own.
    """
    documents = read_table(spark, data_dir, "documents")
    found = scan_versions(documents.select(F.col("doc_id").alias("path"), "text"), ledger or new_folder(spark, "ledger"))
    order = F.create_map(*[F.lit(x) for i, r in enumerate(RULES) for x in (r.kind, i)])
    spans = found.groupBy("path", "blob").agg(
        F.array_sort(F.collect_set(F.struct("start", order[F.col("kind")].alias("rank"), "end", "kind"))).alias("spans"))
    # The content tells apart documents that share a doc_id or have none.
    spans = documents.select("doc_id", content_address("text").alias("_blob")).join(
        spans, F.col("doc_id").eqNullSafe(F.col("path")) & (F.col("_blob") == F.col("blob")), "left")
    count = lambda kind: F.coalesce(F.size(F.filter("spans", lambda s: s["kind"] == kind)), F.lit(0)).cast("long")

    def listed(chosen: Column) -> Column:
        return F.coalesce(F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","), F.lit(""))

    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return spans.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def collapsed_documents(documents: DataFrame) -> DataFrame:
    """Periodic runs of each document, the longest of them, and a digest of what is left without their repeats."""
    found = collapse_runs(documents)
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of equal row counts, each narrow in language, source and length of its documents."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), "lang", "source", "n_chars")
    placed = hilbert_shards(rows, ["lang", "source", "n_chars"], ties=["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def proved_documents(documents: DataFrame, received_text: str) -> DataFrame:
    """Manifest of the documents, each checked with the text of column ``received_text`` in place of its own."""
    return prove_rows(documents, ["doc_id", "source", "lang", "n_chars", "text"], received={"text": received_text})
