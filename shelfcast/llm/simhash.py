"""Near-duplicate documents by SimHash fingerprints, matched around the words of a covering code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import linked_groups, stored

SEED = 42


def simhash(text: bytes, shingle: int = 3) -> int:
    """64-bit fingerprint: each bit is the majority over the hashes of all word shingles.

    Words are runs without ASCII whitespace, A to Z lower-cased. A text shorter than
    a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    hashed = xxhash.xxh64_intdigest
    ones, total = np.zeros(64, np.int64), len(words) - last
    for at in range(0, total, 65536):  # very long texts are counted in pieces
        spans = zip(starts[at : min(at + 65536, total)].tolist(), ends[last + at : last + at + 65536].tolist())
        codes = np.array([hashed(line[a:b], SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) for every document; the 64 bits are kept in a signed long."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [simhash(t or b"", shingle) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(codes, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, fingerprint bigint")


# Parity checks of the Hamming code on bits 1 to 31: check j covers the bits whose number has bit j set.
_CHECKS = [sum(1 << (bit - 1) for bit in range(1, 32) if bit >> j & 1) for j in range(5)]


def _syndrome(half: Column) -> Column:
    """0 if the low 31 bits are a code word, else the number of the bit to flip to reach one."""
    parts = [F.shiftleft(F.bit_count(half.bitwiseAND(F.lit(mask))) % 2, j) for j, mask in enumerate(_CHECKS)]
    return sum(parts[1:], parts[0]).cast("int")


def _bit(number: Column) -> Column:
    """The value of bit ``number`` (from 1), 0 for number 0."""
    return F.when(number == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftleft", F.lit(1).cast("long"), number - 1))


def _anchors(half: Column, syndrome: Column) -> Column:
    """All anchors within distance 2 of a 32-bit half: the code's radius 1 plus 1 differing bit.

    An anchor is a code word on the low 31 bits joined with the free top bit.
    """
    home = half.bitwiseXOR(_bit(syndrome))
    pairs = F.transform(
        F.filter(F.sequence(F.lit(1), F.lit(31)), lambda i: i < i.bitwiseXOR(syndrome)),
        lambda i: half.bitwiseXOR(_bit(i)).bitwiseXOR(_bit(i.bitwiseXOR(syndrome))),
    )
    near = F.filter(pairs, lambda a: a != home)
    return F.concat(F.array(home, home.bitwiseXOR(F.lit(1 << 31))), F.when(syndrome == 0, F.array().cast("array<bigint>")).otherwise(near))


def similar_fingerprints(codes: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of distinct ``codes(fingerprint)`` that differ in 1 to 3 bits.

    Of three differing bits, one 32-bit half holds at most one. Each half has the
    words of a perfect Hamming code (31 bits, radius 1) and a free bit as anchors.
    A fingerprint lives at its nearest anchor and is copied to every anchor within
    radius plus threshold, 17 at most, so each pair meets at an anchor; only
    fingerprints at one anchor are compared.
    """
    value = F.col("fingerprint")
    halves = codes.select("fingerprint", F.posexplode(F.array(
        value.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(value, 32))).alias("side", "half"))
    placed = halves.withColumn("syndrome", _syndrome(F.col("half")))
    homes = placed.select("side", F.col("half").bitwiseXOR(_bit(F.col("syndrome"))).alias("anchor"),
                          value.alias("a"))
    copies = placed.select("side", F.explode(_anchors(F.col("half"), F.col("syndrome"))).alias("anchor"),
                           value.alias("b"))
    return (
        homes.join(copies, ["side", "anchor"])
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 3))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )


def near_duplicates(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked at 3 or fewer differing bits.

    ``component_id`` is the smallest doc_id that can be reached over links. Equal
    fingerprints are one node, so a large group of copies costs one row. Null, empty
    and blank texts have fingerprint 0 and are linked like any other.
    """
    marked = stored(fingerprints(documents, shingle), "fingerprints")
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = linked_groups(similar_fingerprints(nodes.select("fingerprint")))
    members = nodes.join(groups, nodes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    lowest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    found = members.join(lowest, "component").select("fingerprint", "component_id")
    return marked.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")
