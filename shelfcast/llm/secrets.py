"""Find secrets in every version of a text through a ledger of scanned contents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import stored
from shelfcast.session import table_exists


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, the version of the rule, and what must be left to count.

    ``value`` is a pattern for the part of a match before the secret itself; the rest
    needs ``least`` characters. Raise ``version`` when a rule changes, so that known
    contents are scanned again.
    """

    kind: str
    pattern: str
    version: int = 1
    value: str = ""
    least: int = 1


_NAMES = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

# Kinds in report order. Lengths stand in the pattern where a short match cannot hide a longer one.
RULES = (
    Rule("assign", _NAMES + r"[A-Za-z0-9+/_.=-]+", value="^" + _NAMES, least=12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)

_LEDGER = "blob binary, kind string, version int, spans array<struct<start:int,end:int>>"


def content_address(text: str) -> Column:
    """The SHA-256 under which the ledger knows the content of column ``text``; null text is empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _matches(text: Column, rule: Rule) -> Column:
    """(gap, size, keep) of every match in order: characters before it since the last, its own, and if it counts."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    enough = lambda m: F.length(F.regexp_replace(m, rule.value, "") if rule.value else m) >= rule.least
    return F.transform(found, lambda m, i: F.struct(
        F.get(gaps, i).alias("gap"), F.length(m).alias("size"), enough(m).alias("keep")))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in ``versions(path, text)``: one row (path, kind, start, end, blob) per finding.

    ``ledger`` is the folder of a Parquet table with one row per content and rule
    version scanned so far; it is created when missing. Each distinct text is
    addressed by its SHA-256, only pairs of content and rule version missing in the
    ledger are scanned, once however many paths hold the text, and their findings
    are appended. Findings are then joined back to all paths. Positions count
    characters from 0, end exclusive. A path may have many versions, each reported with
    its ``blob``, and may be null. Null text is empty; repeated rows report once.
    A scan that fails appends nothing; contents that two scans append at the same
    time are read once.
    """
    spark = versions.sparkSession
    versions = versions.select("path", F.coalesce("text", F.lit("")).alias("text"), content_address("text").alias("blob"))
    paths = stored(versions.select("path", "blob"), "blobs").distinct()
    wanted = F.explode(F.array(*[
        F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules]))
    pairs = paths.groupBy("blob").agg(F.min("path").alias("path")).withColumn("rule", wanted).select("blob", "path", "rule.*")
    if table_exists(spark, ledger):
        pairs = pairs.join(spark.read.schema(_LEDGER).parquet(ledger), ["blob", "kind", "version"], "left_anti")
    todo = stored(pairs.groupBy("blob", "path").agg(F.collect_set("kind").alias("kinds")), "unseen")
    found = F.filter(
        F.array(*[
            F.when(F.array_contains("kinds", r.kind) & F.col("text").rlike(r.pattern),
                   F.struct(F.lit(r.kind).alias("kind"), _matches(F.col("text"), r).alias("matches")))
            for r in rules
        ]),
        lambda f: f.isNotNull(),
    )
    so_far = Window.partitionBy("blob", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    spans = (
        versions.alias("v").join(todo.alias("t"), F.expr("v.blob = t.blob and v.path <=> t.path"))
        .select("t.blob", found.alias("found"))
        .select("blob", F.explode_outer("found").alias("f")).where("f is not null")
        .select("blob", "f.kind", F.posexplode("f.matches").alias("at", "m"))
        .dropDuplicates(["blob", "kind", "at"])
        .withColumn("end", F.sum(F.col("m.gap") + F.col("m.size")).over(so_far).cast("int"))
        .where("m.keep")
        .groupBy("blob", "kind").agg(F.collect_list(
            F.struct((F.col("end") - F.col("m.size")).alias("start"), F.col("end"))).alias("spans"))
    )
    versions_of = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.version)])
    (
        todo.select("blob", F.explode("kinds").alias("kind")).join(spans, ["blob", "kind"], "left")
        .select("blob", "kind", versions_of[F.col("kind")].alias("version"),
                F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"))
        .write.mode("append").parquet(ledger)
    )
    current = F.struct("kind", "version").isin([F.struct(F.lit(r.kind), F.lit(r.version)) for r in rules])
    findings = spark.read.schema(_LEDGER).parquet(ledger).where((F.size("spans") > 0) & current)
    return (
        paths.join(findings.groupBy("blob", "kind").agg(F.first("spans").alias("spans")), "blob")
        .select("path", "kind", F.explode("spans").alias("s"), "blob").select("path", "kind", "s.start", "s.end", "blob")
    )


def mask_spans(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every (start, end) span, sorted by start, replaced by ``mark``; overlapping spans count as one."""
    first = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    step = lambda acc, s: F.struct(
        F.when(s["start"] >= acc["at"], F.concat(
            acc["done"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark))
        ).otherwise(acc["done"]).alias("done"),
        F.greatest(acc["at"], s["end"]).alias("at"))
    return F.aggregate(spans, first, step, lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.length(text))))
