"""Secret scans over an incremental ledger of text versions.

Every version of a text is addressed by its SHA-256 digest. The ledger holds,
per digest, which rule versions have scanned it and what they found, so a run
scans only the (digest, rule version) pairs it has not seen, each once however
many paths share the text. Findings are then joined back to all paths.

A finding is a span of code points, ``start`` included and ``end`` excluded.
Matches of one rule are leftmost and do not overlap; those whose secret part is
too short are dropped.

Defined cases: a null text counts as empty; a null path keeps its row; repeated
rows come back one by one; an empty table gives an empty result; columns other
than path and text are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wearcast.llm.texts import read_corpus
from wearcast.session import checkpoint_root, scratch_folder
from wearcast.sources.versions import path_exists


class Rule(NamedTuple):
    """``group`` is the part of a match that must have ``least`` characters (0: the whole match)."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int

    @property
    def label(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", 1, r"[0-9a-f]{32,}", 0, 32),
)
# Credentials with a fixed shape of their own.
FORMAT_RULES = (
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("signed_token", 1, r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 32),
    Rule("url_login", 2, r"://[^\s/:@]++:([^\s/:@]++)@", 1, 3),
)
RULES = BASE_RULES + FORMAT_RULES

LEDGER_SCHEMA = ("blob string, scanned array<string>, "
                 "findings array<struct<start:int,place:int,end:int,kind:string>>")


def address(docs: DataFrame, path: str, text: str) -> DataFrame:
    """Paths with the digest of their text, and the text."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(path).alias("path"), F.sha2(body, 256).alias("blob"), body.alias("body"))


def hits(rule: Rule, place: int) -> Column:
    """Matches of one rule in ``body`` with the length of the gap before each."""
    whole = F.regexp_extract_all("body", F.lit(rule.pattern), F.lit(0))
    parts = F.regexp_extract_all("body", F.lit(rule.pattern), F.lit(rule.group))
    found = F.arrays_zip(whole.alias("whole"), parts.alias("part"), F.split("body", rule.pattern, -1).alias("gap"))
    return F.when(F.regexp_like("body", F.lit(rule.pattern)), F.transform(
        F.filter(found, lambda m: m["whole"].isNotNull()),
        lambda m, i: F.struct(
            F.lit(place).alias("place"), i.alias("nth"), F.length(m["gap"]).alias("gap"),
            F.length(m["whole"]).alias("size"), (F.length(m["part"]) >= rule.least).alias("valid"))))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules=RULES) -> DataFrame:
    """New ledger rows for the texts in ``versions`` that some rule version has not scanned yet.

    ``versions`` has columns ``path``, ``blob`` and ``body`` (see :func:`address`).
    """
    spark = versions.sparkSession
    checkpoint_root(spark)
    labels = F.array(*[F.lit(r.label) for r in rules])
    blobs = versions.select("blob", "body")
    if ledger is None:
        unseen = blobs.withColumn("missing", labels)
    else:
        seen = ledger.select("blob", F.explode("scanned").alias("label")).groupBy("blob").agg(
            F.collect_set("label").alias("seen"))
        unseen = blobs.join(seen, "blob", "left").withColumn(
            "missing", F.array_except(labels, F.coalesce("seen", F.array().cast("array<string>")))
        ).where(F.size("missing") > 0).drop("seen")
    none = F.array().cast("array<struct<place:int,nth:int,gap:int,size:int,valid:boolean>>")
    scanned = unseen.dropDuplicates(["blob"]).select("blob", "missing", F.concat(*[
        F.coalesce(F.when(F.array_contains("missing", r.label), hits(r, i)), none)
        for i, r in enumerate(rules)]).alias("hits")).checkpoint()
    so_far = Window.partitionBy("blob", "place").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    spans = (
        scanned.select("blob", F.inline("hits"))
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int"))
        .where("valid")
        .groupBy("blob").agg(F.sort_array(F.collect_list(F.struct(
            (F.col("end") - F.col("size")).alias("start"), "place", "end",
            F.element_at(F.array(*[F.lit(r.kind) for r in rules]), F.col("place") + 1).alias("kind")))).alias("findings"))
    )
    return scanned.select("blob", F.col("missing").alias("scanned")).join(spans, "blob", "left").withColumn(
        "findings", F.coalesce("findings", F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")))


def update_ledger(versions: DataFrame, table_dir: str, rules=RULES) -> DataFrame:
    """Scan what the ledger in ``table_dir`` has not seen, add it, and return the whole ledger.

    New rows are appended, so a later run reads old findings and scans only new
    texts and new rule versions. An interrupted run leaves nothing half done.
    """
    spark = versions.sparkSession
    known = spark.read.schema(LEDGER_SCHEMA).parquet(table_dir) if path_exists(spark, table_dir) else None
    scan_unseen(versions, known, rules).write.mode("append").parquet(table_dir)
    return spark.read.schema(LEDGER_SCHEMA).parquet(table_dir)


def findings_by_path(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every path with all findings of its text, in order of start, then rule."""
    merged = ledger.groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list("findings"))).alias("findings"))
    return versions.select("path", "blob").join(merged, "blob", "left")


def as_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_secrets(spark: SparkSession, root: str, ledger_dir: str | None = None) -> DataFrame:
    """Secrets in every document: counts, a digest of the base findings, and all spans.

    With a lasting ``ledger_dir``, only documents new to it are scanned.
    """
    versions = address(read_corpus(spark, root, "documents"), "doc_id", "text")
    found = findings_by_path(versions, update_ledger(versions, ledger_dir or scratch_folder(spark, "secret-ledger")))
    of = lambda *kinds: F.filter("findings", lambda s: s["kind"].isin(*kinds))
    return found.select(
        F.col("path").alias("doc_id"),
        *[F.size(of(r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(as_text(of(*[r.kind for r in BASE_RULES])), 256).alias("base_sha256"),
        as_text(F.col("findings")).alias("spans"),
    )
