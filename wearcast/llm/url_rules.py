"""URL filters as a sort-merge range join.

A host written label by label from the right (``com.example.www.``) turns a
rule for a host and all its subdomains into a prefix, and thus into one
interval of the sort order. Rules and URLs are sorted together and swept once:
a rule is put on a stack where its interval begins and taken off where it
ends, so the stack always holds just the nested rules that cover the host at
hand. Of those whose path the URL's path starts with, the longest rule (host and
path together) decides; of equally long ones, that with the longer host.

URLs are dealt to ``slices`` by a hash of their row, each with its own copy of
the rules, so that a host with most of the URLs is spread evenly. A task holds
the stack alone, however long the rule list is.

Defined cases: a null URL, or one without ``://``, has an empty host and path
and only meets rules for every host; of two rules for the same prefix ``block``
wins; repeated rows are judged one by one; empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearcast.llm.texts import read_corpus

# verdict, host, path
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
OTHERWISE = "allow"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_key(host: Column) -> Column:
    """Labels from the right, each with a dot behind it; empty for an empty host."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # An entry of the stack: key, verdicts by path, path lengths from long to short.
    stack: list[tuple[str, dict[str, tuple[str, str]], list[int]]] = []
    at_slice = None

    def decide(path: str) -> tuple[str | None, str | None]:
        best, most = (None, None), -1
        for _, verdicts, lengths in stack:
            for n in lengths:
                if n <= len(path) and path[:n] in verdicts:
                    found = verdicts[path[:n]]
                    if len(found[0]) >= most:
                        best, most = found, len(found[0])
                    break
        return best

    for batch in batches:
        urls, rules, verdicts = [], [], []
        columns = (batch.column(name).to_pylist() for name in ("slice", "key", "path", "rule", "verdict"))
        for number, key, path, rule, verdict in zip(*columns):
            if number != at_slice:
                stack, at_slice = [], number
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            urls.append(rule is None)
            if rule is None:
                rule, verdict = decide(path)
                rules.append(rule)
                verdicts.append(verdict)
                continue
            if not stack or stack[-1][0] != key:
                stack.append((key, {}, []))
            _, known, lengths = stack[-1]
            if known.get(path, ("", ""))[1] != "block":
                known[path] = (rule, verdict)
            if len(path) not in lengths:
                lengths.append(len(path))
                lengths.sort(reverse=True)
        kept = pa.Table.from_batches([batch]).filter(pa.array(urls, pa.bool_())).select(["row", "host", "path"])
        yield from (kept.append_column("rule", pa.array(rules, pa.string()))
                    .append_column("verdict", pa.array(verdicts, pa.string())).combine_chunks().to_batches())


def judge_urls(urls: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               otherwise: str = OTHERWISE, slices: int | None = None) -> DataFrame:
    """Host, path, deciding rule and verdict per URL; ``rules`` has columns verdict, host and path."""
    slices = slices or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = lambda n: F.coalesce(F.regexp_extract(url, PARTS, n), F.lit(""))
    located = urls.select(F.col(key).alias("row"), F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path"))
    nothing = F.lit(None).cast("string")
    asked = located.select(
        F.pmod(F.xxhash64("row", "host", "path"), F.lit(slices)).cast("int").alias("slice"),
        host_key(F.col("host")).alias("key"), F.lit(1).alias("turn"), "row", "host", "path",
        nothing.alias("rule"), nothing.alias("verdict"))
    host = F.translate(F.coalesce("host", F.lit("")), UPPER, LOWER)
    told = rules.select(
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), host_key(host).alias("key"),
        F.lit(0).alias("turn"), F.lit(None).cast(located.schema["row"].dataType).alias("row"), host.alias("host"),
        F.coalesce("path", F.lit("")).alias("path"), F.concat(host, F.coalesce("path", F.lit(""))).alias("rule"), "verdict")
    texts = [T.StructField(name, T.StringType()) for name in ("host", "path", "rule", "verdict")]
    schema = T.StructType([located.schema["row"], *texts])
    swept = (asked.unionByName(told).repartition(slices, "slice")
             .sortWithinPartitions("slice", "key", "turn").mapInArrow(_sweep, schema))
    return swept.select(F.col("row").alias(key), "host", "path", "rule",
                        F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL may be used."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(read_corpus(spark, root, "pages"), rules)
