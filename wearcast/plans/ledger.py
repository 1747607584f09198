"""Analytics over the request ledger.

The ledger grows by about a million rows per unit of data and one owner can
hold a large share, so per-owner work is aggregated (combinable partial
aggregates) or salted, never gathered into a single window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.functions import temporal as TM
from wearcast.operators import ordering as O
from wearcast.operators import reshape as H
from wearcast.plans.tasks import settled_ledger
from wearcast.sources import tables


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "requests")


def ledger_rows_of_types(spark: SparkSession, root: str, types=(2, 5)) -> DataFrame:
    """Ledger rows of chosen damage types, flagging rows without a job id."""
    rows = ledger(spark, root).where(F.col("damage_type_id").isin(list(types)))
    return rows.select("request_id", "damage_type_id", F.col("job_id").isNull().alias("job_missing"))


# Owners whose estimate falls below this get an exact distinct count.
EXACT_BELOW = 200


def approx_distinct_series_per_user(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct series per owner, exact for small owners.

    A HyperLogLog sketch per owner is merged across partitions; owners whose
    estimate is small are recounted exactly from their distinct pairs, which
    are few by construction.
    """
    rows = ledger(spark, root).where(
        F.col("user_id").isNotNull() & F.col("damage_id").isNotNull()
        & F.col("damage_type_id").isNotNull()
    )
    pair = F.struct("damage_id", "damage_type_id")
    est = rows.groupBy("user_id").agg(
        F.approx_count_distinct(pair, rsd).alias("_est"), F.count(F.lit(1)).alias("submissions")
    )
    small = est.where(F.col("_est") < EXACT_BELOW).select("user_id")
    exact = (
        rows.join(small, "user_id", "left_semi")
        .select("user_id", "damage_id", "damage_type_id").distinct()
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("_exact"))
    )
    return est.join(exact, "user_id", "left").select(
        "user_id", F.coalesce("_exact", "_est").cast("bigint").alias("series"), "submissions"
    )


def user_submission_context(spark: SparkSession, root: str) -> DataFrame:
    """Each ledger row with its owner's total submissions and first submission."""
    rows = ledger(spark, root).where(F.col("user_id").isNotNull())
    per_user = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_submissions"), F.min("created_at").alias("user_first")
    )
    return rows.select("request_id", "user_id").join(per_user, "user_id").select(
        "request_id", "user_id", "user_submissions", "user_first",
        (F.lit(1.0) / F.col("user_submissions")).alias("share"),
    )


# The algorithms given their own column in the owner pivot.
PIVOT_ALGORITHMS = ["damage-outlook", "anomaly-scan", "remaining-life"]


def requests_pivot_user_algorithm(spark: SparkSession, root: str) -> DataFrame:
    """Submissions per owner and algorithm, zero-filled, with an ``All`` row."""
    rows = ledger(spark, root).where(F.col("user_id").isNotNull())
    algo = F.col("algorithm")
    counts = [F.count_if(algo == a).alias(a.replace("-", "_")) for a in PIVOT_ALGORITHMS]
    counts.append(F.count_if(~algo.isin(PIVOT_ALGORITHMS) | algo.isNull()).alias("other"))
    counts.append(F.count(F.lit(1)).alias("total"))
    rolled = rows.rollup("user_id").agg(*counts, F.grouping("user_id").alias("_g"))
    user = F.when(F.col("_g") == 1, F.lit("All")).otherwise(F.col("user_id").cast("string"))
    return rolled.select(user.alias("user"), *[c.replace("-", "_") for c in PIVOT_ALGORITHMS],
                         "other", "total")


def status_by_algorithm_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Settled job status against algorithm: counts and shares of all ledger rows."""
    settled = settled_ledger(spark, root)
    counts = settled.groupBy("status", "algorithm").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.withColumn("share", F.col("n") / F.lit(float(total)) if total else F.lit(None))


def weekly_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Submissions and distinct owners per week ending Sunday, empty weeks included."""
    rows = ledger(spark, root).withColumn("week_end", TM.week_ending_sunday(F.col("created_at")))
    counts = rows.groupBy("week_end").agg(
        F.count(F.lit(1)).alias("submissions"), F.count_distinct("user_id").alias("users")
    )
    span = counts.agg(F.min("week_end").alias("a"), F.max("week_end").alias("b"))
    grid = span.where(F.col("a").isNotNull()).select(
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 7 DAYS"))).alias("week_end")
    )
    return grid.join(counts, "week_end", "left").fillna(0, subset=["submissions", "users"])


def dense_series_codes(spark: SparkSession, root: str) -> DataFrame:
    """Dense codes of the ledger's distinct series in sorted order; -1 without a key."""
    rows = ledger(spark, root).select("request_id", "damage_id", "damage_type_id")
    return H.dense_codes(rows, ["damage_id", "damage_type_id"]).select("request_id", "code")


def submission_sequence(spark: SparkSession, root: str) -> DataFrame:
    """0-based order of each series' submissions by time, then request id."""
    rows = ledger(spark, root).where(
        F.col("damage_id").isNotNull() & F.col("damage_type_id").isNotNull()
    )
    w = Window.partitionBy("damage_id", "damage_type_id").orderBy("created_at", "request_id")
    return rows.select("request_id", "damage_id", "damage_type_id",
                       (F.row_number().over(w) - 1).cast("bigint").alias("seq"))


DAY_MICROS = 86_400_000_000


def trailing_day_counts(rows: DataFrame, chunk_days: int = 1) -> DataFrame:
    """Per row, the owner's rows in (t - 24h, t] up to it in (time, id) order.

    Rows are cut into owner-and-period chunks so a busy owner is spread over
    many window partitions; the last day of every chunk is copied into the
    next one so each row still sees its whole trailing day.
    """
    chunk_us = chunk_days * DAY_MICROS
    m = TM.micros_since_epoch(F.col("created_at"))
    keyed = rows.select("request_id", "user_id", "created_at", m.alias("_m"),
                        F.floor(m / F.lit(chunk_us)).cast("bigint").alias("_c"))
    own = keyed.withColumn("_carry", F.lit(False))
    carried = keyed.where(F.pmod(F.col("_m"), F.lit(chunk_us)) >= chunk_us - DAY_MICROS).select(
        "request_id", "user_id", "created_at", "_m", (F.col("_c") + 1).alias("_c"),
        F.lit(True).alias("_carry"),
    )
    both = own.unionByName(carried)
    w = Window.partitionBy("user_id", "_c").orderBy("_m", "request_id")
    older = Window.partitionBy("user_id", "_c").orderBy("_m").rangeBetween(
        Window.unboundedPreceding, -DAY_MICROS
    )
    counted = both.select(
        "request_id", "user_id", "_carry",
        (F.row_number().over(w) - F.count(F.lit(1)).over(older)).alias("n_24h"),
    )
    return counted.where(~F.col("_carry")).drop("_carry")


def rolling_submissions_24h(spark: SparkSession, root: str) -> DataFrame:
    """For each ledger row, its owner's submissions in the 24 hours up to it."""
    rows = ledger(spark, root).where(F.col("user_id").isNotNull())
    return trailing_day_counts(rows).select("request_id", "user_id", F.col("n_24h").cast("bigint"))


def latest_requests_per_user(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` most recent ledger rows of every owner."""
    rows = ledger(spark, root).where(F.col("user_id").isNotNull()).select(
        "request_id", "user_id", "created_at"
    )
    return O.last_rows_per_group(rows, ["user_id"], ["created_at", "request_id"], n,
                                 salt_col="request_id")


def daily_grid_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Daily submissions per owner on every date between their first and last."""
    rows = ledger(spark, root).where(F.col("user_id").isNotNull()).withColumn(
        "day", F.to_date("created_at")
    )
    counts = rows.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("submissions"))
    spans = counts.groupBy("user_id").agg(F.min("day").alias("a"), F.max("day").alias("b"))
    grid = spans.select("user_id", F.explode(F.sequence("a", "b")).alias("day"))
    return grid.join(counts, ["user_id", "day"], "left").fillna(0, subset=["submissions"])


def night_submissions(spark: SparkSession, root: str, start: str = "02:00:00",
                      end: str = "04:00:00") -> DataFrame:
    """Ledger rows written between ``start`` and ``end`` (inclusive, to the microsecond)."""
    t = TM.time_of_day_text(F.col("created_at"))
    lo, hi = f"{start}.000000", f"{end}.000000"
    return ledger(spark, root).where((t >= lo) & (t <= hi)).select("request_id", "created_at")


def localize_ledger_times(spark: SparkSession, root: str, zone: str = "Europe/Berlin") -> DataFrame:
    """Ledger times (UTC wall time) shown as the wall time of ``zone``."""
    rows = ledger(spark, root)
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("created_at"))
    return rows.select("request_id", "created_at", local.cast("timestamp_ntz").alias("created_local"))


def damage_id_sides(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct damage id with flags for the history and the ledger.

    One aggregation over the union of both id lists answers union,
    intersection and difference with a single shuffle.
    """
    hist = tables.read_table(spark, root, "damage_outlooks").select(
        "damage_id", F.lit(1).alias("h"), F.lit(0).alias("l")
    )
    led = ledger(spark, root).select("damage_id", F.lit(0).alias("h"), F.lit(1).alias("l"))
    both = hist.unionByName(led).where(F.col("damage_id").isNotNull())
    return both.groupBy("damage_id").agg(F.max("h").alias("in_history"), F.max("l").alias("in_ledger"))


def damage_ids_union(spark: SparkSession, root: str) -> DataFrame:
    """Documents named in the history or the ledger."""
    return damage_id_sides(spark, root).select("damage_id")


def damage_ids_intersect(spark: SparkSession, root: str) -> DataFrame:
    """Documents named in both the history and the ledger."""
    s = damage_id_sides(spark, root)
    return s.where((F.col("in_history") == 1) & (F.col("in_ledger") == 1)).select("damage_id")


def damage_ids_difference(spark: SparkSession, root: str) -> DataFrame:
    """Documents named on one side only, labelled with that side."""
    s = damage_id_sides(spark, root).where(F.col("in_history") + F.col("in_ledger") == 1)
    side = F.when(F.col("in_history") == 1, "history_only").otherwise("ledger_only")
    return s.select("damage_id", side.alias("side"))




# ------------------------------------------------------------ reference SQL

LEDGER_ROWS_OF_TYPES_SQL = """
SELECT request_id, damage_type_id, job_id IS NULL AS job_missing
FROM requests WHERE damage_type_id IN (2, 5)
"""

USER_SUBMISSION_CONTEXT_SQL = """
SELECT request_id, user_id,
       count(*) OVER (PARTITION BY user_id) AS user_submissions,
       min(created_at) OVER (PARTITION BY user_id) AS user_first,
       1.0 / count(*) OVER (PARTITION BY user_id) AS share
FROM requests WHERE user_id IS NOT NULL
"""

REQUESTS_PIVOT_USER_ALGORITHM_SQL = """
WITH r AS (SELECT * FROM requests WHERE user_id IS NOT NULL),
per AS (
  SELECT CAST(user_id AS VARCHAR) AS "user",
         count(*) FILTER (WHERE algorithm = 'damage-outlook') AS damage_outlook,
         count(*) FILTER (WHERE algorithm = 'anomaly-scan') AS anomaly_scan,
         count(*) FILTER (WHERE algorithm = 'remaining-life') AS remaining_life,
         count(*) FILTER (WHERE algorithm IS NULL OR algorithm NOT IN
                          ('damage-outlook', 'anomaly-scan', 'remaining-life')) AS other,
         count(*) AS total
  FROM r GROUP BY user_id)
SELECT * FROM per
UNION ALL
SELECT 'All', sum(damage_outlook), sum(anomaly_scan), sum(remaining_life), sum(other), sum(total)
FROM per
"""

WEEKLY_SUBMISSIONS_SQL = """
WITH w AS (
  SELECT CAST(CAST(created_at AS DATE) + CAST((7 - isodow(created_at)) % 7 AS INTEGER) AS TIMESTAMP)
           AS week_end, user_id
  FROM requests),
c AS (SELECT week_end, count(*) AS submissions, count(DISTINCT user_id) AS users
      FROM w GROUP BY week_end),
g AS (SELECT unnest(generate_series((SELECT min(week_end) FROM c), (SELECT max(week_end) FROM c),
                                    INTERVAL 7 DAY)) AS week_end)
SELECT g.week_end, coalesce(c.submissions, 0) AS submissions, coalesce(c.users, 0) AS users
FROM g LEFT JOIN c ON g.week_end = c.week_end
"""

DENSE_SERIES_CODES_SQL = """
WITH k AS (
  SELECT damage_id, damage_type_id,
         dense_rank() OVER (ORDER BY damage_id COLLATE "binary", damage_type_id) - 1 AS code
  FROM (SELECT DISTINCT damage_id, damage_type_id FROM requests
        WHERE damage_id IS NOT NULL AND damage_type_id IS NOT NULL))
SELECT r.request_id, coalesce(k.code, -1) AS code
FROM requests r LEFT JOIN k ON r.damage_id = k.damage_id AND r.damage_type_id = k.damage_type_id
"""

SUBMISSION_SEQUENCE_SQL = """
SELECT request_id, damage_id, damage_type_id,
       row_number() OVER (PARTITION BY damage_id, damage_type_id
                          ORDER BY created_at, request_id) - 1 AS seq
FROM requests WHERE damage_id IS NOT NULL AND damage_type_id IS NOT NULL
"""

ROLLING_SUBMISSIONS_24H_SQL = """
SELECT a.request_id, a.user_id, count(*) AS n_24h
FROM requests a JOIN requests b
  ON a.user_id = b.user_id
 AND b.created_at > a.created_at - INTERVAL 24 HOUR
 AND (b.created_at < a.created_at OR (b.created_at = a.created_at AND b.request_id <= a.request_id))
WHERE a.user_id IS NOT NULL
GROUP BY a.request_id, a.user_id
"""

LATEST_REQUESTS_PER_USER_SQL = """
SELECT request_id, user_id, created_at FROM (
  SELECT request_id, user_id, created_at,
         row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, request_id DESC) AS rn
  FROM requests WHERE user_id IS NOT NULL)
WHERE rn <= 3
"""

DAILY_GRID_PER_USER_SQL = """
WITH c AS (SELECT user_id, CAST(created_at AS DATE) AS day, count(*) AS submissions
           FROM requests WHERE user_id IS NOT NULL GROUP BY ALL),
s AS (SELECT user_id, min(day) AS a, max(day) AS b FROM c GROUP BY user_id),
g AS (SELECT user_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT g.user_id, g.day, coalesce(c.submissions, 0) AS submissions
FROM g LEFT JOIN c ON g.user_id = c.user_id AND g.day = c.day
"""

NIGHT_SUBMISSIONS_SQL = """
SELECT request_id, created_at FROM requests
WHERE CAST(created_at AS TIME) BETWEEN TIME '02:00:00' AND TIME '04:00:00'
"""

DAMAGE_IDS_UNION_SQL = """
SELECT damage_id FROM damage_outlooks WHERE damage_id IS NOT NULL
UNION
SELECT damage_id FROM requests WHERE damage_id IS NOT NULL
"""

DAMAGE_IDS_INTERSECT_SQL = """
SELECT damage_id FROM damage_outlooks WHERE damage_id IS NOT NULL
INTERSECT
SELECT damage_id FROM requests WHERE damage_id IS NOT NULL
"""

DAMAGE_IDS_DIFFERENCE_SQL = """
(SELECT damage_id, 'history_only' AS side FROM (
   SELECT damage_id FROM damage_outlooks WHERE damage_id IS NOT NULL
   EXCEPT SELECT damage_id FROM requests))
UNION ALL
(SELECT damage_id, 'ledger_only' AS side FROM (
   SELECT damage_id FROM requests WHERE damage_id IS NOT NULL
   EXCEPT SELECT damage_id FROM damage_outlooks))
"""

APPROX_DISTINCT_SERIES_PER_USER_EXACT_SQL = """
SELECT user_id, count(DISTINCT (damage_id, damage_type_id)) AS series, count(*) AS submissions
FROM requests
WHERE user_id IS NOT NULL AND damage_id IS NOT NULL AND damage_type_id IS NOT NULL
GROUP BY user_id
"""


def job_due_dates(spark: SparkSession, root: str, working_days: int = 2) -> DataFrame:
    """Calendar anchors of each submission: reply due date, month end, next Monday, quarter."""
    rows = ledger(spark, root).select("request_id", "created_at")
    day = F.to_date("created_at")
    return rows.select(
        "request_id", "created_at",
        TM.add_weekdays(day, working_days).alias("reply_due"),
        F.last_day(day).alias("month_end"),
        F.next_day(day, "Mon").alias("next_monday"),
        F.date_trunc("quarter", "created_at").cast("date").alias("quarter_start"),
    )

LOCALIZE_LEDGER_TIMES_SQL = """
SELECT request_id, created_at,
       CAST(timezone('Europe/Berlin', created_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS created_local
FROM requests
"""

JOB_DUE_DATES_SQL = """
WITH d AS (SELECT request_id, created_at, CAST(created_at AS DATE) AS day FROM requests),
r AS (SELECT *, CASE isodow(day) WHEN 6 THEN day + 2 WHEN 7 THEN day + 1 ELSE day END AS rolled
      FROM d)
SELECT request_id, created_at,
       CAST(rolled + CAST(CASE WHEN isodow(rolled) - 1 + 2 >= 5 THEN 4 ELSE 2 END AS INTEGER) AS DATE)
         AS reply_due,
       last_day(day) AS month_end,
       CAST(day + CAST(8 - isodow(day) AS INTEGER) AS DATE) AS next_monday,
       CAST(date_trunc('quarter', day) AS DATE) AS quarter_start
FROM r
"""
