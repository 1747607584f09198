"""Alarms for jobs without an answer, with files in any order and a restart in between."""

import datetime as dt
import random
import time

from pyspark.sql import functions as F

from tests.fleet_case import ts
from wearcast import schemas
from wearcast.streaming import unanswered


def request(job, at):
    return (None, job, "Pending", False, False, 5, ts(at), "damage-outlook", None, None, None)


def callback(job, at, status="Finished"):
    row = dict.fromkeys(schemas.TASK_EVENTS.names)
    return tuple((row | {"job_id": job, "status": status, "event_time": ts(at), "received_at": ts(at)}).values())


def alarms(spark, out):
    return {r.job_id: r.answered_at for r in unanswered.unanswered_jobs(spark, out).collect()}


def test_alarms_are_raised_changed_and_withdrawn(spark, workdir):
    out, day = f"{workdir}/out", "2024-05-01 "

    def arrive(requests=(), events=()):
        for rows, schema, name in ((requests, schemas.REQUESTS, "requests"), (events, schemas.TASK_EVENTS, "events")):
            spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(f"{workdir}/{name}")
        unanswered.run_unanswered_stream(spark, f"{workdir}/requests", f"{workdir}/events", out, files_per_batch=1)

    arrive([request("answered", day + "08:00"), request("silent", day + "08:00"), request("new", day + "09:30"), request(None, day + "09:59")],
           [callback("answered", day + "09:00"), callback("silent", day + "08:30", "In Progress"), callback("stranger", day + "08:30")])
    assert alarms(spark, out) == {}
    # Time moves on by other jobs' rows alone: a timer raises the alarm. One deadline is reached to the second.
    arrive([request(None, day + "10:00")])
    assert alarms(spark, out) == {"silent": None}
    arrive(events=[callback("other", day + "15:00")])
    assert alarms(spark, out) == {"silent": None, "new": None}
    # Callbacks that arrive late: one shows an answer in time, one an answer that came too late.
    arrive(events=[callback("silent", day + "09:59"), callback("new", day + "12:00")])
    assert alarms(spark, out) == {"new": ts(day + "12:00")}
    # An earlier submission of an answered job arrives last.
    arrive([request("answered", day + "06:00"), request("stranger", day + "08:00")])
    assert alarms(spark, out) == {"new": ts(day + "12:00"), "answered": ts(day + "09:00")}


def test_any_order_of_arrival_gives_the_same_alarms(spark, workdir):
    rng = random.Random(4)
    at = lambda: str(dt.datetime(2024, 5, 1) + dt.timedelta(minutes=rng.randrange(60 * 48)))
    requests = [request(f"j{rng.randrange(60)}", at()) for _ in range(90)]
    events = [callback(f"j{rng.randrange(60)}", at(), rng.choice(["Finished", "Pending"])) for _ in range(70)]
    latest = max([r[6] for r in requests] + [e[schemas.TASK_EVENTS.names.index("event_time")] for e in events])
    finished = [dict(zip(schemas.TASK_EVENTS.names, e)) for e in events]
    expected = {}
    for job in {r[1] for r in requests}:
        deadline = min(r[6] for r in requests if r[1] == job) + dt.timedelta(hours=2)
        answer = min((e["event_time"] for e in finished if e["job_id"] == job and e["status"] == "Finished"), default=None)
        if deadline <= latest and (answer is None or answer > deadline):
            expected[job] = answer
    rng.shuffle(requests)
    for part in range(3):
        spark.createDataFrame(requests[part::3], schemas.REQUESTS).coalesce(1).write.mode("append").parquet(f"{workdir}/requests")
        spark.createDataFrame(events[part::3], schemas.TASK_EVENTS).coalesce(1).write.mode("append").parquet(f"{workdir}/events")
    unanswered.run_unanswered_stream(spark, f"{workdir}/requests", f"{workdir}/events", f"{workdir}/out", files_per_batch=1)
    assert alarms(spark, f"{workdir}/out") == expected


def test_a_large_ledger_is_followed_in_time(spark, workdir):
    jobs = 100_000
    ledger = spark.range(jobs).select(F.concat(F.lit("j"), "id").alias("job_id"), F.lit(ts("2024-05-01 08:00")).alias("created_at"))
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.REQUESTS if f.name not in ledger.columns]
    ledger.select("*", *missing).write.parquet(f"{workdir}/requests")
    spark.createDataFrame([callback("j1", "2024-05-01 09:00"), callback("j2", "2024-05-01 11:00")], schemas.TASK_EVENTS).write.parquet(
        f"{workdir}/events")
    start = time.monotonic()
    unanswered.run_unanswered_stream(spark, f"{workdir}/requests", f"{workdir}/events", f"{workdir}/out")
    assert unanswered.unanswered_jobs(spark, f"{workdir}/out").count() == jobs - 1
    assert time.monotonic() - start < 45
