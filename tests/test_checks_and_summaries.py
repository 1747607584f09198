"""Users' checks that fail, and turnaround from stored summaries."""

import datetime as dt
from bisect import bisect_left, bisect_right

from tests.compare import data_root
from tests.fleet_case import document, write_fleet
from wearcast.plans import checks, tasks, turnaround


def test_a_failing_check_is_reported_with_its_series(spark, workdir):
    root = write_fleet(spark, workdir, documents=[document("a", 11, [1, 2], [0.0, 9.0, 5.0]), document("b", 12, [1], [1.0])])

    def every_other(readings):
        return readings["pos"][::2]

    def breaks_on_short_series(readings):
        yield 1
        readings["mileage"][2]
        readings["damage"] = None

    found = checks.run_custom_checks(spark, root, {"every_other": every_other, "short": breaks_on_short_series}).collect()
    assert sorted((r.damage_id, r.damage_type_id, r.check_name, r.pos or 0, r.failed) for r in found) == [
        ("a", t, *rest) for t in (1, 2) for rest in (
            ("distance_falls", 3, False), ("every_other", 1, False), ("every_other", 3, False), ("short", 1, False))
    ] + [("b", 1, "every_other", 1, False), ("b", 1, "short", 0, True)]


def test_months_from_daily_summaries(spark):
    jobs = tasks.finished_jobs(spark, data_root("sf0.01")).collect()
    months = {}
    for job in jobs:
        months.setdefault(job.finished.date().replace(day=1), []).append((job.finished - job.submitted) / dt.timedelta(seconds=1))
    found = turnaround.turnaround_rollup(spark, data_root("sf0.01")).collect()
    assert {r.month: r.jobs for r in found} == {m: len(times) for m, times in months.items()}
    for row in found:
        times = sorted(months[row.month])
        assert abs(row.mean_seconds - sum(times) / len(times)) < 1e-6 * max(1, abs(row.mean_seconds))
        for name, q in turnaround.QUANTILES.items():
            assert bisect_left(times, row[name]) - 0.02 * len(times) - 1 <= q * len(times) <= bisect_right(times, row[name]) + 0.02 * len(times) + 1


def test_summaries_add_up_however_they_are_split(spark):
    jobs = tasks.finished_jobs(spark, data_root("sf0.001"))
    parts = [turnaround.daily_summaries(jobs.where(f"pmod(hash(job_id), 3) = {i}")) for i in range(3)]
    split = turnaround.add_up(parts[2].unionByName(parts[0]).unionByName(parts[1]))
    whole = turnaround.add_up(turnaround.daily_summaries(jobs))
    figures = lambda rows: {r.month: (r.jobs, r.mean_seconds) for r in rows.collect()}
    assert figures(split) == figures(whole)
