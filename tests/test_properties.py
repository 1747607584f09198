"""End-to-end properties of the pipeline."""

import os

import pyspark.sql.functions as F

from tests.fleet_case import HAND_OUTLOOKS, write_fleet
from wearcast import schemas
from wearcast.plans import projections, scoring, series_stats
from wearcast.sources import tables


def test_second_run_after_storing_projections_finds_nothing_due(spark, workdir):
    root = write_fleet(spark, workdir)
    run = scoring.projection_run(spark, root, run_time="2020-03-01 02:00:00")
    assert run.count() == 3
    # The projections of the run become history rows, as callbacks would store them.
    new_rows = run.select(
        F.concat(F.lit("new-"), F.col("job_id")).alias("_id"), "damage_id", "damage_type_id",
        "update_date_at",
        F.struct(F.col("results_mileage").alias("mileage"),
                 F.col("results_damage").alias("damage")).alias("results"),
    ).collect()
    history = HAND_OUTLOOKS + [tuple(r) for r in new_rows]
    root2 = write_fleet(spark, os.path.join(workdir, "after"), outlooks=history)
    assert projections.due_projections(spark, root2, history="latest").count() == 0
    # Under "all" every stored projection counts on its own: the older
    # projections of (d4, 1) and (d1, 1) still pass, the new ones do not.
    rows = projections.due_projections(spark, root2, history="all").collect()
    assert sorted((r.damage_id, r.damage_type_id, r.first_mileage) for r in rows) == [
        ("d1", 1, 1999.0), ("d4", 1, 500.0)]


def test_repartitioning_changes_no_result(spark, data_dir, workdir):
    root = os.path.join(data_dir, "sf0.001")
    copy = os.path.join(workdir, "copy")
    for name in schemas.TABLES:
        tables.read_table(spark, root, name).repartition(7).write.parquet(
            os.path.join(copy, f"{name}.parquet"))
    for job in (projections.due_projections, series_stats.mileage_quantiles_by_type,
                series_stats.rank_components_by_damage):
        a, b = job(spark, root), job(spark, copy)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
