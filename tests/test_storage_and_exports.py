"""Round trips, export decoding and the collection merge on made-up odd rows."""

import datetime as dt
import math
import os

import pyspark.sql.functions as F

from tests.fleet_case import document, outlook
from wearcast import schemas
from wearcast.plans import collections
from wearcast.sources import exports, tables


def ledger_row(rid, job, text):
    return (rid, job, "Pending", False, False, None if rid % 2 else 5,
            dt.datetime(2024, 5, 1, 2, 0, 0, 123456 * (rid % 2)), "damage-outlook", text, rid, text)


# Made-up export lines in the collection's extended JSON dialect.
LINES = [
    '{"_id": {"$oid": "aa01"}, "component_type_vehicle_id": {"$numberLong": "7"}, '
    '"damages_types": [1, null], "mileages": [1.5, {"$numberDouble": "NaN"}], '
    '"damages": {"1": {"damage": [0.1, null], "lower_damage": [0.0, null], '
    '"upper_damage": [0.2, null]}}, "created_at": {"$date": "2024-01-02T03:04:05.678Z"}, '
    '"updated_at": {"$date": {"$numberLong": "1704164645678"}}}',
    '{"_id": {"$oid": "aa02"}, "component_type_vehicle_id": 8, "damages_types": [2], "mileag',
    "",
    "[1, 2]",
]


def test_decoding_unwraps_values_and_quarantines_broken_lines(spark):
    raw = spark.createDataFrame(
        [(i + 1, dt.datetime(2024, 12, 1), line) for i, line in enumerate(LINES)],
        schemas.DAMAGE_EXPORTS)
    decoded = exports.decode_lines(raw)
    docs = exports.decoded_documents(decoded).collect()
    assert len(docs) == 1
    d = docs[0]
    assert d["_id"] == "aa01" and d.component_type_vehicle_id == 7
    assert d.damages_types == [1, None]
    assert d.mileages[0] == 1.5 and math.isnan(d.mileages[1])
    assert d.damages["1"].damage == [0.1, None]
    assert d.created_at == dt.datetime(2024, 1, 2, 3, 4, 5, 678000)
    assert d.updated_at == dt.datetime(2024, 1, 2, 3, 4, 5, 678000)
    assert sorted(r.line_id for r in exports.broken_lines(decoded).collect()) == [2, 3, 4]


def test_merge_prefers_newer_then_collection_then_latest_batch(spark):
    base = dt.datetime(2024, 1, 1)
    cols = [f.name for f in schemas.COMPONENT_DAMAGES.fields]

    def doc(i, upd, ctv):
        return (i, ctv, [1], [1.0], {"1": ([0.1], [0.0], [0.2])}, base, upd)

    coll = spark.createDataFrame([doc("a", base, 1), doc("b", base, 1), doc("c", None, 1)],
                                 schemas.COMPONENT_DAMAGES)
    exp = spark.createDataFrame(
        [(1, base, *doc("a", base + dt.timedelta(days=1), 2)),
         (2, base, *doc("b", base, 2)),
         (3, base, *doc("c", None, 2)), (4, base + dt.timedelta(days=1), *doc("c", None, 3)),
         (5, base, *doc("d", None, 4))],
        ["line_id", "exported_at", *cols])
    merged = {r["_id"]: r.component_type_vehicle_id
              for r in collections.merge_documents(coll, exp).collect()}
    assert merged == {"a": 2, "b": 1, "c": 1, "d": 4}
    again = collections.merge_documents(collections.merge_documents(coll, exp), exp)
    assert {r["_id"]: r.component_type_vehicle_id for r in again.collect()} == merged


def test_truncate_publishes_an_empty_version_with_the_schema(spark, workdir):
    from wearcast.sources.versions import publish_version, read_latest

    path = os.path.join(workdir, "coll")
    publish_version(spark.createDataFrame([document("d1", 1, [1], [0.0])],
                                          schemas.COMPONENT_DAMAGES), path)
    assert collections.truncate_documents_at(spark, path).first().removed == 1
    after = read_latest(spark, path)
    assert after.count() == 0 and after.schema == schemas.COMPONENT_DAMAGES
    assert collections.truncate_documents_at(spark, path).first().removed == 0
