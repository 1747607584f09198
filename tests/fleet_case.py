"""A small, made-up fleet written as Parquet tables for hand-checked tests."""

from __future__ import annotations

import datetime as dt
import os

from wearcast import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def vehicle(vid, user, updated, slug=None):
    return (vid, slug or f"veh-{vid}", "Brand", "Model", 2020, f"VIN{vid}", user, "diesel", 1000.0,
            ts("2019-01-01 00:00:00"), ts(updated) if updated else None)


def component(cid, vid, ctype=1):
    return (cid, ctype, vid, ts("2019-06-01 00:00:00"), None, f"SN{cid}")


def document(doc_id, ctv, types, mileages, damages=None):
    if damages is None:
        damages = {
            str(t): ([m * t / 10000 for m in mileages], [m * t / 10000 - 1 for m in mileages],
                     [m * t / 10000 + 1 for m in mileages])
            for t in types or [] if t is not None
        }
    return (doc_id, ctv, types, mileages, damages, ts("2019-06-01 00:00:00"),
            ts("2020-01-01 00:00:00"))


def outlook(oid, doc_id, t, mileage, stamp):
    return (oid, doc_id, t, stamp, (mileage, [0.0] * len(mileage)) if mileage is not None else None)


HAND_VEHICLES = [
    vehicle(1, 5, "2020-02-10 12:00:00"),
    vehicle(2, 5, "2020-02-01 08:00:00"),
    vehicle(3, 7, "2020-02-12 09:30:00"),
    vehicle(4, 5, "2020-02-15 00:00:00"),
]
HAND_COMPONENTS = [component(11, 1), component(12, 1), component(21, 2), component(31, 3)]
HAND_DOCUMENTS = [
    document("d1", 11, [1, 2], [0.0, 1500.0, 3000.0]),
    document("d2", 12, [1], [0.0, 1200.0, 900.0]),
    document("d3", 21, [1, 2], [0.0, 5000.0]),
    document("d4", 31, [1], [0.0, 4000.0]),
    document("d5", 99, [1], [0.0, 8000.0]),
]
HAND_OUTLOOKS = [
    outlook("o1", "d1", 1, [1999.0, 9000.0], '"2020-02-01 00:00:00"'),
    outlook("o2", "d1", 2, [2000.0, 9000.0], '"2020-02-01 00:00:00"'),
    outlook("o3", "d3", 1, [1000.0, 9000.0], '"2020-02-01 08:00:00"'),
    outlook("o4", "d4", 1, [500.0, 9000.0], '"2020-01-01 00:00:00"'),
    outlook("o5", "d4", 1, [3500.0, 9000.0], '"2020-02-11 00:00:00"'),
]


def write_fleet(spark, root: str, vehicles=None, components=None, documents=None, outlooks=None,
                requests=None, events=None) -> str:
    parts = {
        "vehicles": (vehicles if vehicles is not None else HAND_VEHICLES, schemas.VEHICLES),
        "component_type_vehicle": (components if components is not None else HAND_COMPONENTS,
                                   schemas.COMPONENT_TYPE_VEHICLE),
        "component_damages": (documents if documents is not None else HAND_DOCUMENTS,
                              schemas.COMPONENT_DAMAGES),
        "damage_outlooks": (outlooks if outlooks is not None else HAND_OUTLOOKS,
                            schemas.DAMAGE_OUTLOOKS),
        "requests": (requests or [], schemas.REQUESTS),
        "task_events": (events or [], schemas.TASK_EVENTS),
        "component_types": ([(1, "BRK-F", "front brake pad", "brakes")], schemas.COMPONENT_TYPES),
        "damage_exports": ([], schemas.DAMAGE_EXPORTS),
    }
    for name, (rows, schema) in parts.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet"))
    return root
