"""Declared schemas of the fleet tables.

Tables are always read with these schemas instead of inferring them, so a
missing or renamed field fails loudly and a new damage type shows up as a
new map key rather than a new column.
"""

from pyspark.sql import types as T

BOUNDED_DAMAGE = T.StructType(
    [
        T.StructField("damage", T.ArrayType(T.DoubleType())),
        T.StructField("lower_damage", T.ArrayType(T.DoubleType())),
        T.StructField("upper_damage", T.ArrayType(T.DoubleType())),
    ]
)

COMPONENT_TYPES = T.StructType(
    [
        T.StructField("component_type_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

VEHICLES = T.StructType(
    [
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("slug", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("build_year", T.IntegerType()),
        T.StructField("vin", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("fuel_type", T.StringType()),
        T.StructField("odometer_km", T.DoubleType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

# The jobs bind vehicles by position: (position, name, type).
VEHICLE_POSITIONS = [
    (0, "vehicle_id", T.LongType()),
    (1, "slug", T.StringType()),
    (6, "user_id", T.LongType()),
    (10, "updated_at", T.TimestampNTZType()),
]

COMPONENT_TYPE_VEHICLE = T.StructType(
    [
        T.StructField("component_type_vehicle_id", T.LongType()),
        T.StructField("component_type_id", T.LongType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("installed_at", T.TimestampNTZType()),
        T.StructField("removed_at", T.TimestampNTZType()),
        T.StructField("serial_no", T.StringType()),
    ]
)

COMPONENT_POSITIONS = [
    (0, "component_type_vehicle_id", T.LongType()),
    (1, "component_type_id", T.LongType()),
    (2, "vehicle_id", T.LongType()),
]

COMPONENT_DAMAGES = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("component_type_vehicle_id", T.LongType()),
        T.StructField("damages_types", T.ArrayType(T.LongType())),
        T.StructField("mileages", T.ArrayType(T.DoubleType())),
        T.StructField("damages", T.MapType(T.StringType(), BOUNDED_DAMAGE)),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

DAMAGE_OUTLOOKS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("damage_id", T.StringType()),
        T.StructField("damage_type_id", T.LongType()),
        T.StructField("update_date_at", T.StringType()),
        T.StructField(
            "results",
            T.StructType(
                [
                    T.StructField("mileage", T.ArrayType(T.DoubleType())),
                    T.StructField("damage", T.ArrayType(T.DoubleType())),
                ]
            ),
        ),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("notify", T.BooleanType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("damage_id", T.StringType()),
        T.StructField("damage_type_id", T.LongType()),
        T.StructField("update_date_at", T.StringType()),
    ]
)

TASK_EVENTS = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("is_encrypted", T.BooleanType()),
        T.StructField("predictions", T.StringType()),
        T.StructField("evaluations", T.StringType()),
        T.StructField("callback_param", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

DAMAGE_EXPORTS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLES = {
    "component_types": COMPONENT_TYPES,
    "vehicles": VEHICLES,
    "component_type_vehicle": COMPONENT_TYPE_VEHICLE,
    "component_damages": COMPONENT_DAMAGES,
    "damage_outlooks": DAMAGE_OUTLOOKS,
    "requests": REQUESTS,
    "task_events": TASK_EVENTS,
    "damage_exports": DAMAGE_EXPORTS,
}
