"""Typed loading of extended-JSON exports of the damage collection.

Each export line is one document in the collection's JSON export dialect:
ids as ``{"$oid": hex}``, 64-bit integers as ``{"$numberLong": text}`` or
plain numbers, doubles possibly as ``{"$numberDouble": "NaN"}``, and dates as
``{"$date": "...Z"}`` or ``{"$date": {"$numberLong": "<epoch ms>"}}``. Lines
are parsed once into a variant; wrapped values are unwrapped with built-in
expressions, so decoding stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.functions import json as J
from wearcast.functions import temporal as TM


def _get(v: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(v, path, kind)


def ext_long(v: Column) -> Column:
    """A plain integer or ``{"$numberLong": text}`` as bigint."""
    return F.coalesce(
        F.when(J.is_number(v), _get(v, "$", "bigint")),
        _get(v, "$['$numberLong']", "string").try_cast("bigint"),
    )


def ext_double(v: Column) -> Column:
    """A plain number or a wrapped one (``$numberDouble``, ``$numberLong``, ``$numberDecimal``)."""
    return F.coalesce(
        F.when(J.is_number(v), _get(v, "$", "double")),
        _get(v, "$['$numberDouble']", "string").try_cast("double"),
        _get(v, "$['$numberLong']", "string").try_cast("double"),
        _get(v, "$['$numberDecimal']", "string").try_cast("double"),
    )


def ext_date(v: Column) -> Column:
    """``{"$date": ISO text}`` or ``{"$date": {"$numberLong": ms}}`` as UTC wall time."""
    iso = _get(v, "$['$date']", "string")
    iso_ts = F.regexp_replace(iso, r"Z$", "").try_cast("timestamp_ntz")
    millis = _get(v, "$['$date']['$numberLong']", "string").try_cast("bigint")
    if_millis = F.when(millis.isNotNull(), TM.from_epoch_micros(millis * F.lit(1000)))
    return F.coalesce(F.when(J.schema_is(v, "OBJECT"), iso_ts), if_millis)


def ext_array(v: Column, path: str, element) -> Column:
    """Array at ``path`` with each element decoded; null elements kept."""
    items = _get(v, path, "array<variant>")
    return F.transform(items, lambda x: element(x))


def decode_lines(exports: DataFrame) -> DataFrame:
    """Parse every export line, keeping a flag for lines that are not documents."""
    v = F.try_parse_json(F.col("line"))
    parsed = exports.select("line_id", "exported_at", v.alias("_v"))
    doc_id = _get(F.col("_v"), "$._id['$oid']", "string")
    plain_id = F.when(J.schema_is(_get(F.col("_v"), "$._id", "variant"), "STRING"),
                      _get(F.col("_v"), "$._id", "string"))
    entries = _get(F.col("_v"), "$.damages", "map<string,variant>")
    bounded = F.transform_values(
        entries,
        lambda _k, e: F.struct(
            ext_array(e, "$.damage", ext_double).alias("damage"),
            ext_array(e, "$.lower_damage", ext_double).alias("lower_damage"),
            ext_array(e, "$.upper_damage", ext_double).alias("upper_damage"),
        ),
    )
    v_ = F.col("_v")
    return parsed.select(
        "line_id",
        "exported_at",
        F.coalesce(doc_id, plain_id).alias("_id"),
        ext_long(_get(v_, "$.component_type_vehicle_id", "variant")).alias(
            "component_type_vehicle_id"),
        ext_array(v_, "$.damages_types", ext_long).alias("damages_types"),
        ext_array(v_, "$.mileages", ext_double).alias("mileages"),
        bounded.alias("damages"),
        ext_date(_get(v_, "$.created_at", "variant")).alias("created_at"),
        ext_date(_get(v_, "$.updated_at", "variant")).alias("updated_at"),
        (v_.isNull() | ~J.is_object(v_)).alias("_broken"),
    )


DOCUMENT_COLUMNS = ["line_id", "exported_at", "_id", "component_type_vehicle_id", "damages_types",
                    "mileages", "damages", "created_at", "updated_at"]


def decoded_documents(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("_broken") & F.col("_id").isNotNull()).select(DOCUMENT_COLUMNS)


def broken_lines(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("_broken") | F.col("_id").isNull()).select(
        "line_id", "exported_at",
        F.when(F.col("_broken"), "not_a_document").otherwise("no_id").alias("reason"),
    )
