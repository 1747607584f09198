"""Array helpers for series stored as parallel arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values, nulls included, pass through."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def nan_to_null_elements(arr: Column) -> Column:
    """Element-wise :func:`nan_to_null` over an array of doubles."""
    return F.transform(arr, nan_to_null)


def first_element(arr: Column) -> Column:
    """First element, null for a null or empty array."""
    return F.try_element_at(arr, F.lit(1))


def last_element(arr: Column) -> Column:
    """Last element, null for a null or empty array."""
    return F.try_element_at(arr, F.lit(-1))


def damage_of_type(damages: Column, type_id: Column) -> Column:
    """The damage array stored under a type's decimal text key, or null."""
    return F.try_element_at(damages, type_id.cast("string"))


def has_null_or_nan(arr: Column) -> Column:
    """True when any element is null or NaN; false for null or empty arrays."""
    return F.coalesce(F.exists(arr, lambda x: x.isNull() | F.isnan(x)), F.lit(False))
