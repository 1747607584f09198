"""Text helpers for vehicle slugs."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def canonical_text(s: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space removed, full Unicode lower case.

    Spark has no Unicode normalization function, so this runs as an
    Arrow-batched pandas function over whole column batches.
    """
    return s.str.normalize("NFC").str.strip().str.lower()


def count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def first_index(text: Column, ch: str) -> Column:
    """0-based code-point index of ``ch``, -1 when absent."""
    return F.instr(text, ch) - 1


def all_ascii(text: Column) -> Column:
    return ~text.rlike(r"[^\x00-\x7F]")
