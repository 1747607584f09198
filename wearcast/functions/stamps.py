"""The quoted timestamp text carried with scoring requests.

A request records the vehicle's ``updated_at`` as JSON text with its quote
characters, e.g. ``"2024-05-01 10:00:00"``; the fraction is written only
when it is not zero. Stored copies may be padded, unquoted or unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Oldest stamp assumed for a series that was never projected.
EPOCH_OF_HISTORY = "1900-01-01 00:00:00"


def decode_stamp(text: Column) -> Column:
    """Parse stored stamp text without evaluating it.

    Surrounding white space (newlines included) and one pair of surrounding
    double quotes are removed; anything that is then not a timestamp (empty,
    ``None``, ``null``, impossible dates) becomes null.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    unquoted = F.regexp_replace(trimmed, r'^"(.*)"$', "$1")
    cleaned = F.regexp_replace(unquoted, r"^\s+|\s+$", "")
    return F.when(
        cleaned.rlike(r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"),
        cleaned.try_cast("timestamp_ntz"),
    )


def encode_stamp(ts: Column) -> Column:
    """JSON-quoted stamp text, with microseconds only when they are not zero."""
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    body = F.when(micros == "000000", whole).otherwise(F.concat(whole, F.lit("."), micros))
    return F.when(ts.isNotNull(), F.concat(F.lit('"'), body, F.lit('"')))


def stamp_or_epoch(stamp: Column) -> Column:
    """A decoded stamp, or the oldest possible one when missing."""
    return F.coalesce(stamp, F.lit(EPOCH_OF_HISTORY).cast("timestamp_ntz"))


# The same decoding as :func:`decode_stamp`, as DuckDB SQL over a column ``{col}``.
DECODE_STAMP_SQL = """
CASE WHEN regexp_matches(
       regexp_replace(regexp_replace(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'),
                                     '^"(.*)"$', '\\1'), '^\\s+|\\s+$', '', 'g'),
       '^\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?)?$')
     THEN TRY_CAST(regexp_replace(regexp_replace(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'),
                                     '^"(.*)"$', '\\1'), '^\\s+|\\s+$', '', 'g') AS TIMESTAMP)
END"""
