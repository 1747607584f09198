"""Spark-native analytics for fleet wear data.

The package joins vehicles, installed components and nested damage histories,
finds the series whose distance has grown enough to need a fresh damage
projection, scores them with pluggable models, and keeps a ledger of scoring
requests and their results. General table operators (joins, grouped
statistics, windows, reshaping, time handling) are plain DataFrame transforms
so Catalyst can plan them.
"""

__all__ = ["schemas", "session"]
