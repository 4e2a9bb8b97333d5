"""Select the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keyloom.functions.text import quoted

BY_ARRIVAL = ("seq",)
"""Order by arrival sequence."""

BY_EVENT_TIME = ("record_ts", "seq")
"""Order by producer timestamp, breaking ties in favor of the later arrival."""


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = BY_EVENT_TIME
) -> DataFrame:
    """Return each key's latest row by ``order``, with nulls ordered first. The entire row is kept, including nulls.

    This is an aggregation, so each task reduces a hot key to one row before the shuffle. Streaming
    input produces an updating table, which should be written in update output mode.
    """
    value_columns = [quoted(name) for name in df.columns if name not in keys]
    latest_row = expr(
        f"max_by(struct({', '.join(value_columns)}), struct({', '.join(map(quoted, order))})) AS _winner"
    )
    output_columns = [
        quoted(name) if name in keys else f"_winner.{quoted(name)}"
        for name in df.columns
    ]
    return df.groupBy(*keys).agg(latest_row).selectExpr(*output_columns)
