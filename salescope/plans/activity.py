"""Jobs over the users' activity events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import asof
from salescope.operators.windows import slices_for
from salescope.sources.feeds import load_table, spread


def preceding_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each user did just before every event."""
    events = load_table(spark, data_dir, "events")
    return asof.preceding_events(spread(events), slices_for(events.count()))
