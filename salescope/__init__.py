"""salescope: customer and purchase analytics on Spark.

The library loads raw customer and purchase feeds, cleans and deduplicates
them, joins them into one enriched view, and builds reports, data-quality
checks and run analytics over Spark event logs.  Every operator is a plain
function from DataFrames to DataFrames built on Spark's own expressions, so
Catalyst plans the whole job and nothing passes through the Python driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
