"""strataforge: exact-size sampling, sample QC and pseudonymised handoff on Spark.

Every public function takes and returns Spark DataFrames (or writes them) and
is expressed with the DataFrame API so that Catalyst plans it: filters reach
the Parquet scan, aggregations combine map-side, and no row-level Python runs
in the hot path.
"""

__version__ = "0.1.0"
