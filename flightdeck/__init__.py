"""flightdeck: airport flight-movement tables on Spark.

Raw flight-status API records and snapshot documents become an airport's
hourly traffic table and its flights table, kept current with repeatable
keyed upserts, enriched with the arrival country, staged as CSV, archived as
JSON and backed up, all with the DataFrame and SQL APIs over Parquet.
"""

__version__ = "0.1.0"
