"""sensorlake: network-sensor log analytics on Spark.

Imports rotated, self-describing TSV logs into per-type Parquet tables and
answers traffic, DNS, asset and detection questions with DataFrame jobs.
"""

__all__ = ["session", "tables"]
