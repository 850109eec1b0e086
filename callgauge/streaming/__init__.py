"""Structured Streaming jobs that incrementally update indicators as report files arrive.

Reports can arrive weeks late and must all be counted, so only the daily close, which enforces a
cutoff, uses a watermark. Single-stage aggregations keep their running values in Spark's state
store. Two-stage aggregations, such as minute-to-day rollups, store the first stage in a table
partitioned by week, and each micro-batch reads only the affected partitions.
"""
