"""Batch jobs that write tables.

Each job writes its tables to its own subdirectories of `output` and returns a DataFrame read back
from them. If `output` is omitted, it uses a new directory under the cluster's checkpoint
directory. Every job is safe to rerun after a failure.
"""
