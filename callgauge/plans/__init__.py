"""Read-only queries, grouped by topic.

Each query has two functions. The transformation, named with a verb, takes DataFrames, with reports
in the schema returned by `callgauge.sources.tables.union_reports`. The entry point, named after the
result, takes a session and a location, reads the input tables and calls the transformation. The
`.sql` file of the same name is a DuckDB reference implementation; tests check that the two match.
"""
