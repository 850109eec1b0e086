"""API latency queries: daily percentiles, lookups, limits and trends."""
