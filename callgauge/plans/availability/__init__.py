"""API availability queries: the daily metric, trends and outages."""
