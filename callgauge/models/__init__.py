"""Statistical models for forecasting, attribution, clustering and incident grouping.

Each model aggregates the reports to counts in a single scan and is then fitted on those counts.
"""
