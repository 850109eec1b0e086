"""Summary views that combine all metrics."""
