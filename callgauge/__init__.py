"""Service-level indicators for API calls between institutions, computed with Spark."""

__version__ = "0.1.0"
