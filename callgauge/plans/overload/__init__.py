"""Server overload rates and load metrics."""
