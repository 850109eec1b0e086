"""Completeness and timeliness of institutions' call reports."""
