"""Spark configuration fixtures for the corpus tests."""

import pytest

from callgauge.operators.joins import BROADCAST_BYTES_SETTING, SLICE_ROWS_SETTING


@pytest.fixture
def as_if_large(configure) -> None:
    """Force the large-table code paths on small inputs: disable broadcasts and split hot keys."""
    configure(BROADCAST_BYTES_SETTING, 0)
    configure(SLICE_ROWS_SETTING, 2)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
