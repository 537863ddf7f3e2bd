"""Tests for the partition size settings that bound per-task memory in aggregations and sorts."""

import pytest

from fxspark.jobs import audits
from fxspark.sources.inputs import read_input, stream_input

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.mark.parametrize("read", [read_input, stream_input])
def test_partition_size_defaults_apply_only_when_unset(spark, odd_dir, read):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1g")
    read(session, odd_dir, "rate_feed")
    assert [
        session.conf.get(key)
        for key in (MAX_PARTITION_BYTES_KEY, ADVISORY_PARTITION_SIZE_KEY)
    ] == ["1g", "32m"]


def test_grid_audit_applies_partition_size_defaults(spark, odd_dir):
    session = spark.newSession()
    assert audits.grid_completeness_audit(session, odd_dir).count()
    assert [
        session.conf.get(key)
        for key in (MAX_PARTITION_BYTES_KEY, ADVISORY_PARTITION_SIZE_KEY)
    ] == ["32m", "32m"]
