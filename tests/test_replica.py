"""Tests for the change data capture (CDC) replica of work order entries."""

import pytest

from ratoon.sources.schemas import WORK_ORDER_ENTRIES
from ratoon.streaming.replica import Replica
from tests.support import expected_rows, collect_rows

CHANGE_COLUMNS = "position committed_at change_type entry_id old_code new_code"


def test_replica_requires_exactly_one_initial_snapshot(spark, tmp_path):
    replica = Replica(spark, str(tmp_path), "id bigint", ["id"])
    with pytest.raises(ValueError, match="needs its extract"):
        replica.start(spark.range(0))
    replica.begin(spark.range(2), -1)
    replica.begin(spark.range(5), -1)
    with pytest.raises(ValueError, match="already began at position -1"):
        replica.begin(spark.range(5), 7)
    assert collect_rows(replica.read()) == expected_rows((0, None), (1, None))
