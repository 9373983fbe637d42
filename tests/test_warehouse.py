"""Tests for table publishing: read visibility, write conflicts and rewrite scope."""

import shutil
import time
from datetime import date
from unittest.mock import Mock

import pytest

from tests.comparing import collect_sorted_rows
from tests.rows import at
from tidelake.plans.maintenance import compact, find_orphan_files
from tidelake.session import get_shared_dir, create_small_df
from tidelake.warehouse.tables import Partitioning, Table

NOTES = Table("staging", "notes", Partitioning("day", "time"), keys=("key",))
LOG = Table("audit", "notes", is_log=True)
NOTE_SCHEMA = "key string, time timestamp_ntz, _ingested_at timestamp_ntz"


@pytest.fixture
def notes(spark):
    """Return a DataFrame factory taking key=day pairs; the day sets `time` and `_ingested_at`."""

    def build_df(**days_by_key):
        rows = [
            (key, day and at(day), day and at(day)) for key, day in days_by_key.items()
        ]
        return create_small_df(spark, rows, NOTE_SCHEMA)

    return build_df


def collect_keys(df):
    return "".join(key for (key,) in collect_sorted_rows(df, "key"))


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
