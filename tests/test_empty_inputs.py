"""Tests that every report handles empty inputs."""

import pytest

from loanloom.catalog import REPORTS
from loanloom.plans import builds
from tests.support import deliver

JOBS = REPORTS | {
    job.__name__: job
    for job in (builds.whole_mart, builds.quality_report, builds.gold_layer_backfill)
}

# Reports that emit rows for tables, columns or states even when the input is empty.
FIXED_ROW_COUNTS = {
    "whole_mart": 108,
    "quality_report": 16,
    "gold_layer_backfill": 12,
    "snapshot_rollback": 24,
    "table_shape": 9,
    "row_count_audit": 108,
    "numeric_summary": 23,
    "cleaning_loss": 31,
    "duplicate_key_count": 4,
    "feature_correlations": 561,
    "arrears_forecast": 84,
    "default_scorecard_fit": 8,
}


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_input(spark, tmp_path, side_by_side, name):
    input_dir = deliver(tmp_path)
    assert len(
        side_by_side(lambda name: JOBS[name](spark, input_dir).collect())
    ) == FIXED_ROW_COUNTS.get(name, 0)
