"""Tests for the tables that jobs write in addition to returning a result."""

import pytest

from tests.support import assert_matches_sql
from tripgauge import Settings
from tripgauge.plans import (
    counts,
    counts_sql,
    features,
    features_sql,
    labels,
    labels_sql,
    scoring,
    scoring_sql,
)

OUTPUTS = {
    counts.read_count_files: {
        "delivered_counts": counts_sql.DELIVERED_COUNTS,
        "quarantine/count_lines": counts_sql.REJECTED_LINES,
    },
    labels.bucket_bounds: {"bucket_bounds": labels_sql.BUCKET_BOUNDS},
    features.encode_label: {
        "band_dictionary": f"SELECT DISTINCT band, label_code FROM ({features_sql.BAND_CODES})"
    },
    scoring.score_fleet: {"fleet_scores": scoring_sql.FLEET_SCORES},
}


@pytest.mark.parametrize("job", OUTPUTS, ids=lambda job: job.__name__)
def test_job_writes_tables_to_output_dir(spark, odd_fleet, tmp_path, job):
    job(spark, Settings(odd_fleet, output_dir=str(tmp_path)))
    for table_name, sql in OUTPUTS[job].items():
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / table_name)), sql, odd_fleet
        )
