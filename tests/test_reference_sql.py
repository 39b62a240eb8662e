"""Every job that has a reference SQL statement returns the same rows."""

from __future__ import annotations

import pytest

from nubila.plans import queries, stream_jobs
from nubila.plans import reference_sql as ref
from tests.compare import assert_same_rows, duckdb_rows

STREAM_CASES = [
    ("control_scan", ref.CONTROL_SCAN_SQL),
    ("stream_cloudy_alerts", ref.CLOUDY_ALERTS_SQL),
    ("stream_camera_restarts", ref.STREAM_CAMERA_RESTARTS_SQL),
    ("observation_scan", ref.OBSERVATION_SCAN_SQL),
    ("frame_scan", ref.FRAME_SCAN_SQL),
    ("append_frame_labels", ref.APPEND_FRAME_LABELS_SQL),
    ("stream_route_by_tag", ref.ROUTE_BY_TAG_SQL),
]


@pytest.mark.parametrize("name, sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_job_matches_reference_sql(spark, odd_dir, name, sql):
    assert_same_rows(getattr(stream_jobs, name)(spark, odd_dir), duckdb_rows(odd_dir, sql))
