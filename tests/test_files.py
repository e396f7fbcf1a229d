"""Files written at given paths. All lines are made up for the tests."""

from __future__ import annotations

import json
import os

import pytest

from matchlake import jobs
from test_publishing import MATCH


def test_quarantine_is_written_by_day_and_renewed(spark, tmp_path):
    name, lake = "d=20240102-results.json", f"{tmp_path}/lake"
    for k, (line, n_bad) in enumerate([("{", 1), (json.dumps(MATCH), 0)]):
        folder = f"{tmp_path}/feed{k}"
        spark.createDataFrame([(name, 1, line)], "file_name string, line_no int, line string").write.parquet(f"{folder}/result_lines.parquet")
        assert jobs.quarantine_records(spark, folder, lake).count() == n_bad
        assert spark.read.parquet(f"{lake}/quarantine/raw_lines").count() == n_bad
