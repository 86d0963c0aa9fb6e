"""Every job with an expected-result statement returns exactly the rows it states."""

from __future__ import annotations

import pytest

from sessionkit import config
from sessionkit.plans import jobs
from sessionkit.plans.oracles import ORACLE_SQL
from sessionkit.sinks.files import write_rollup_dataset
from sessionkit.sources.tables import read_rollup_rows

from .compare import assert_same_rows
from .conftest import data_dir

NEEDS_DATASET = {
    "rollup_overwrite_dynamic", "rollup_incremental_range", "rollup_range_read", "late_data_correction", "erase_users",
}


def _partitioned_rollup(spark, d):
    path = config.fresh_path(spark, "rollup-store-test")
    write_rollup_dataset(read_rollup_rows(spark, jobs.table_path(d, "rollup_store")), path)
    return path


def run_job(spark, name, d):
    fn = getattr(jobs, name)
    if name == "rollup_range_read":
        return fn(spark, _partitioned_rollup(spark, d))
    if name in NEEDS_DATASET:
        return fn(spark, d, _partitioned_rollup(spark, d))
    return fn(spark, d)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, name, scale):
    d = data_dir(scale)
    assert_same_rows(run_job(spark, name, d), d, ORACLE_SQL[name])
