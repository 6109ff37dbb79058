"""Test that results stay correct when shuffle output is lost mid-job, as on executor loss."""

import pytest

from shelfscope.cli import JOBS
from shelfscope.plans.statements import build_query
from tests.support.compare import assert_matches_sql


@pytest.mark.usefixtures("losing_shuffle_output")
@pytest.mark.parametrize(
    "name", ["price_change_history", "duplicate_listings", "current_price_upsert"]
)
def test_recomputed_stages_do_not_drop_or_duplicate_rows(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), build_query(name), sample_dir)
