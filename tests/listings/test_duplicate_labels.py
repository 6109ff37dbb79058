"""Tests for labelling listings as kept or duplicate under each join strategy."""

import pytest

from shelfscope.operators.listings import cleaning
from shelfscope.plans.listings.inputs import DatasetInputs
from shelfscope.session import clone_session
from shelfscope.sources.listing import LISTING_ID
from shelfscope.storage.scratch import materialize
from tests.support.compare import rows
from tests.support.inputs import line


@pytest.mark.parametrize(
    ("n_repeated", "join"), [(10**6, "ShuffledHashJoin"), (10**9, "SortMergeJoin")]
)
def test_uses_sort_merge_join_only_when_keys_exceed_memory(
    spark, make_inputs, n_repeated, join
):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    feed = [line(i, link=f"https://shop.example/p/{i % 4}") for i in range(7)]
    inputs = DatasetInputs.read(session, make_inputs(listing_feed=feed))
    combined = materialize(inputs.combined(), "combined")
    first_per_key = cleaning.get_first_listing_per_key(combined, LISTING_ID)
    labelled = cleaning.label_duplicates(combined, first_per_key, n_repeated)
    assert join in labelled._jdf.queryExecution().executedPlan().toString()
    assert rows(cleaning.filter_kept_listings(labelled), "origin_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    duplicates = labelled.filter("status = 'duplicate'")
    assert rows(duplicates, "origin_id", "kept_origin_id") == [(4, 0), (5, 1), (6, 2)]
