import random
from itertools import groupby
from operator import itemgetter

import pytest

from meterlake.operators.revisions import trip_history
from meterlake.plans.billing import CurrentTrips
from meterlake.queries.incremental import CURRENT_TRIPS_SQL
from meterlake.schemas import REVISION_SCHEMA, TRIP_COLUMNS
from meterlake.session import settings
from tests.building import make_dataframe, make_revision, values, write_file
from tests.comparing import assert_same_rows, run_sql
from tests.odd_tables import make_edge_case_revisions


def make_revision_log(spark, rows):
    return make_dataframe(spark, rows, REVISION_SCHEMA)


def test_only_newer_revisions_update_a_trip(spark, tmp_path):
    current_trips = CurrentTrips(spark, str(tmp_path))
    steps = [
        (make_revision(5, 1, hours=2, tip_amount=1.0), [1.0]),
        (make_revision(9, 1, hours=1, change_type="new"), [1.0]),
        (make_revision(6, 1, hours=2, tip_amount=None), [None]),
        (make_revision(2, 1, hours=4, change_type="void"), []),
        (make_revision(7, 1, hours=3), []),
        (make_revision(1, 1, hours=5, tip_amount=3.0), [3.0]),
    ]
    for revision, expected_tips in steps:
        current_trips.apply(make_revision_log(spark, [revision, revision]))
        assert values(current_trips.read(), "tip_amount") == expected_tips


def test_applying_batches_is_order_independent_and_idempotent(spark, tmp_path):
    revisions = make_edge_case_revisions(300)
    rng = random.Random(0)
    write_file(tmp_path / "trip_revisions.parquet", revisions, REVISION_SCHEMA)
    batches = [revisions[start::3] for start in range(3)] * 2
    current_trips = CurrentTrips(spark, str(tmp_path / "trips"))
    for batch_index, batch in enumerate(rng.sample(batches, len(batches))):
        current_trips.apply(make_revision_log(spark, batch))
        if batch_index == 2:
            current_trips.table.compact()
    assert_same_rows(current_trips.read(), run_sql(str(tmp_path), CURRENT_TRIPS_SQL))


@pytest.mark.parametrize("long_log_rows", [0, 5, 10**6])
def test_history_is_independent_of_skew_threshold(spark, long_log_rows):
    tied_revisions = [make_revision(10_000 + i, -1, hours=1) for i in range(200)]
    revisions = (
        make_edge_case_revisions(600) + tied_revisions + tied_revisions[:1] * 100
    )
    sorted_keys = sorted(
        {(row["trip_id"], row["revised_at"], row["revision_id"]) for row in revisions}
    )
    expected = []
    for _, group in groupby(sorted_keys, itemgetter(0)):
        _, start_times, ids = zip(*group)
        end_times = [*start_times[1:], None]
        expected += zip(
            ids,
            range(1, len(ids) + 1),
            start_times,
            end_times,
            [end is None for end in end_times],
        )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        history_df = trip_history(make_revision_log(spark, revisions), long_log_rows)
        actual = values(
            history_df,
            "revision_id",
            "version_no",
            "valid_from",
            "valid_to",
            "is_current",
        )
    assert sorted(actual) == sorted(expected)
    assert set(TRIP_COLUMNS) <= set(history_df.columns)
