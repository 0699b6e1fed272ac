"""Tests for streaming jobs under crashes, restarts and late-arriving data."""

import json
import random
from datetime import datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterlake.models.tariff import MeterTariff
from meterlake.operators.demand import hourly_pickups
from meterlake.operators.messages import parse_messages
from meterlake.operators.silver import transform_to_silver
from meterlake.plans.layers import build_silver
from meterlake.queries import streams
from meterlake.schemas import (
    DROPOFF,
    MESSAGE_SCHEMA,
    REVISION_SCHEMA,
    SILVER_SCHEMA,
    TRIP_SCHEMA,
)
from meterlake.sources.journal import Journal
from meterlake.sources.replay import replay, replay_in_order, watch_folder
from meterlake.sources.tables import SOURCE_SCHEMAS, read_table, table_path
from meterlake.streaming import enrichment, feed, summaries
from meterlake.streaming.revisions import RevisedZoneTotals
from meterlake.streaming.spells import PickupSessions
from tests.building import (
    MONDAY_NOON,
    make_dataframe,
    make_revision,
    trip,
    values,
    write_file,
)
from tests.comparing import assert_same_rows, run_sql


class LandingFolder:
    """A landing directory that feeds Parquet files to a streaming file source."""

    def __init__(self, spark, tmp_path, schema=TRIP_SCHEMA):
        self.spark = spark
        self.folder = tmp_path / "landing"
        self.schema = schema
        self.numbers = count()

    def send(self, *rows):
        write_file(self.folder / f"{next(self.numbers)}.parquet", rows, self.schema)
        return watch_folder(
            self.spark, str(self.folder), self.schema, files_per_batch=1
        )


def minutes(number):
    return MONDAY_NOON + timedelta(minutes=number)


def make_message(number, record, sent=None):
    payload = json.dumps(record, default=datetime.isoformat)
    return {
        "message_id": number,
        "published_at": sent or record[DROPOFF],
        "payload": payload,
    }


def shuffled_halves(data_dir, table):
    rows = pq.read_table(table_path(data_dir, table)).to_pylist()
    random.Random(0).shuffle(rows)
    return rows[::2], rows[1::2]


def collect_batches(stream, tmp_path):
    batches = []
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(batch_df.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    return batches


@pytest.mark.parametrize(
    "job_type, table, sql",
    [
        (
            feed.BronzeIngest,
            "trip_messages",
            "SELECT DISTINCT message_id, published_at FROM trip_messages",
        ),
        (feed.LateArrivals, "trip_messages", streams.LATE_ARRIVALS_SQL),
        (
            summaries.DailySummary,
            "trip_deliveries",
            streams.DELIVERED_DAILY_SUMMARY_SQL,
        ),
        (summaries.BoroughDemand, "raw_trips", streams.BOROUGH_DEMAND_SQL),
        (summaries.QualityAlerts, "raw_trips", streams.QUALITY_ALERTS_SQL),
        (summaries.ReversalMatching, "raw_trips", streams.MATCHED_REVERSALS_SQL),
        (PickupSessions, "raw_trips", streams.BUSY_SPELLS_SQL),
        (RevisedZoneTotals, "trip_revisions", streams.REVISED_ZONE_TOTALS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_processing_is_exactly_once_after_mid_batch_crash(
    spark, odd_tables, tmp_path, monkeypatch, job_type, table, sql
):
    job_args = (
        [read_table(spark, odd_tables, "zone_lookup")]
        if job_type is summaries.BoroughDemand
        else []
    )
    landing = LandingFolder(spark, tmp_path, SOURCE_SCHEMAS[table])
    original_write = Journal.write
    write_counter = count()

    def restart_job(stream):
        return job_type(spark, str(tmp_path / "job"), *job_args).catch_up(stream)

    def write_once_and_crash(*args):
        if next(write_counter) == 0:
            original_write(*args)
        raise OSError("machine lost")

    first_batch, second_batch = shuffled_halves(odd_tables, table)
    restart_job(landing.send(*first_batch))
    stream = landing.send(*second_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine lost"
    ):
        patch.setattr(Journal, "write", write_once_and_crash)
        restart_job(stream)
    expected = run_sql(odd_tables, sql)
    assert_same_rows(restart_job(stream).select(expected.column_names), expected)


def test_fare_scoring_resumes_with_saved_tariff_after_failed_batch(
    spark, odd_tables, tmp_path
):
    class FailingFareScoring(enrichment.FareScoring):
        def transform(self, stream):
            df = super().transform(stream).repartition(4)
            return df.filter(
                "assert_true(spark_partition_id() < 3, 'machine lost') IS NULL"
            )

    landing = LandingFolder(spark, tmp_path, SOURCE_SCHEMAS["trip_deliveries"])
    job_dir = str(tmp_path / "job")
    model_path = str(tmp_path / "model")
    MeterTariff.train(
        transform_to_silver(read_table(spark, odd_tables, "raw_trips")), model_path
    )
    first_batch, second_batch = shuffled_halves(odd_tables, "trip_deliveries")
    enrichment.FareScoring(spark, job_dir, model_path).run(landing.send(*first_batch))
    stream = landing.send(*second_batch)
    with pytest.raises(StreamingQueryException, match="machine lost"):
        FailingFareScoring(spark, job_dir, model_path).run(stream)
    scored_df = enrichment.FareScoring(spark, job_dir, model_path).catch_up(stream)
    assert_same_rows(scored_df, run_sql(odd_tables, streams.SCORED_FARES_SQL))


def test_append_job_ignores_uncommitted_files_from_failed_batch(
    spark, odd_tables, tmp_path
):
    class FailingSilverBuild(enrichment.SilverBuild):
        def transform(self, stream):
            df = super().transform(stream).repartition(20)
            return df.filter(
                "assert_true(spark_partition_id() < 19, 'machine lost') IS NULL"
            )

    landing = LandingFolder(spark, tmp_path, SOURCE_SCHEMAS["trip_deliveries"])
    job_dir = str(tmp_path / "job")
    first_batch, second_batch = shuffled_halves(odd_tables, "trip_deliveries")
    enrichment.SilverBuild(spark, job_dir).catch_up(landing.send(*first_batch))
    stream = landing.send(*second_batch)
    with pytest.raises(StreamingQueryException, match="machine lost"):
        FailingSilverBuild(spark, job_dir).catch_up(stream)
    silver_df = enrichment.SilverBuild(spark, job_dir).catch_up(stream)
    expected = run_sql(odd_tables, streams.DELIVERED_SILVER_SQL)
    assert_same_rows(silver_df.select(expected.column_names), expected)
    assert (
        set(SILVER_SCHEMA.names) <= set(silver_df.columns)
        and (tmp_path / "job/silver/pickup_month=1").is_dir()
    )


def test_late_trips_merge_sessions_and_extend_session_start(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path)
    job = PickupSessions(spark, str(tmp_path / "job"))
    just_past_gap = minutes(30) + timedelta(microseconds=1)

    def sessionize(*pickups):
        return sorted(
            values(
                job.catch_up(landing.send(*map(trip, pickups))),
                "first_pickup",
                "last_pickup",
                "trips",
            )
        )

    assert len(sessionize(minutes(0), minutes(20), just_past_gap)) == 3
    assert sessionize(minutes(10), minutes(0))[0] == (minutes(0), minutes(20), 4)
    assert sessionize(minutes(-1)) == [
        (minutes(-1), minutes(20), 5),
        (just_past_gap, just_past_gap, 1),
    ]


def test_job_fails_when_table_is_ahead_of_checkpoint(spark, tmp_path):
    job = PickupSessions(spark, str(tmp_path / "job"))
    job.merge(job.transform(make_dataframe(spark, [trip()])), batch_id=7)
    with pytest.raises(StreamingQueryException, match="ahead of"):
        job.catch_up(LandingFolder(spark, tmp_path).send(trip()))


def test_alert_is_retracted_when_valid_rows_arrive(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path)
    job = summaries.QualityAlerts(spark, str(tmp_path / "job"))
    job.catch_up(landing.send(*[trip(fare_amount=0.0)] * 3, *[trip()] * 2, *[{}] * 5))
    assert set(values(job.alerts.read(), "vendorid", "window_start")) == {
        (1, MONDAY_NOON),
        (None, None),
    }
    job.catch_up(landing.send(trip()))
    assert values(job.alerts.read(), "vendorid", "window_start") == [(None, None)]


def test_amendments_and_voids_retract_superseded_values(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path, REVISION_SCHEMA)
    job = RevisedZoneTotals(spark, str(tmp_path / "job"))

    def update_totals(*revisions):
        return sorted(map(tuple, job.catch_up(landing.send(*revisions)).collect()))

    assert update_totals(
        make_revision(1, 1, hours=1), make_revision(2, 2, hours=1)
    ) == [(10, 2, 27.0, 10.0)]
    assert update_totals(
        make_revision(3, 1, hours=3, pulocationid=11), make_revision(4, 2, 3, "void")
    ) == [(11, 1, 13.5, 10.0)]
    assert (
        update_totals(
            make_revision(5, 2, hours=2), make_revision(6, 1, hours=4, fare_amount=0.0)
        )
        == []
    )


def test_late_and_dead_letter_tables_store_deduplicated_payloads(spark, tmp_path):
    at_threshold = make_message(1, trip(), sent=minutes(130) + timedelta(seconds=0.9))
    late = make_message(2, trip(), sent=minutes(130) + timedelta(seconds=1))
    # Synthetic payload with deliberately truncated JSON.
    malformed = make_message(3, trip()) | {"payload": '{"vendorid"'}
    landing = LandingFolder(spark, tmp_path, MESSAGE_SCHEMA)
    landing.send(at_threshold, late, late, malformed)
    stream = landing.send(malformed, late)
    monitor = feed.LateArrivals(spark, str(tmp_path / "monitor"))
    ingest = feed.BronzeIngest(spark, str(tmp_path / "ingest"))
    assert [tuple(row) for row in monitor.catch_up(stream).collect()] == [
        (MONDAY_NOON, 1, 1, 7201)
    ]
    assert values(monitor.late.read(), "payload") == [late["payload"]]
    ingest.catch_up(stream)
    assert [row.asDict() for row in ingest.dead_letters.read().collect()] == [malformed]
    assert all("/vendorid=1/" in path for path in ingest.bronze.read().inputFiles())
    assert (
        build_silver(spark, ingest.bronze.path, str(tmp_path / "silver")).rows_written
        == 2
    )


def test_plain_parquet_read_returns_each_message_once_after_overlapping_batches(
    spark, tmp_path
):
    landing = LandingFolder(spark, tmp_path, MESSAGE_SCHEMA)
    job = feed.BronzeIngest(spark, str(tmp_path / "job"))
    for message_ids in (range(10), range(10, 20)):
        job.catch_up(
            [
                landing.send(make_message(n, trip()), make_message(n // 2, trip()))
                for n in message_ids
            ][-1]
        )
    bronze_df = spark.read.parquet(job.bronze.path)
    assert sorted(values(bronze_df, "message_id", "vendorid")) == [
        (n, 1) for n in range(20)
    ]


def test_future_dated_message_is_counted_as_dropped_without_advancing_watermark(
    spark, tmp_path
):
    landing = LandingFolder(spark, tmp_path, MESSAGE_SCHEMA)
    job = feed.FinalizedHourlyPickups(spark, str(tmp_path / "job"), "1 hour")
    for message_id, pickup in enumerate(
        [datetime.now() + timedelta(days=3650), *map(minutes, (0, 180, 5))]
    ):
        job.run(landing.send(make_message(message_id, trip(pickup))))
    assert values(job.result(), "hour_start", "pickups") == [(minutes(0), 1)]
    dropped_df = job.dropped_trips().orderBy("batch_id")
    assert values(dropped_df, "clock_ahead", "too_late") == [
        (1, 0),
        (0, 0),
        (0, 0),
        (0, 1),
    ]


def test_hourly_windows_finalize_once_despite_duplicates_late_data_and_clock_skew(
    spark, tmp_path
):
    landing = LandingFolder(spark, tmp_path, MESSAGE_SCHEMA)
    job = feed.FinalizedHourlyPickups(spark, str(tmp_path / "job"), "1 hour")
    first = make_message(1, trip())
    future_dated = make_message(2, trip(datetime(2037, 1, 1)), sent=minutes(10))

    def run_batch(*messages):
        return sorted(
            values(job.catch_up(landing.send(*messages)), "hour_start", "pickups")
        )

    assert (
        run_batch(first, first, future_dated, make_message(3, trip(fare_amount=0.0)))
        == []
    )
    assert run_batch(
        first, make_message(4, trip(minutes(59))), make_message(5, trip(minutes(121)))
    ) == [(minutes(0), 2)]
    late = make_message(6, trip(minutes(5)), sent=minutes(300))
    assert run_batch(late, make_message(7, trip(minutes(600)))) == [
        (minutes(0), 2),
        (minutes(120), 1),
    ]


@pytest.mark.parametrize("tables", ["medium_tables", "empty_tables"])
def test_finalized_windows_cover_nearly_all_pickups_without_double_counting(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact_df = hourly_pickups(
        transform_to_silver(
            parse_messages(read_table(spark, data_dir, "trip_messages").distinct())
        )
    )
    exact = {row[:2]: row.pickups for row in exact_df.collect()}
    windows = streams.stream_closed_windows(spark, data_dir).collect()
    assert len({row[:2] for row in windows}) == len(windows) and all(
        row.pickups <= exact[row[:2]] for row in windows
    )
    assert sum(row.pickups for row in windows) >= 0.98 * sum(exact.values())


def test_job_runs_on_processing_time_trigger_without_changing_session_conf(
    spark, tmp_path
):
    landing = LandingFolder(spark, tmp_path)
    job = summaries.ReversalMatching(spark, str(tmp_path / "job"))
    original_conf = spark.conf.getAll
    query = job.start(
        landing.send(trip(total_amount=-13.5, payment_type=4)), every="100 milliseconds"
    )
    try:
        assert spark.conf.getAll == original_conf
        query.processAllAvailable()
        landing.send(trip(), trip())
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(
        job.result(), "amount_cents", "charges", "reversals", "matched_pairs"
    ) == [(1350, 2, 1, 1)]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_each_row_once_across_micro_batches(spark, tmp_path, files):
    landing = LandingFolder(spark, tmp_path)
    for file_index in range(files):
        landing.send(
            *(trip(vendorid=vendor) for vendor in range(file_index, 12, files))
        )
    batches = collect_batches(replay(spark, str(landing.folder), TRIP_SCHEMA), tmp_path)
    assert len(batches) == 3 and sorted(
        row.vendorid for batch in batches for row in batch
    ) == list(range(12))


def test_ordered_replay_emits_batches_in_timestamp_order(spark, tmp_path):
    path = write_file(
        tmp_path / "feed.parquet",
        [make_message(n, trip(minutes(-n))) for n in range(9)],
        MESSAGE_SCHEMA,
    )
    batches = collect_batches(
        replay_in_order(spark, path, MESSAGE_SCHEMA, "published_at"), tmp_path
    )
    assert [sorted(row.message_id for row in batch) for batch in batches] == [
        [6, 7, 8],
        [3, 4, 5],
        [0, 1, 2],
    ]
