"""Tests for plain, versioned and keyed Parquet tables."""

import random
import re

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from meterlake.schemas import TRIP_SCHEMA
from meterlake.session import settings
from meterlake.sources.keyed import KeyedTable
from meterlake.sources.parquet import ParquetTable, read_parquet, write_parquet
from meterlake.sources.versioned import VersionedTable
from meterlake.streaming.job import read_matching_rows
from tests.building import data_file_mtimes, make_dataframe, trip, values, write_file
from tests.comparing import physical_plan


def numbers(spark, first_id, last_id):
    return spark.range(first_id, last_id + 1, numPartitions=2).selectExpr(
        "int(nullif(id div 10, 9)) AS tens", "id"
    )


def ids(df):
    return sorted(values(df, "id"))


@pytest.mark.parametrize("partition_by", [None, "tens"])
def test_metadata_row_count_handles_empty_writes_duplicates_and_null_partitions(
    spark, tmp_path, partition_by
):
    table = VersionedTable(spark, str(tmp_path), partition_by)
    table.replace(numbers(spark, 1, 0))
    assert table.count() == 0
    for _ in range(2):
        table.append(numbers(spark, 85, 94))
    assert table.count() == table.read().count() == 20


def test_metadata_row_count_is_correct_after_partition_rewrites(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "tens")
    table.replace(numbers(spark, 0, 29))
    table.replace_partitions(numbers(spark, 10, 12), [1])
    assert table.count() == table.read().count() == 23
    table.rollback(1)
    assert table.count() == 30
    table.rearrange(
        [(table.current().writes[0].write_id, 2)], lambda df: df.coalesce(1)
    )
    assert table.count() == table.read().count() == 30


def test_explicit_schema_fills_missing_columns_and_ignores_case(spark, tmp_path):
    write_parquet(spark.sql("SELECT 2 AS VendorID, 1.5D AS Airport_fee"), str(tmp_path))
    row = read_parquet(spark, str(tmp_path), TRIP_SCHEMA).first()
    assert (row.vendorid, row.airport_fee, row.fare_amount) == (2, 1.5, None)


def test_explicit_schema_rejects_incompatible_type(spark, tmp_path):
    write_parquet(spark.sql("SELECT 1.5D AS passenger_count"), str(tmp_path))
    with pytest.raises((PySparkException, Py4JJavaError), match="passenger_count"):
        read_parquet(spark, str(tmp_path), TRIP_SCHEMA).collect()


def test_read_parquet_merges_file_schemas(spark, tmp_path):
    write_parquet(spark.sql("SELECT 1 AS a"), str(tmp_path / "part=1"))
    write_parquet(spark.sql("SELECT 2 AS b"), str(tmp_path / "part=2"))
    assert sorted(read_parquet(spark, str(tmp_path), merge_schemas=True).columns) == [
        "a",
        "b",
        "part",
    ]


def test_parquet_table_replace_drops_old_partitions_despite_dynamic_overwrite_mode(
    spark, tmp_path
):
    table = ParquetTable(spark, str(tmp_path), TRIP_SCHEMA, "vendorid")
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert (
            table.replace(make_dataframe(spark, [trip(vendorid=1), trip(vendorid=2)]))
            == 2
        )
        assert table.replace(make_dataframe(spark, [trip(vendorid=None)])) == 1
    assert [row.asDict() for row in table.read().collect()] == [trip(vendorid=None)]
    assert table.read().columns == TRIP_SCHEMA.names


@pytest.mark.parametrize(
    "existing", ["target", "target/trips_2024.parquet", "target/tens=1/part-0.parquet"]
)
def test_overwrite_rejects_path_with_unrelated_files(spark, tmp_path, existing):
    write_file(tmp_path / existing, [trip()])
    with pytest.raises(FileExistsError):
        write_parquet(make_dataframe(spark, []), str(tmp_path / "target"), "vendorid")
    with pytest.raises(FileExistsError):
        VersionedTable(spark, str(tmp_path / "target")).replace(
            make_dataframe(spark, [])
        )
    assert (tmp_path / existing).is_file()


def test_time_travel_reads_every_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path.as_uri(), "tens")
    table.replace(numbers(spark, 8, 11), {"step": 1})
    initial_mtimes = data_file_mtimes(tmp_path)
    assert table.append(numbers(spark, 89, 90).select("id", "tens"), {"step": 2}) == 2
    table.rollback(1)

    reopened = VersionedTable(spark, str(tmp_path), "tens")
    assert [(v.number, v.operation, v.marks["step"]) for v in reopened.history()] == [
        (1, "load", 1),
        (2, "append", 2),
        (3, "rollback", 1),
    ]
    assert ids(reopened.read()) == ids(reopened.read(1)) == [8, 9, 10, 11]
    assert values(reopened.read(2).filter("id > 11").orderBy("id"), "tens", "id") == [
        (8, 89),
        (None, 90),
    ]
    assert initial_mtimes.items() <= data_file_mtimes(tmp_path).items()
    with pytest.raises(LookupError):
        reopened.read(4)
    with pytest.raises(PySparkException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))


def test_failed_and_uncommitted_writes_are_not_visible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(numbers(spark, 1, 2))
    with pytest.raises((PySparkException, Py4JJavaError), match="bad row"):
        table.append(
            numbers(spark, 3, 6).selectExpr(
                "tens", "if(id = 6, raise_error('bad row'), id) AS id"
            )
        )
    table.stage(numbers(spark, 7, 8), table.current())
    table.append(numbers(spark, 9, 9))
    assert [ids(table.scan(version)) for version in table.history()] == [
        [1, 2],
        [1, 2, 9],
    ]


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    staged_write = table.stage(numbers(spark, 1, 1), table.current())
    VersionedTable(spark, str(tmp_path)).append(numbers(spark, 2, 2))
    with pytest.raises(FileExistsError):
        table.commit(staged_write, "append", kept=(), marks={})
    assert ids(table.read()) == [2]


def test_append_enforces_table_schema(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(LookupError):
        table.read()
    table.replace(numbers(spark, 1, 0))
    assert table.read().columns == ["tens", "id"] and table.read().isEmpty()
    with pytest.raises(ValueError, match="columns"):
        table.append(numbers(spark, 1, 1).selectExpr("tens", "string(id) AS id"))


def test_replace_partitions_validates_expected_row_count(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "tens")
    table.replace(numbers(spark, 9, 20))
    with pytest.raises(RuntimeError, match="2 rows instead of 10"):
        table.replace_partitions(numbers(spark, 10, 11), [1], expected_rows=10)
    assert table.current().number == 1
    table.replace_partitions(numbers(spark, 5, 11), [1, 2])
    assert ids(table.read()) == [9, 10, 11]


def test_range_lookup_prunes_non_overlapping_writes(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), range_column="id")
    for first_id in (0, 10, 20):
        table.append(numbers(spark, first_id, first_id + 9))
    assert ids(table.read(between=(9, 10))) == [9, 10]
    assert (
        len(table.read(between=(9, 10)).inputFiles()),
        len(table.read().inputFiles()),
    ) == (4, 6)


def test_small_writes_are_compacted_and_their_folders_become_unused(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "tens")
    for first_id, last_id in ((0, 11), (12, 12), (13, 13), (14, 14)):
        table.append(numbers(spark, first_id, last_id), {"last": last_id})
        table.merge_small_writes(max_writes=2, small_rows=10)
    assert [write.rows for write in table.current().writes] == [
        12,
        3,
    ] and table.current().marks == {"last": 14}
    assert ids(table.read()) == list(range(15))

    table.stage(numbers(spark, 15, 15), table.current())
    obsolete_dirs = [
        f"{tmp_path}/_data/write_id={write.write_id}"
        for write in table.version(4).writes[1:]
    ]
    assert (
        table.unused_folders(keep_versions=1),
        table.unused_folders(keep_versions=2),
    ) == (obsolete_dirs, [])


def test_keyed_table_matches_reference_dict_across_upserts_and_compactions(
    spark, tmp_path
):
    table, expected, rng = (
        KeyedTable(spark, str(tmp_path), ["key"], max_writes=3),
        {},
        random.Random(0),
    )
    for step in range(9):
        changes = {
            key: rng.random() < 0.3
            for key in rng.sample([None, *range(40)], 40 if step == 0 else 4)
        }
        values_sql = ", ".join(
            f"(int({'NULL' if key is None else key}), {step}, {is_deleted})"
            for key, is_deleted in changes.items()
        )
        table.upsert(
            spark.sql(
                f"SELECT * FROM VALUES {values_sql} AS changes (key, value, is_deleted)"
            ),
            {"step": step},
        )
        expected |= dict.fromkeys(changes, step)
        expected = {
            key: value for key, value in expected.items() if not changes.get(key)
        }
        assert dict(values(table.read(), "key", "value")) == expected
        assert len(table.versions.current().writes) <= 3
    assert table.versions.current().writes[0] == table.versions.version(1).writes[0]
    table.compact()
    assert len(table.versions.current().writes) == 1 and table.marks == {"step": 8}
    assert sorted(values(table.read(), "key", "value"), key=str) == sorted(
        expected.items(), key=str
    )


def test_only_requested_or_changed_keys_are_shuffled(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], range_column="id")
    for step, (first_id, last_id) in enumerate([(0, 5), (3, 4), (4, 4)]):
        table.upsert(
            numbers(spark, first_id, last_id).selectExpr("id", f"{step} AS step")
        )
    matched_df = read_matching_rows(table, numbers(spark, 2, 4), "id")
    assert sorted(values(matched_df, "id", "step")) == [(2, 0), (3, 1), (4, 2)]
    assert values(table.read().orderBy("id"), "step") == [0, 0, 0, 1, 2, 0]
    for plan in map(physical_plan, (matched_df, table.read())):
        _, shuffle_subplan = plan.split("Exchange hashpartitioning")
        assert re.search(
            "BroadcastHashJoin.*LeftSemi", shuffle_subplan.partition("FileScan")[0]
        )
