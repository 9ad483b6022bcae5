from __future__ import annotations

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, unix_micros

from skyledger.schemas import ALERTS, TableSchema
from skyledger.sources.database import conform_to_schema
from skyledger.sources.files import CommitFolder, Folder, staged
from skyledger.sources.landed import read_archive
from skyledger.sources.report import ReportFolder
from skyledger.sources.table import TOMBSTONE_COLUMN, Table
from skyledger.sources.topic import (
    from_kafka_records,
    open_topic,
    split_into_send_batches,
    to_kafka_records,
)
from tests.building import at, document
from tests.comparing import assert_tables_equal, to_sorted_records, run_sql

NOTES_SCHEMA = TableSchema(
    {"id": "bigint", "note": "string", "unused": "date"},
    key=("id",),
    serial="id",
    optional=("unused",),
)


def notes(spark, *values):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, values))} AS t(id, note)".replace(
            "None", "NULL"
        )
    )


def create_failing_df(spark):
    """Return a DataFrame in which one task fails after others have finished."""
    return spark.range(0, 40, numPartitions=20).selectExpr(
        "id", "if(id = 39, raise_error('lost'), 'partial') AS note"
    )


@pytest.fixture
def table(spark, tmp_path) -> Table:
    initial_df = notes(spark, (-4, "old"), (70, "older")).selectExpr(
        "bigint(id) AS id", "note"
    )
    initial_df.write.parquet(str(tmp_path / "plain"))
    return Table(spark, tmp_path / "my, notes", NOTES_SCHEMA).create(
        starting_from=tmp_path / "plain"
    )


def test_append_assigns_new_unique_ids(spark, table):
    for count in (300, 0, 300):
        assert (
            table.append(
                spark.range(0, count, numPartitions=5).selectExpr("'new' AS note")
            ).count
            == count
        )
    ids = [
        row_id
        for row_id, note in to_sorted_records(table.read(), "id", "note")
        if note == "new"
    ]
    assert len(set(ids)) == 600
    assert min(ids) > 70


def test_token_makes_append_idempotent_and_supports_time_travel(spark, table):
    for _ in range(2):
        assert table.append(notes(spark, (None, "once")), "batch-1").count == 1
    assert table.read().count() == 3
    assert table.read(before="batch-1").count() == 2
    assert table.read(before="batch-2").count() == 3


def test_upsert_keeps_latest_record_and_compaction_preserves_state(
    spark, table, tmp_path
):
    table.upsert(notes(spark, (70, "first"), (71, "added")))
    table.upsert(notes(spark, (70, "second")), "late")
    expected = [(-4, "old"), (70, "second"), (71, "added")]
    assert to_sorted_records(table.read(), "id", "note") == expected
    table.compact()
    assert len(table.open_writes()) == 1
    table.upsert(notes(spark, (70, "replayed")), "late")
    assert (
        to_sorted_records(
            Table(spark, table.location, NOTES_SCHEMA).read(), "id", "note"
        )
        == expected
    )
    assert to_sorted_records(spark.read.parquet(str(tmp_path / "plain"))) == [
        (-4, "old"),
        (70, "older"),
    ]


def test_auto_compaction_merges_only_small_writes(spark, table, monkeypatch):
    monkeypatch.setattr("skyledger.sources.table.MAX_OPEN_WRITES", 4)
    table.append(spark.range(100, 200).selectExpr("id", "'bulk' AS note"))
    initial_writes = table.open_writes()
    expected = dict(to_sorted_records(table.read(), "id", "note"))
    for step, upsert_id in enumerate([None, None, None, 70, None, 150, 70, 301, None]):
        write, row_id = (
            (table.append, 300 + step)
            if upsert_id is None
            else (table.upsert, upsert_id)
        )
        write(notes(spark, (row_id, f"step {step}")))
        expected[row_id] = f"step {step}"
        assert to_sorted_records(table.read(), "id", "note") == sorted(expected.items())
    assert table.open_writes()[:2] == initial_writes
    assert len(table.open_writes()) <= 5
    assert table.appended().count() == 105


def test_tombstoned_row_stays_deleted_after_compaction(spark, table, monkeypatch):
    monkeypatch.setattr("skyledger.sources.table.MAX_OPEN_WRITES", 2)
    table.upsert(notes(spark, (70, "gone")).withColumn(TOMBSTONE_COLUMN, lit(True)))
    for row_id in (1, 2):
        table.append(notes(spark, (row_id, "new")))
    assert to_sorted_records(table.read(), "id") == [(-4,), (1,), (2,)]


def test_commit_lookup_avoids_full_listing_after_crash_before_rename(
    spark, tmp_path, monkeypatch
):
    for batch_id in range(1, 101):
        with CommitFolder(spark, tmp_path).commit(
            "append", f"batch-{batch_id}"
        ) as staging_dir:
            staging_dir.create()
    (tmp_path / "_index/number-101/0000000101.append.stopped").mkdir(parents=True)
    listed_entries, list_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_entries.extend(list_names(folder)) or list_names(folder),
    )

    folder = CommitFolder(spark, tmp_path)
    assert (
        folder.latest().number,
        folder.with_token("batch-3").number,
        folder.with_token("stopped"),
    ) == (100, 3, None)
    with folder.commit("append", "next") as staging_dir:
        staging_dir.create()
    assert folder.latest().name == "0000000101.append.next"
    assert len(listed_entries) < 10


def test_failed_write_is_not_committed_and_can_be_retried(spark, table):
    for write in (table.append, table.upsert):
        with pytest.raises(PySparkException):
            write(create_failing_df(spark), "attempt")
    assert to_sorted_records(table.read(), "note") == [("old",), ("older",)]
    assert table.append(notes(spark, (None, "retried")), "attempt").count == 1


def test_plain_parquet_is_read_only(spark, table, tmp_path):
    parquet_table = Table(spark, tmp_path / "plain", NOTES_SCHEMA)
    assert parquet_table.read().count() == 2
    with pytest.raises(ValueError, match="plain files"):
        parquet_table.append(notes(spark, (1, "no")))


def test_missing_path_or_column_raises_error(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "other"))
    for name, expected_error in [
        ("typo", "PATH_NOT_FOUND"),
        ("other", "lacks the columns note"),
    ]:
        source = Table(spark, tmp_path / name, NOTES_SCHEMA)
        target = Table(spark, tmp_path / "new", NOTES_SCHEMA)
        for operation in (
            source.read,
            source.stream,
            partial(target.create, source.location),
        ):
            with pytest.raises((PySparkException, ValueError), match=expected_error):
                operation()


def test_concurrent_commit_is_rejected(spark, tmp_path):
    folder = CommitFolder(spark, tmp_path)
    with pytest.raises(RuntimeError, match="Another writer"), folder.commit(
        "append"
    ) as outer_staging_dir:
        outer_staging_dir.create()
        with folder.commit("append") as inner_staging_dir:
            inner_staging_dir.create()
    assert len(folder.commits()) == 1


def test_report_is_replaced_atomically(spark, tmp_path):
    report = ReportFolder(spark, tmp_path)
    for size in (1, 2):
        report.publish({"rows": lambda size=size: spark.range(size)})
    with pytest.raises(PySparkException):
        report.publish(
            {"rows": lambda: spark.range(3), "other": lambda: create_failing_df(spark)}
        )
    assert report.read("rows").count() == 2


def test_staged_table_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with staged(spark.range(3), "test") as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert staging_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not staging_dir.exists()


def test_folder_topic_assigns_message_ids_in_timestamp_order(spark, tmp_path):
    topic = open_topic(spark, tmp_path)
    for start_id in (0, 50):
        ids_df = spark.range(start_id, start_id + 50).repartition(4)
        columns = (
            "-id AS source_id",
            "1 AS station_id",
            "timestamp_micros(id) AS received_at",
            "'ż\\n' AS payload",
        )
        topic.publish(ids_df.selectExpr(*columns))
    published = to_sorted_records(
        topic.read().select("message_id", unix_micros("received_at"), "payload")
    )
    assert [row[1:] for row in published] == [(micros, "ż\n") for micros in range(100)]


def test_kafka_round_trip_preserves_station_and_payload(spark):
    topic = open_topic(
        spark, "kafka://one:9092,two:9092/weather?maxOffsetsPerTrigger=10"
    )
    assert topic.read_options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "weather",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10",
    }
    produced_df = to_kafka_records(
        spark.sql(
            "SELECT 5L AS source_id, 7L AS station_id, now() AS received_at, 'ż' AS payload"
        )
    )
    consumed_df = produced_df.selectExpr(
        "binary(key) AS key",
        "binary(value) AS value",
        "0 AS partition",
        "0L AS offset",
        "now() AS timestamp",
    )
    assert to_sorted_records(
        from_kafka_records(consumed_df), "station_id", "payload"
    ) == [(7, "ż")]


def test_hot_key_is_split_into_ordered_send_batches(spark, tiny_slices):
    messages_df = spark.range(60).selectExpr(
        "id AS source_id",
        "if(id % 3 = 0, id, 1) AS station_id",
        "timestamp_micros(id) AS received_at",
        "id AS payload",
    )
    batches = [
        to_kafka_records(batch_df).collect()
        for batch_df in split_into_send_batches(messages_df)
    ]
    hot_key_batches = [
        [record.value for record in batch if record.key == "1"] for batch in batches
    ]
    assert sum(map(len, batches)) == 60
    assert sum(hot_key_batches, []) == [number for number in range(60) if number % 3]
    assert max(map(len, hot_key_batches)) <= 7


def test_read_archive_supports_json_files(spark, tmp_path):
    (tmp_path / "one.json").write_text(
        json.dumps(document(1, [0, 1], visibility=[24140, None]), default=str, indent=1)
    )
    archive_df = read_archive(spark, tmp_path, "json").select(
        "fetched_at", "hourly.visibility"
    )
    assert to_sorted_records(archive_df) == [(at(days=12), [24140.0, None])]


def test_conform_to_schema_adds_station_id_to_single_site_table(spark):
    conformed_df = conform_to_schema(
        spark.sql("SELECT 3 AS ID, 'HIGH_WIND' AS alert_type, 1 AS other"),
        ALERTS,
        station_id=9,
    )
    assert conformed_df.dtypes == list(ALERTS.columns.items())
    assert to_sorted_records(
        conformed_df, "id", "station_id", "alert_type", "message"
    ) == [(3, 9, "HIGH_WIND", None)]


def test_built_in_weather_codes_match_sample_data(codes, sample):
    assert_tables_equal(
        codes, run_sql("FROM weather_codes", sample), ignoring=("weather_description",)
    )
