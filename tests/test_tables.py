"""Tests for table storage and set-based insert, upsert and delete operations."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adtally.operators.maintenance import (
    MAX_NUMBERING_TASKS,
    IdentityAppender,
    delete_by_key,
    insert_absent,
    append_changes,
    upsert_last_wins,
)
from adtally.schemas import (
    BOOLEAN,
    CAMPAIGN,
    CAMPAIGN_RECORD,
    LONG,
    REPORTED_VISIT,
    VISIT,
    schema_of,
)
from adtally.sources import views
from adtally.sources.files import Folder
from adtally.sources.table import LoadId, Table
from tests.support import assert_rows, make_campaign, make_dataframe, make_visit

DAYS = [date(2024, 8, day) for day in (1, 2, 3)]


@pytest.fixture
def users(spark, tmp_path):
    table = Table.create(spark, str(tmp_path), VISIT)
    table.append(make_dataframe(spark, [make_visit(1, 10), make_visit(2, 20)], VISIT))
    return table


def page_views(table):
    return table.read().select("user_id", "page_views")


def test_create_leaves_existing_table_unchanged(spark, users):
    existing_table = Table.create(spark, users.location, CAMPAIGN)
    assert existing_table.schema == VISIT
    assert_rows(page_views(existing_table), [(1, 10), (2, 20)])


def test_read_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_overwrite_replaces_schema_and_preserves_earlier_snapshot(spark, users):
    snapshot_df = users.read()
    users.overwrite(snapshot_df.select(F.col("user_id").cast("string").alias("who")))
    assert_rows(users.read(), [("1",), ("2",)])
    assert snapshot_df.count() == 2


def test_append_is_idempotent_per_load_id(spark, users):
    for load_id in [
        LoadId("a", 0),
        LoadId("a", 0),
        LoadId("a", 1),
        LoadId("a", 0),
        LoadId("b", 0),
    ]:
        Table(spark, users.location).append(
            make_dataframe(spark, [make_visit(3)], VISIT), load_id
        )
    assert (users.read().count(), users.version) == (5, 5)


def test_compaction_preserves_rows_and_load_ids(spark, users):
    users.append(make_dataframe(spark, [make_visit(3, 30)], VISIT), LoadId("a"))
    assert users.obsolete_folders() == []
    users.compact()
    assert_rows(page_views(users), [(1, 10), (2, 20), (3, 30)])
    assert users.includes(LoadId("a"))
    assert len(users.obsolete_folders()) == 2


def test_compaction_removes_only_own_folders_and_only_when_requested(spark, users):
    original_df = users.read()
    second_writer = Table(spark, users.location)
    for remove_own, expected_obsolete_count in [(False, 1), (False, 2), (True, 1)]:
        second_writer.compact(remove_own)
        assert len(users.obsolete_folders()) == expected_obsolete_count
    assert_rows(users.read(), original_df)


def test_append_changes_writes_only_diff_and_compaction_merges_it(spark, tmp_path):
    def make_ids_df(*ids):
        return make_dataframe(
            spark, [{"id": row_id} for row_id in ids], schema_of(id=LONG)
        )

    table = Table.create(
        spark,
        str(tmp_path),
        schema_of(id=LONG, withdrawn=BOOLEAN),
        view=views.active_rows_sql(["id"]),
    )
    table.append(make_ids_df(1, 1, 2, None))
    append_changes(table, table.read(), make_ids_df(1, 2, 3, 3))
    assert_rows(
        table.written_after(2), [(1, True), (None, True), (3, False), (3, False)]
    )
    assert_rows(table.read(), make_ids_df(1, 2, 3, 3))
    table.compact()
    assert_rows(table.written_after(0).select("id"), make_ids_df(1, 2, 3, 3))


def test_incremental_read_returns_only_rows_written_after_version(spark, users):
    version = users.version
    assert users.written_after(version).isEmpty()
    users.append(make_dataframe(spark, [make_visit(3, 30)], VISIT))
    assert_rows(users.written_after(version).select("user_id"), [(3,)])
    assert_rows(users.written_after(0), users.read())


def test_replace_can_empty_partition_without_rewriting_others(spark, tmp_path):
    table = Table.create(spark, str(tmp_path), VISIT, day_column="visit_date")
    table.append(
        make_dataframe(
            spark, [make_visit(day.day, visit_date=day) for day in DAYS], VISIT
        )
    )
    untouched_files = table.read(DAYS[2:]).inputFiles()
    table.replace(
        make_dataframe(spark, [make_visit(9, visit_date=DAYS[0])], VISIT), DAYS[:2]
    )
    assert_rows(
        table.read().select("user_id", "visit_date"), [(9, DAYS[0]), (3, DAYS[2])]
    )
    assert table.read(DAYS[2:]).inputFiles() == untouched_files


def test_version_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_text("1.json", "é")
    with pytest.raises(FileExistsError):
        folder.add_text("1.json", "other")
    assert folder.read_text("1.json") == "é"


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, users, either_join):
    visits = [
        make_visit(1, None, seq=9),
        make_visit(1, 11, seq=2, visit_date=DAYS[2]),
        make_visit(3, 30, seq=1),
        make_visit(None, seq=10),
    ]
    for _ in range(2):
        upsert_last_wins(
            users, make_dataframe(spark, visits, REPORTED_VISIT), "user_id", ["seq"]
        )
        assert_rows(page_views(users), [(1, None), (2, 20), (3, 30)])


def test_delete_ignores_null_duplicate_and_unknown_keys(spark, users, either_join):
    delete_by_key(
        users,
        make_dataframe(
            spark,
            [make_visit(1), make_visit(1), make_visit(7), make_visit(None)],
            VISIT,
        ),
        "user_id",
    )
    assert_rows(page_views(users), [(2, 20)])


def test_insert_skips_existing_keys(spark, users, either_join):
    insert_absent(
        users,
        make_dataframe(spark, [make_visit(2, 99), make_visit(3, 30)], VISIT),
        ["user_id"],
    )
    assert_rows(page_views(users), [(1, 10), (2, 20), (3, 30)])


def test_failed_write_leaves_table_unchanged(users):
    failing_df = users.read().withColumn(
        "page_views", F.when(F.col("user_id") == 1, 0).otherwise(F.raise_error("lost"))
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        users.replace(failing_df, load=LoadId("a"))
    assert_rows(page_views(users), [(1, 10), (2, 20)])
    assert not users.includes(LoadId("a"))


def test_append_with_many_small_partitions_limits_id_gaps(spark, tmp_path):
    table = Table.create(spark, str(tmp_path), CAMPAIGN)
    IdentityAppender(table).append(spark.range(40, numPartitions=20))
    ids = {row.id for row in table.read().collect()}
    assert len(ids) == 40
    assert max(ids) <= 2 * MAX_NUMBERING_TASKS


def test_ids_are_unique_and_increase_across_appends(spark, tmp_path):
    table = Table.create(spark, str(tmp_path), CAMPAIGN)
    appender = IdentityAppender(table)
    campaigns_df = make_dataframe(
        spark, [make_campaign()] * 50, CAMPAIGN_RECORD
    ).repartition(5)

    def append_and_get_ids(df):
        version = table.version
        appender.append(df)
        return {row.id for row in table.written_after(version).collect()}

    table.append(make_dataframe(spark, [make_campaign(-5)], CAMPAIGN))
    first_ids = append_and_get_ids(campaigns_df)
    empty_ids = append_and_get_ids(campaigns_df.limit(0))
    second_ids = append_and_get_ids(campaigns_df)
    table.append(make_dataframe(spark, [make_campaign(2**60)], CAMPAIGN))
    third_ids = append_and_get_ids(campaigns_df)

    assert [len(ids) for ids in (first_ids, empty_ids, second_ids, third_ids)] == [
        50,
        0,
        50,
        50,
    ]
    assert (
        0
        < min(first_ids)
        <= max(first_ids)
        < min(second_ids)
        <= max(second_ids)
        < 2**60
        < min(third_ids)
    )
    assert {row.id for row in table.read().collect()} == {
        -5,
        2**60,
    } | first_ids | second_ids | third_ids
