"""Tests for the location and cleanup of scratch folders that hold intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from adtally.schemas import EVENT
from adtally.scratch import materialize, scratch_folder, scratch_scope
from adtally.sources.datasets import stream_parquet
from adtally.streaming.runner import StreamRun, apply_batches
from tests.support import add_file, make_event


def make_fake_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def get_input_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    folders = {scratch_folder(session, "rows") for _ in range(2)}
    assert len(folders) == 2
    assert all(folder.startswith("hdfs:///shared/adtally/rows-") for folder in folders)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_fake_cluster_session({}), "rows")


def test_materialized_rows_are_read_from_files(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert all("/adtally/rows-" in path for path in df.inputFiles())


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        outer_df = materialize(unscoped_df)
        with scratch_scope(spark):
            inner_df = materialize(outer_df)
        assert [
            get_input_dir(df).exists() for df in (unscoped_df, outer_df, inner_df)
        ] == [True, True, False]
    assert [get_input_dir(df).exists() for df in (unscoped_df, outer_df)] == [
        True,
        False,
    ]


def test_stream_cleans_up_scratch_folders(spark, tmp_path):
    add_file(tmp_path / "events", [make_event("a")], EVENT)
    events_df = stream_parquet(spark, f"{tmp_path}/events", EVENT)
    batch_folders = []
    run = StreamRun(f"{tmp_path}/checkpoint")
    apply_batches(
        events_df, lambda df, _load_id: batch_folders.append(get_input_dir(df)), run
    ).awaitTermination()
    assert [folder.exists() for folder in batch_folders] == [False]
