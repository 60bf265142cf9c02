import pytest
from pyspark.sql import functions as F

from quotemill import filesystem, workspace
from tests.support.results import collect_sorted_rows

WAREHOUSE_SETTING = "spark.sql.warehouse.dir"


@pytest.fixture
def configured(spark, monkeypatch, tmp_path):
    """Return a mock session config with no checkpoint directory, regardless of local defaults."""
    conf = {WAREHOUSE_SETTING: str(tmp_path)}
    monkeypatch.setattr(spark.conf, "get", conf.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", pytest.fail)
    return conf


def test_configured_folder_is_used(spark, configured):
    configured[workspace.CHECKPOINT_SETTING] = "hdfs:///shared"
    assert workspace.shared_folder(spark) == "hdfs:///shared"


def test_defaults_to_warehouse_without_setting_checkpoint_dir(spark, configured):
    assert workspace.shared_folder(spark).startswith(
        f"file:{configured[WAREHOUSE_SETTING]}/"
    )


def test_cluster_uses_warehouse_only_on_shared_filesystem(
    spark, configured, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.shared_folder(spark)
    monkeypatch.setattr(filesystem, "qualified", lambda _, path: f"hdfs:{path}")
    assert workspace.shared_folder(spark).startswith(
        f"hdfs:{configured[WAREHOUSE_SETTING]}/"
    )


def test_materialized_rows_are_read_from_shared_folder(spark):
    materialized_df, totals = workspace.materialize_with_totals(
        spark.range(4), total=F.sum("id")
    )
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,), (3,)]
    assert totals == {"total": 6}
    shared_dir = workspace.shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialized_df.inputFiles())


def test_scratch_scope_deletes_only_its_own_results(spark):
    outer_df = workspace.materialize(spark.range(1))
    with workspace.scratch_scope(spark):
        (scoped_df,) = workspace.run_concurrently(
            spark, lambda: workspace.materialize(spark.range(1))
        )
        assert collect_sorted_rows(scoped_df) == [(0,)]
    assert not any(filesystem.exists(spark, file) for file in scoped_df.inputFiles())
    assert (
        collect_sorted_rows(outer_df)
        == collect_sorted_rows(workspace.materialize(spark.range(1)))
        == [(0,)]
    )


def test_marker_is_written_only_once(spark, tmp_path):
    path = str(tmp_path / "marker")
    assert filesystem.read_marker(spark, path) is None
    filesystem.write_marker(spark, path, "first")
    with pytest.raises(FileExistsError):
        filesystem.write_marker(spark, path, "second")
    assert filesystem.read_marker(spark, path) == "first"
