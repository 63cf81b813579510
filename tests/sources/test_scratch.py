"""Tests for materializing intermediate results in the cluster's shared directory."""

import pytest
from pyspark import SparkContext
from pyspark.sql.conf import RuntimeConfig

from settlewatch.sources.scratch import (
    SHARED_FOLDER_SETTING,
    create_scratch_folder,
    materialize,
)


@pytest.fixture
def configure(monkeypatch):
    """Return a function that mocks the shared directory config (None for unset), which Spark fixes at startup."""
    original_get = RuntimeConfig.get

    def patch_shared_dir(shared_dir: str | None) -> None:
        def mock_get(conf, key, *default):
            return (
                shared_dir
                if key == SHARED_FOLDER_SETTING
                else original_get(conf, key, *default)
            )

        monkeypatch.setattr(RuntimeConfig, "get", mock_get)
        monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)

    return patch_shared_dir


def test_materialize_writes_to_configured_shared_directory(spark, configure, tmp_path):
    configure(str(tmp_path))
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        file.startswith(tmp_path.as_uri()) for file in materialized_df.inputFiles()
    )


def test_missing_shared_directory_raises_on_cluster(spark, configure, monkeypatch):
    configure(None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(spark)
