import tempfile
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support.comparison import values
from tillhouse.session import run_in_parallel, clone_session
from tillhouse.sources.scratch import materialize, create_scratch_folder


def test_scratch_folder_is_created_under_checkpoint_dir_and_deleted_on_exit(spark):
    with create_scratch_folder(spark) as scratch_dir:
        assert values(materialize(spark.range(2), scratch_dir)) == [0, 1]
    assert scratch_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()
    )
    assert not Path(urlparse(scratch_dir).path).exists()


def test_scratch_folder_requires_checkpoint_dir_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_parallel_actions_all_finish_before_a_failure_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_cloned_session_inherits_config_and_does_not_modify_original(spark):
    cloned_session = clone_session(spark, {"spark.sql.shuffle.partitions": 3})
    assert (
        cloned_session.conf.get("spark.sql.parquet.outputTimestampType")
        == "TIMESTAMP_MICROS"
    )
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (spark, cloned_session)
    ] == ["8", "3"]
