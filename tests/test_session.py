"""Tests for Spark session configuration and the shared directory."""

from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from fleetwake import configure
from fleetwake.session import materialize, run_concurrently, get_shared_dir
from fleetwake.sources.files import Location


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub cluster session with only the attributes that `get_shared_dir` needs."""
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs://fleet/shared"})
    assert get_shared_dir(session) == "hdfs://fleet/shared"


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session({}))


def test_materialize_writes_checkpoint_to_shared_dir(spark):
    shared_path = urlparse(get_shared_dir(spark)).path
    checkpoint_dir = Location.at(spark, spark.sparkContext.getCheckpointDir())
    existing_paths = set(map(str, checkpoint_dir.glob("*")))
    df = materialize(spark.range(3))
    (new_path,) = set(map(str, checkpoint_dir.glob("*"))) - existing_paths
    assert urlparse(new_path).path.startswith(shared_path)
    assert df.count() == 3


def test_configure_sets_session_time_zone_to_utc(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    assert configure(session).conf.get("spark.sql.session.timeZone") == "UTC"


def test_run_concurrently_completes_other_steps_when_one_fails(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
