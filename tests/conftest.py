from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

import pytest

from gustlake.session import create_job_session
from tests import awkward, building

pytest.register_assert_rewrite("tests.comparing")

SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": 8,
    "spark.driver.memory": "4g",
    # The tests run many query plans over few rows, so the optimizing JIT compiler isn't worth its cost.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": False,
}


@pytest.fixture(scope="session")
def spark():
    session = create_job_session("gustlake-tests", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def shuffles_of(spark):
    """Return a function that runs an action and reports the shuffle records written per stage."""
    sc = spark.sparkContext

    def count_shuffle_records(action: Callable[[], object]) -> list[int]:
        job_group = uuid4().hex
        tracker = sc.statusTracker()
        scala_sc = sc._jsc.sc()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        scala_sc.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        # In a long session the status store evicts skipped stages first; they wrote no shuffle data.
        stage_ids = {
            stage_id
            for job in jobs
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id)
        }
        return [
            scala_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        ]

    return count_shuffle_records


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return building.write_tables(tmp_path_factory.mktemp("empty"))
