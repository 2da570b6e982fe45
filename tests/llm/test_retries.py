"""Test that results are unchanged when every Python task fails once after finishing its work."""

import subprocess
import sys

from pyspark import TaskContext

from gustlake.llm import queries
from gustlake.session import create_job_session
from tests.comparing import assert_rows_equal
from tests.conftest import SETTINGS

QUERIES = queries.token_files, queries.warc_captures, queries.jaccard_components


def fail_once(func):
    def wrapper(batches):
        yield from func(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a made-up loss of the executor")

    return wrapper


def run_with_task_failures(data_dir: str, output_dir: str) -> None:
    """Run the queries with injected task failures and write the results to Parquet.

    Requires a separate process because the shared test session does not retry tasks.
    """
    spark = create_job_session(
        "losses",
        SETTINGS | {"spark.master": "local[2, 2]", "spark.sql.shuffle.partitions": 2},
    )
    spark.sparkContext.setLogLevel("OFF")
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    df_class.mapInArrow = lambda df, func, schema: map_in_arrow(
        df, fail_once(func), schema
    )
    for query in QUERIES:
        query(spark, data_dir).write.parquet(f"{output_dir}/{query.__name__}")


def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, tiny_dir, tmp_path, pytestconfig
):
    command = [sys.executable, "-m", __name__, tiny_dir, str(tmp_path)]
    subprocess.run(command, check=True, cwd=pytestconfig.rootpath, timeout=600)
    for query in QUERIES:
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/{query.__name__}"), query(spark, tiny_dir)
        )


if __name__ == "__main__":
    run_with_task_failures(*sys.argv[1:])
