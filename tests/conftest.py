import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import build_edge_case_rows, write_tables
from tests.building import CountingEmbedder
from vicinage.operators.tiles import tiled_join
from vicinage.queries.tables import Tables
from vicinage.runtime import BROADCAST_BYTES, TILE_ROWS, build_session
from vicinage.store import VectorStore

pytest.register_assert_rewrite("tests.comparing", "tests.result_checks")

# The tests only need SQL execution start events, which contain the query plan.
_EXCLUDED_LOG_EVENTS = [
    *(
        f"SparkListener{event}"
        for event in ("TaskStart", "TaskEnd", "JobStart", "JobEnd")
    ),
    *(f"SparkListenerStage{event}" for event in ("Submitted", "Completed")),
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@pytest.fixture(scope="session")
def event_folder(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(
    tmp_path_factory: pytest.TempPathFactory, event_folder: Path
) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(event_folder),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(_EXCLUDED_LOG_EVENTS),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiled_spark(spark: SparkSession) -> SparkSession:
    """Return a session with broadcasts disabled and small tiles to force large-scale code paths."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, "0")
    session.conf.set(TILE_ROWS.key, "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "11")
    return session


@pytest.fixture(params=["spark", "tiled_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Tables:
    return Tables(
        spark, write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_rows())
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> VectorStore:
    return VectorStore(spark, f"test_{uuid.uuid4().hex}", str(tmp_path))


@pytest.fixture
def embedder(spark: SparkSession) -> CountingEmbedder:
    return CountingEmbedder(spark.sparkContext.accumulator(0))


@pytest.fixture
def count_compared(spark: SparkSession, monkeypatch: pytest.MonkeyPatch):
    """Return a function that patches a module's `tiled_join` to count comparisons.

    The function returns an accumulator holding the number of vector pairs compared.
    """

    def patch_tiled_join(module):
        pair_count = spark.sparkContext.accumulator(0)

        def counting_join(queries, query_key, items, item_key, compare, *args):
            def counting_compare(query_tile, item_tile):
                pair_count.add(len(query_tile) * len(item_tile))
                return compare(query_tile, item_tile)

            return tiled_join(
                queries, query_key, items, item_key, counting_compare, *args
            )

        monkeypatch.setattr(module, "tiled_join", counting_join)
        return pair_count

    return patch_tiled_join
