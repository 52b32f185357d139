import os
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pytest

from matchloom import session
from matchloom.operators.skew import SLICE_BITS_SETTING
from tests.awkward import TINY_SLICE_BITS, generate_edge_case_tables, write_source

_OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Thousands of small queries run faster without the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a large, fractional-hour UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    with session.build_session("local[*]", settings) as spark_session:
        yield spark_session


@pytest.fixture
def configured(spark):
    """Provide a context manager that temporarily overrides Spark session settings."""
    return partial(session.configured, spark)


@pytest.fixture
def side_by_side(request):
    """Run a check concurrently for all selected parametrized cases of a test, and report this case's outcome.

    A single job on small tables uses only one or two cores.
    """

    def run_concurrently(check):
        if _OUTCOME_KEY not in request.node.stash:
            with ThreadPoolExecutor(5) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        item.stash[_OUTCOME_KEY] = pool.submit(
                            check, **item.callspec.params
                        )
        request.node.stash[_OUTCOME_KEY].result()

    return run_concurrently


@pytest.fixture
def tiny_slices(configured):
    with configured({SLICE_BITS_SETTING: TINY_SLICE_BITS}):
        yield


@pytest.fixture(scope="session")
def sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, awkward_rows):
    return write_source(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(params=["sample", "awkward"])
def source(request):
    """Parametrize a test over the sample tables with default settings and the edge-case tables with tiny slices."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_slices")
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")
