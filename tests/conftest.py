import os

import pytest
from hypothesis import HealthCheck, Phase, settings

from basinflow.session import build_session
from tests import awkward_data
from tests.support import LARGE_DATA_CONF, configured, write_data_set

# Every Hypothesis example runs Spark jobs, so use a few large examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=3,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Many short jobs run fastest with a small, stable heap and the optimizing JIT compiler disabled.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xms1500m -Xmn500m -XX:MetaspaceSize=1g -XX:ReservedCodeCacheSize=512m "
            "-XX:TieredStopAtLevel=1"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # A time zone with DST and a half-hour offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return build_session("local[*]", conf)


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs, so nothing is broadcast or coalesced into a single partition."""
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_data_set(tmp_path_factory.mktemp("awkward"), **awkward_data.tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_data_set(tmp_path_factory.mktemp("empty"))
