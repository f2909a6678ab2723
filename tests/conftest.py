import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_shop import write_edge_case_shop
from tests.support import ShopData, limits
from tillwise.session import build_session
from tillwise.settings import BLOCK_BYTES, HOT_KEY_ROWS


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "tillwise tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with DST and a half-hour offset to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop(spark) -> ShopData:
    """Load the sample shop dataset of about 1,200 customers."""
    return ShopData(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_shop(spark, tmp_path_factory) -> ShopData:
    """Create a small shop dataset with nulls, ties, duplicates and boundary cases."""
    data_dir = tmp_path_factory.mktemp("odd_shop")
    write_edge_case_shop(data_dir)
    return ShopData(spark, str(data_dir))


@pytest.fixture
def cluster_plans(spark) -> Iterator[None]:
    """Lower the hot-key and block-size thresholds so small tables use the large-scale plans."""
    with limits(spark, {HOT_KEY_ROWS: 25, BLOCK_BYTES: 4000}):
        yield


@pytest.fixture(params=["sample", "odd"])
def any_shop(request) -> ShopData:
    """Provide sample data with default plans, then edge-case data with large-scale plans."""
    if request.param == "sample":
        return request.getfixturevalue("shop")
    request.getfixturevalue("cluster_plans")
    return request.getfixturevalue("odd_shop")
