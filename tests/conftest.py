import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hirehouse.schemas import HIRING_SCHEMAS
from hirehouse.sources.parquet import ParquetStore
from tests.edge_dataset import build_edge_case_tables, build_empty_tables, write_dataset
from tests.support import write_files


def pytest_addoption(parser):
    parser.addoption(
        "--all-datasets",
        action="store_true",
        help="also compare every job with SQL on the sample, awkward and empty datasets alone",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        use_all_datasets = metafunc.config.getoption("--all-datasets", default=False)
        extra_datasets = (
            ["sample_dir", "edge_dir", "empty_dir"] if use_all_datasets else []
        )
        metafunc.parametrize("dataset", ["mixed_dir", *extra_datasets])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a half-hour UTC offset and DST to expose time zone bugs."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the dataset sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def edge_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("edge"), build_edge_case_tables())


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, sample_dir):
    return write_dataset(
        tmp_path_factory.mktemp("mixed"),
        build_edge_case_tables(),
        mixed_with=sample_dir,
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), build_empty_tables())


@pytest.fixture(params=["sample_dir", "edge_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def schema_folder(tmp_path):
    schema_files = {
        f"schema_{name}.json": schema.json() for name, schema in HIRING_SCHEMAS.items()
    }
    return write_files(tmp_path / "schemas", schema_files)


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "tables"))


@pytest.fixture(params=["store", "database"])
def any_store(request):
    return request.getfixturevalue(request.param)
