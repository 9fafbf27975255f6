import os
from pathlib import Path

import pytest

from riskframe.operators.cohort import filter_labelled, select_cohort
from riskframe.session import SHARED_FOLDER_SETTING, build_session
from riskframe.training import dataset
from riskframe.training.dataset import EVERY_ROW, training_set
from tests.made_up import make_stays, to_spark


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession that splits even tiny inputs into several partitions, slices and batches."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "300",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataset, "MIN_SCAN_ROWS", 512)
        yield session
    session.stop()


@pytest.fixture
def new_shuffle_files(spark):
    """Return a function that lists the shuffle files created by the test and still on disk."""

    def list_shuffle_files():
        directories = os.walk(spark.conf.get("spark.local.dir"))
        return {
            name
            for *_, names in directories
            for name in names
            if name.startswith("shuffle_")
        }

    existing_files = list_shuffle_files()
    return lambda: list_shuffle_files() - existing_files


@pytest.fixture(scope="session")
def small_tables():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def stays(spark):
    return to_spark(spark, make_stays(1_200))


@pytest.fixture(scope="session")
def rows(stays):
    return filter_labelled(select_cohort(stays)).checkpoint()


@pytest.fixture(scope="session")
def local_rows(rows):
    return rows.toArrow().to_pandas()


@pytest.fixture(scope="session")
def training(rows):
    with training_set(rows) as training_data:
        yield training_data


@pytest.fixture(scope="session")
def design(training):
    return training.designs([EVERY_ROW], with_bins=True)[EVERY_ROW]
