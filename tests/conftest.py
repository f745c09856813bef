import os
from random import Random

import pytest

from tests import odd_rows
from tests.support import sample_dir, write_datasets
from wardlake.operators.privacy.noise import SECRET_SETTING
from wardlake.session import create_session, get_local_settings
from wardlake.sources.namespace import Namespace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **get_local_settings(os.cpu_count(), "3g"),
        # Retry a failed task once to mimic cluster behaviour.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The inputs are tiny, so the JVM's optimising JIT compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a zone far from UTC with daylight saving to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Dummy secret for tests only.
        SECRET_SETTING: "test secret",
    }
    session = create_session("wardlake-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def namespace(spark, tmp_path):
    return Namespace(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("odd"), **odd_rows.generate_datasets()
    )


@pytest.fixture(scope="session")
def reordered_odd_data(tmp_path_factory):
    """Write the ``odd_data`` rows in reverse order, split across multiple files."""
    reversed_datasets = {
        name: rows[::-1] for name, rows in odd_rows.generate_datasets().items()
    }
    return write_datasets(
        tmp_path_factory.mktemp("reordered"), files=3, **reversed_datasets
    )


@pytest.fixture(scope="session")
def more_odd_data(tmp_path_factory):
    """Write enough edge-case records and embeddings to measure accuracy."""
    records = odd_rows.study_records(Random(8), 4_000)
    embeddings = odd_rows.patient_embeddings(Random(9), 4_000)
    return write_datasets(
        tmp_path_factory.mktemp("more"),
        study_records=records,
        patient_embeddings=embeddings,
    )


@pytest.fixture(scope="session")
def no_data(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"))
