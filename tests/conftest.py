import os
import uuid
from pathlib import Path

import pytest

from lumenfold.session import build_session
from lumenfold.sources.tables import read_table
from tests.support import odd_tables
from tests.support.rows import read_table_rows


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with daylight saving time exposes code that treats a wall-clock time as an instant.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[8,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_folder):
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def large(data_folder):
    return str(data_folder / "sf0.1")


@pytest.fixture(scope="session")
def odd(small, tmp_path_factory):
    """The small dataset plus hand-written edge-case rows."""
    return odd_tables.write_edge_case_tables(small, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(small, tmp_path_factory):
    """A dataset in which every table is empty, except for the saved models."""
    return odd_tables.write_empty_tables(small, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def image_folder(small, tmp_path_factory):
    """A temporary directory containing the small dataset's class images."""
    folder = tmp_path_factory.mktemp("images")
    for row in read_table_rows(small, "class_images"):
        (folder / row["file_name"]).write_bytes(row["content"] or b"")
    return str(folder)


@pytest.fixture(scope="session")
def label_folder(small, tmp_path_factory):
    """A temporary directory containing the small dataset's exported label files."""
    folder = tmp_path_factory.mktemp("labels")
    for row in read_table_rows(small, "label_files"):
        (folder / row["file_name"]).write_bytes(row["csv_text"].encode())
    return str(folder)


@pytest.fixture
def mount(spark):
    """Mount a local directory at a ViewFS URI that only resolves with this session's configuration."""
    conf_keys = []

    def add_mount(folder):
        mount_name = f"mount{uuid.uuid4().hex}"
        conf_keys.append(f"fs.viewfs.mounttable.{mount_name}.link./data")
        spark.conf.set(conf_keys[-1], folder.as_uri())
        return f"viewfs://{mount_name}/data"

    yield add_mount
    for key in conf_keys:
        spark.conf.unset(key)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["broadcast", "shuffle"])
def join_mode(request):
    """Run a test with and without automatic broadcast joins."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")
