"""Test partitioned catalog storage. The edge-case camera makes are synthetic."""

import re
from datetime import datetime

import pytest

from lumenfold.jobs import catalog as jobs
from lumenfold.sources import keyed_table
from lumenfold.sources.catalog import (
    from_records,
    get_keyed_catalog,
    read_catalog,
    write_catalog,
)
from lumenfold.sources.tables import read_table
from tests.support.rows import assert_same_rows, get_query_plan

CAMERA_MAKES = [
    "Canon",
    "CANON",
    "007",
    None,
    "",
    " ",
    "a/b=c%2F:*",
    "x" * 500,
    "__HIVE_DEFAULT_PARTITION__",
    "ü\n",
    "NULL",
]


def make_catalog(spark, makes, day=1):
    records = [
        {"path": f"{i}.jpg", "camera_make": make, "iso": i % 2 or None}
        for i, make in enumerate(makes)
    ]
    return from_records(
        spark, [record | {"modified_at": datetime(2025, 1, day)} for record in records]
    )


@pytest.mark.parametrize("makes", [CAMERA_MAKES, CAMERA_MAKES[:1], [""], []])
def test_partition_values_round_trip(spark, tmp_path, makes):
    catalog_df = make_catalog(spark, makes)
    write_catalog(catalog_df, str(tmp_path), partition_by=["camera_make", "iso"])
    stored_df = read_catalog(spark, str(tmp_path))
    assert stored_df.dtypes == catalog_df.dtypes
    for condition in (
        "true",
        "camera_make = ''",
        "camera_make IS NULL",
        "camera_make LIKE 'x%'",
        "iso = 1",
    ):
        assert_same_rows(
            stored_df.filter(condition).collect(),
            catalog_df.filter(condition).collect(),
        )


def test_filter_prunes_partitions(spark, medium, tmp_path):
    catalog_df = jobs.build_catalog(
        spark, read_table(spark, medium, "photo_files"), str(tmp_path), ["format"]
    )
    expected = [row for row in catalog_df.collect() if row.format == "PNG"]
    png_df = read_catalog(spark, str(tmp_path / "parquet")).filter("format = 'PNG'")
    assert re.search(
        r"PartitionFilters: .*\(format#\d+ = PNG\)", get_query_plan(png_df)
    )
    (pruned_file,) = tmp_path.glob("parquet/*/*/format=JPEG/*.parquet")
    pruned_file.write_bytes(b"")
    assert expected
    assert_same_rows(png_df.collect(), expected)


def test_upserts_preserve_partitioning(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 2)
    write_catalog(
        make_catalog(spark, CAMERA_MAKES), str(tmp_path), partition_by=["camera_make"]
    )
    for day, make in ((2, "Nikon"), (3, "Sony")):
        get_keyed_catalog(str(tmp_path)).upsert(make_catalog(spark, [make], day))
        stored_df = read_catalog(spark, str(tmp_path)).select("path", "camera_make")
        assert_same_rows(
            stored_df.collect(),
            [(f"{i}.jpg", name) for i, name in enumerate([make, *CAMERA_MAKES[1:]])],
        )
    assert re.search(
        r"PartitionFilters: .*= Sony",
        get_query_plan(stored_df.filter("camera_make = 'Sony'")),
    )


def test_rejects_invalid_partitioning(spark, tmp_path):
    with pytest.raises(ValueError, match="not latitude, colour"):
        write_catalog(
            make_catalog(spark, []), str(tmp_path), partition_by=["latitude", "colour"]
        )
    with pytest.raises(ValueError, match="only a Parquet"):
        write_catalog(make_catalog(spark, []), str(tmp_path), "csv", ["format"])
