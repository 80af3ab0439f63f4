"""Tests for catalog jobs on folders and file tables. All test files, including corrupt ones, are synthetic."""

import csv
import os
import re
from collections import Counter
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pyarrow.parquet
import pytest

from lumenfold import schemas
from lumenfold.jobs import catalog as jobs
from lumenfold.operators import extraction, inventory
from lumenfold.operators.distribution import prefilter_files, repartition_if_small
from lumenfold.plans import files as plans
from lumenfold.plans import steps
from lumenfold.sources import folders
from lumenfold.sources.catalog import from_records, read_catalog, write_catalog
from lumenfold.sources.tables import read_table, stream_parquet, table_path
from lumenfold.streaming.catalog import ingest_files
from tests.support.image_files import (
    chunk,
    make_exif_block,
    make_jpeg_header,
    make_noise_image,
    png,
    make_gps_tags,
    text,
)
from tests.support.rows import (
    assert_same_rows,
    collect_by_key,
    get_query_plan,
    read_table_rows,
)

WHEN = datetime(2025, 3, 9, 2, 30, 0, 250000)
IMAGES = {
    "IMG_20240229_1.jpg": make_jpeg_header(
        4000, 3000, make_exif_block({0x0110: text("X1")}, gps=make_gps_tags(-20, 40))
    ),
    "B.PNG": png(make_noise_image(3, 2)),
    "_DSC1.jpg": make_jpeg_header(
        1000, 1000, make_exif_block({0x0132: text("")}, gps=make_gps_tags(10, -60))
    ),
    "sub/c d+e%20.jpeg": png(make_noise_image(1, 4)),
    "sub/zero.jpg": b"",
    "_edits/.hidden/year=2019/été:1/IMG_20240229_1.jpg": b"not an image",
}
NON_IMAGE_FILES = {"sub/notes.txt": b"text", "a.jpg.bak": make_jpeg_header(1, 1)}


def write_file(folder, path, content, modified_at=WHEN):
    file = folder / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)
    os.utime(file, (0, modified_at.replace(tzinfo=timezone.utc).timestamp()))


@pytest.fixture
def tree(tmp_path):
    folder = tmp_path / "my photos 100%"
    for path, content in (IMAGES | NON_IMAGE_FILES).items():
        write_file(folder, path, content)
    return folder


@pytest.fixture
def table(spark):
    rows = [
        (path, WHEN, content) for path, content in (IMAGES | NON_IMAGE_FILES).items()
    ]
    return spark.createDataFrame(rows, schemas.PHOTO_FILES_SCHEMA)


@pytest.fixture(scope="module")
def extracted(spark, medium):
    return collect_by_key(plans.build_catalog(spark, medium), "path")


@pytest.mark.parametrize("folders_per_task", [0, 2000])
def test_read_folder_lists_all_files_regardless_of_folders_per_task(
    spark, tree, table, monkeypatch, folders_per_task
):
    monkeypatch.setattr(folders, "FOLDERS_PER_TASK", folders_per_task)
    (tree / "sub" / "loop").symlink_to(tree)
    listing_df = folders.read_folder(spark, str(tree))
    assert_same_rows(listing_df.select(*table.columns).collect(), table.collect())


def test_inventory_does_not_read_file_content(spark, tree, medium):
    assert "read_content" not in get_query_plan(
        inventory.folder_inventory(folders.read_folder(spark, str(tree)))
    )
    assert "content" not in get_query_plan(plans.folder_inventory(spark, medium))


@pytest.mark.parametrize("through_mount", [False, True])
def test_flat_folder_is_listed_lazily(spark, tmp_path, mount, through_mount):
    for index in range(25):
        (tmp_path / f"im{index}.jpg").touch()
    root = mount(tmp_path) if through_mount else tmp_path.as_uri()
    entries = folders._create_file_accessor(spark, "Walk").call(
        spark.sql(f"SELECT '{root}', '', 0L")._jdf.first()
    )
    assert [entries.next().getLong(2) for _ in range(10)] == [0] * 10
    for file in tmp_path.iterdir():
        file.write_bytes(b"later")
    assert [entries.next().getLong(2) for _ in range(15)] == [
        5
    ] * 15 and not entries.hasNext()


def test_reads_folder_on_session_configured_file_system(
    spark, tree, table, mount, tmp_path
):
    location = f"{mount(tmp_path)}/{tree.name}"
    assert_same_rows(
        jobs.scan_images(spark, location).collect(),
        jobs.scan_images(spark, table).collect(),
    )
    catalog_df = jobs.build_catalog(spark, location, f"{mount(tmp_path)}/catalog")
    assert_same_rows(catalog_df.collect(), extraction.extract_metadata(table).collect())


def test_header_only_extraction_matches_full_content_extraction(
    spark, medium, tmp_path
):
    contents = [
        row["content"]
        for row in read_table_rows(medium, "photo_files")
        if row["content"] is not None
    ]
    exif_png = png(
        make_noise_image(300, 300),
        after=chunk(b"eXIf", make_exif_block({0x0110: text("behind the pixels")})),
    )
    contents += [
        exif_png,
        make_jpeg_header(9, 9)[:-2] + bytes(500_000),
        *(exif_png[:length] for length in (20, 24, 30, 40, -20)),
    ]
    for index, content in enumerate(contents):
        write_file(tmp_path, f"{index}.jpg", content)
    listing_df = folders.read_folder(spark, str(tmp_path))
    full_content_df = listing_df.select("path", "modified_at", "content")
    assert_same_rows(
        extraction.extract_metadata(listing_df).collect(),
        extraction.extract_metadata(full_content_df).collect(),
    )
    large_file_headers = (
        listing_df.where("listed_bytes > 250000")
        .select(folders.read_file_header(spark))
        .collect()
    )
    assert len(large_file_headers) == 3 and all(
        len(row[0]) < 100 for row in large_file_headers
    )


def test_folder_listing_is_not_repartitioned_or_broadcast_as_small_table(spark, tree):
    files_df = folders.load_image_table(spark, str(tree))
    assert repartition_if_small(files_df, "file_name") is files_df
    assert "Broadcast" not in get_query_plan(
        files_df.select("file_name").join(files_df, "file_name", "left")
    )


@pytest.mark.usefixtures("join_mode")
def test_content_is_read_only_for_prefiltered_files(spark, tree):
    keys_df = spark.createDataFrame([("B.PNG",)], "file_name string")
    filtered_df = folders.with_content(
        prefilter_files(
            folders.load_image_table(spark, str(tree)), keys_df, "file_name"
        )
    )
    assert get_query_plan(filtered_df).index("read_content") > get_query_plan(
        filtered_df
    ).index("Join type")
    assert filtered_df.collect() == [("B.PNG", IMAGES["B.PNG"])]


def test_file_deleted_after_listing_keeps_its_row(spark, tree):
    listing_df = folders.read_folder(spark, str(tree))
    (tree / "B.PNG").unlink()
    assert (
        collect_by_key(inventory.scan_images(listing_df), "path")["B.PNG"].n_bytes
        is None
    )
    assert (
        collect_by_key(extraction.extract_metadata(listing_df), "path")["B.PNG"].error
        == "file could not be read"
    )


def test_missing_folder_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        jobs.profile_folder(spark, str(tmp_path / "nowhere"))


def test_build_catalog_is_idempotent_across_folder_and_table_sources(
    spark, tree, table, tmp_path
):
    output_path = str(tmp_path / "catalog")
    rows_from_table = jobs.build_catalog(spark, table, output_path).collect()
    assert {row.path for row in rows_from_table} == set(IMAGES)
    assert all(
        (row.error is None) == (row.format is not None) for row in rows_from_table
    )
    assert_same_rows(
        jobs.build_catalog(spark, str(tree), output_path).collect(), rows_from_table
    )
    assert_same_rows(
        read_catalog(spark, f"{output_path}/parquet").collect(), rows_from_table
    )
    assert_same_rows(
        read_catalog(spark, f"{output_path}/csv", "csv").collect(), rows_from_table
    )
    assert_same_rows(
        jobs.build_catalog_report(spark, f"{output_path}/csv", "csv").collect(),
        jobs.build_catalog_report(spark, f"{output_path}/parquet").collect(),
    )


def test_empty_folder_yields_empty_outputs_and_preserves_schema(spark, tmp_path):
    (tmp_path / "none").mkdir()
    catalog_df = jobs.build_catalog(
        spark, str(tmp_path / "none"), str(tmp_path / "catalog")
    )
    assert catalog_df.dtypes == from_records(spark, []).dtypes
    assert (
        catalog_df.isEmpty()
        and jobs.profile_folder(spark, str(tmp_path / "none")).isEmpty()
    )
    assert jobs.map_photo_locations(spark, str(tmp_path / "none")).isEmpty()


def test_unsigned_coordinates_ignore_hemisphere(table):
    unsigned_df = extraction.extract_metadata(table, signed=False).where(
        "latitude IS NOT NULL"
    )
    assert {(row.latitude, row.longitude) for row in unsigned_df.collect()} == {
        (20, 40),
        (10, 60),
    }


def test_map_photo_locations(spark, table):
    summary_stats = (6, 2, -5.0, -10.0, 15.0, 50.0)
    expected = [
        ("IMG_20240229_1.jpg", 4000, 3000, -20.0, 40.0, 20.0, 40.0, *summary_stats),
        ("_DSC1.jpg", 1000, 1000, 10.0, -60.0, 10.0, 60.0, *summary_stats),
    ]
    assert_same_rows(jobs.map_photo_locations(spark, table).collect(), expected)


def test_refresh_upserts_only_new_and_newer_files_and_ignores_incomplete_version(
    spark, tree, tmp_path
):
    location = tmp_path / "catalog" / "parquet"
    initial_rows = collect_by_key(
        jobs.build_catalog(spark, str(tree), str(location.parent)), "path"
    )
    write_file(tree, "new.png", png(make_noise_image(7, 7)))
    write_file(tree, "_DSC1.jpg", b"overwritten", datetime(2025, 6, 1))
    write_file(tree, "B.PNG", png(make_noise_image(9, 9)))
    write_file(tree, "sub/zero.jpg", png(make_noise_image(9, 9)), datetime(2025, 1, 1))
    (tree / "IMG_20240229_1.jpg").unlink()
    write_file(location, "v00000002/part-0.parquet", b"left by a stopped job")
    assert collect_by_key(read_catalog(spark, str(location)), "path") == initial_rows

    merged_rows = collect_by_key(
        jobs.refresh_catalog(spark, str(tree), str(location)), "path"
    )
    changes = {
        path: (row.change_kind, row.width)
        for path, row in merged_rows.items()
        if row.change_kind != "kept"
    }
    assert changes == {"new.png": ("inserted", 7), "_DSC1.jpg": ("updated", None)}
    assert all(
        merged_rows[path][:-1] == tuple(row)
        for path, row in initial_rows.items()
        if path not in changes
    )

    changes_table = pyarrow.parquet.read_table(location / "v00000003-changes")
    assert (
        sorted(changes_table["path"].to_pylist()) == sorted(changes)
        and "change_kind" not in changes_table.column_names
    )

    stored_files = set(location.rglob("*"))
    rerun_rows = jobs.refresh_catalog(spark, str(tree), str(location)).collect()
    assert_same_rows(rerun_rows, [(*row[:-1], "kept") for row in merged_rows.values()])
    assert set(location.rglob("*")) == stored_files


def test_refresh_does_not_shadow_later_streaming_appends(spark, small, tree, tmp_path):
    files_table = pyarrow.parquet.read_table(table_path(small, "photo_files"))
    landing_dir = tmp_path / "landing"
    sink_path = str(tmp_path / "live" / "table")
    copy_path = str(tmp_path / "copy")
    landing_dir.mkdir()
    for index, batch in enumerate([files_table[:40], files_table[40:]]):
        pyarrow.parquet.write_table(batch, landing_dir / f"{index}.parquet")
        ingest_files(
            stream_parquet(spark, str(landing_dir), schemas.PHOTO_FILES_SCHEMA),
            str(tmp_path / "live"),
        ).catch_up()
        with pytest.raises(ValueError, match="give an output folder"):
            jobs.refresh_catalog(spark, str(tree), sink_path)
        jobs.refresh_catalog(spark, str(tree), sink_path, copy_path)
    n_images = extraction.filter_extensions(
        read_table(spark, small, "photo_files")
    ).count()
    assert read_catalog(spark, sink_path).count() == n_images
    assert read_catalog(spark, copy_path).count() == n_images + len(IMAGES)


def test_refresh_matches_reference_upsert(spark, medium, extracted, join_mode):
    sorted_rows = sorted(
        read_table_rows(medium, "photo_catalog"), key=lambda row: row["modified_at"]
    )
    expected = {row["path"]: (*row.values(), "kept") for row in sorted_rows}
    for file in read_table_rows(medium, "photo_files"):
        existing_row = expected.get(file["path"])
        if file["path"] in extracted and (
            not existing_row or file["modified_at"] > existing_row[-2]
        ):
            change_kind = "updated" if existing_row else "inserted"
            expected[file["path"]] = (
                *extracted[file["path"]],
                file["modified_at"],
                change_kind,
            )
    assert_same_rows(plans.refresh_catalog(spark, medium).collect(), expected.values())


def test_profile_matches_pandas(spark, medium, extracted):
    sized_pdf = pd.DataFrame([row.asDict() for row in extracted.values()]).dropna(
        subset=["width", "height"]
    )
    pixel_counts = (sized_pdf.width * sized_pdf.height).astype(int)
    dates = pd.to_datetime(
        sized_pdf.file_name.str.extract("([0-9]{8})")[0],
        format="%Y%m%d",
        errors="coerce",
    )
    sections = {
        "total": {"images": len(extracted), "sized": len(sized_pdf)},
        "missing": sized_pdf[["datetime", "camera_model"]].isna().sum(),
        "size_category": Counter(
            pd.cut(
                pixel_counts,
                [0, 1e6, 5e6, np.inf],
                right=False,
                labels=["Low", "Medium", "High"],
            )
        ),
        "top_resolution": dict(Counter(sorted(pixel_counts)).most_common(10)),
        "resolution_bin": dict(enumerate(np.histogram(pixel_counts, 20)[0])),
        "aspect_bin": dict(
            enumerate(
                np.histogram(
                    (sized_pdf.width / sized_pdf.height)[sized_pdf.height != 0], 20
                )[0]
            )
        ),
        "year": Counter(dates.dropna().dt.year),
    }
    expected = [
        (section, str(item), int(n))
        for section, items in sections.items()
        for item, n in items.items()
        if n
    ]
    assert_same_rows(plans.profile_folder(spark, medium).collect(), expected)


def test_profile_of_identical_images_uses_middle_bin(spark):
    files_df = spark.createDataFrame(
        [(f"{n}.jpg", WHEN, make_jpeg_header(1, 10)) for n in range(3)],
        schemas.PHOTO_FILES_SCHEMA,
    )
    bins = jobs.profile_folder(spark, files_df).where("section LIKE '%bin'").collect()
    assert_same_rows(bins, [("resolution_bin", "10", 3), ("aspect_bin", "10", 3)])


def test_format_audit(spark, table):
    unreadable_df = spark.createDataFrame(
        [("lost.JPEG", WHEN, None)], schemas.PHOTO_FILES_SCHEMA
    )
    file_sizes = [len(content) for content in (IMAGES | NON_IMAGE_FILES).values()]
    expected = [
        ("jpg", "JPEG", 2, file_sizes[0] + file_sizes[2], 2, 13_000_000),
        ("png", "PNG", 1, file_sizes[1], 1, 6),
        ("jpeg", "PNG", 1, file_sizes[3], 1, 4),
        ("jpg", "empty", 1, 0, 0, 0),
        ("jpg", "other", 1, file_sizes[5], 0, 0),
        ("other", "other", 1, file_sizes[6], 0, 0),
        ("other", "JPEG", 1, file_sizes[7], 1, 1),
        ("jpeg", "unread", 1, 0, 0, 0),
    ]
    assert_same_rows(
        inventory.file_format_audit(table.union(unreadable_df)).collect(), expected
    )


def test_format_audit_totals_match_catalog(spark, medium, extracted):
    image_rows = [
        row
        for row in plans.file_format_audit(spark, medium).collect()
        if row.extension != "other"
    ]
    assert sum(row.n_files for row in image_rows) == len(extracted)
    assert sum(row.total_pixels for row in image_rows) == sum(
        r.width * r.height for r in extracted.values() if r.format
    )


def test_extracted_strings_match_file_content(medium, extracted):
    for file in read_table_rows(medium, "photo_files"):
        row = extracted.get(file["path"])
        if row and row.error is None:
            timestamps = {
                match.decode()
                for match in re.findall(
                    rb"(\d{4}:\d\d:\d\d \d\d:\d\d:\d\d)\0", file["content"]
                )
            }
            assert timestamps <= {row.datetime, row.datetime_original}
            assert (row.camera_model or "").encode("latin-1") in file["content"]


@pytest.mark.parametrize(
    "step",
    [
        steps.extract_header,
        steps.extract_exif,
        steps.extract_camera,
        steps.extract_gps,
        steps.dms_to_decimal,
    ],
)
def test_individual_steps_match_catalog(spark, medium, extracted, step):
    result_df = step(spark, medium)
    common_columns = [
        name
        for name in result_df.columns
        if name in schemas.column_names(schemas.METADATA_SCHEMA)
    ]
    assert_same_rows(
        result_df.select(*common_columns).collect(),
        [[row[name] for name in common_columns] for row in extracted.values()],
    )


def test_catalog_csv_is_readable_by_standard_parser(spark, tmp_path):
    record = {
        "path": "a",
        "camera_model": ' say "hi",\r\nthere\\',
        "latitude": 0.1 + 0.2,
    }
    write_catalog(from_records(spark, [record]).coalesce(1), str(tmp_path), "csv")
    with next(tmp_path.glob("*/*.csv")).open(newline="") as file:
        (row,) = csv.DictReader(file)
    assert {name: value for name, value in row.items() if value} == {
        name: str(value) for name, value in record.items()
    }


def test_read_catalog_raises_without_complete_version(spark, tmp_path):
    write_file(tmp_path, "v00000001/part-0.parquet", b"left by a stopped job")
    with pytest.raises(FileNotFoundError, match="no completely written version"):
        read_catalog(spark, str(tmp_path))


def test_write_catalog_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep me")
    for path in ("first", "second"):
        write_catalog(from_records(spark, [{"path": path}]), str(tmp_path))
    assert [row.path for row in read_catalog(spark, str(tmp_path)).collect()] == [
        "second"
    ]
    assert (tmp_path / "precious.txt").read_text() == "keep me"
