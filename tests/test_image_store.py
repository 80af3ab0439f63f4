"""Tests for the image store. All test files, including corrupt copies, are synthetic."""

import hashlib
from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from lumenfold import schemas
from lumenfold.jobs import catalog as jobs
from lumenfold.sources import image_store
from lumenfold.sources.image_store import ImageStore
from tests.support.image_files import make_jpeg_header, make_noise_image, png
from tests.support.rows import assert_same_rows, collect_by_key

WHEN = datetime(2025, 3, 9, 2, 30, 0, 250000)
LATER = datetime(2025, 6, 1)
CONTENTS = {
    "a.jpg": make_jpeg_header(4, 3),
    "A.JPG": make_jpeg_header(4, 3),
    "_hidden/.x=1/café 100%+.png": png(make_noise_image(2, 2)),
    "_hidden/.x=1/café 100%+.png": b"",
    "notes.txt ": b"text",
}
FILES = [
    (path, WHEN, content) for path, content in (CONTENTS | {"unread.jpg": None}).items()
]


def load(spark, store_path, files):
    return jobs.ingest_image_store(
        spark, spark.createDataFrame(files, schemas.PHOTO_FILES_SCHEMA), store_path
    )


def expected_manifest(files):
    for path, modified_at, content in files:
        if content is None:
            yield path, "unreadable", modified_at, None, None
        else:
            yield path, "stored", modified_at, len(content), hashlib.md5(
                content
            ).hexdigest()


def assert_store_contents(spark, store_path, files):
    assert_same_rows(
        ImageStore(spark, store_path).read().collect(),
        [file for file in files if file[2] is not None],
    )
    assert_same_rows(
        ImageStore(spark, store_path).manifest().drop("load_no").collect(),
        expected_manifest(files),
    )


def test_incremental_load_writes_only_changed_files(spark, tmp_path):
    store_path = str(tmp_path / "my store")
    assert_same_rows(
        load(spark, store_path, FILES).collect(),
        load(spark, store_path, FILES).collect(),
    )
    assert_store_contents(spark, store_path, FILES)

    updated_files = [
        ("a.jpg", WHEN, b"edited"),
        ("A.JPG", LATER, CONTENTS["A.JPG"]),
        ("unread.jpg", WHEN, b"back"),
    ]
    updated_files += [FILES[2], (FILES[3][0], WHEN, None)]
    manifest = collect_by_key(load(spark, store_path, updated_files), "path")
    assert [manifest[path].load_no for path, _, _ in updated_files] == [
        3,
        3,
        3,
        1,
        None,
    ]
    assert_store_contents(spark, store_path, updated_files)
    assert spark.read.parquet(f"{store_path}/files/*").count() == len(CONTENTS) + 3
    assert not spark.catalog.listTables()


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.withColumn(
            "content", expr("if(path = 'new.jpg', X'00', content)")
        ),
        lambda df: df.filter("path != 'new.jpg'"),
    ],
)
def test_corrupt_write_fails_load_and_leaves_store_unchanged(
    spark, tmp_path, monkeypatch, damage
):
    store_path = str(tmp_path)
    original_write = image_store.write_buckets
    extended_files = [*FILES, ("new.jpg", WHEN, b"1")]
    load(spark, store_path, FILES)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="1 stored files differ .* such as new.jpg"
    ):
        patch.setattr(
            image_store,
            "write_buckets",
            lambda df, *args: original_write(damage(df), *args),
        )
        load(spark, store_path, extended_files)
    assert_store_contents(spark, store_path, FILES)
    load(spark, store_path, extended_files)
    assert_store_contents(spark, store_path, extended_files)


def test_rejects_duplicate_paths(spark, tmp_path):
    with pytest.raises(ValueError, match="more than once"):
        load(spark, str(tmp_path), FILES + FILES[:1])
    with pytest.raises(FileNotFoundError, match="no completely loaded"):
        ImageStore(spark, str(tmp_path)).read()


def test_bucket_count_grows_with_store_size(spark, tmp_path, monkeypatch):
    assert load(spark, str(tmp_path), []).collect() == []
    monkeypatch.setattr(image_store, "BYTES_PER_BUCKET", 100)
    files = [(f"{index}.jpg", WHEN, bytes(10)) for index in range(200)]
    load(spark, str(tmp_path), files)
    assert len(ImageStore(spark, str(tmp_path)).read().inputFiles()) == 20
    assert_store_contents(spark, str(tmp_path), files)


def test_store_and_source_folder_yield_same_catalog_on_mounted_file_system(
    spark, tmp_path, mount
):
    for path, content in CONTENTS.items():
        (tmp_path / "photos" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "photos" / path).write_bytes(content)
    root = mount(tmp_path)
    assert jobs.ingest_image_store(
        spark, f"{root}/photos", f"{root}/store"
    ).count() == len(CONTENTS)
    catalogs = [
        jobs.build_catalog(spark, f"{root}/{name}", f"{root}/out").collect()
        for name in ("photos", "store")
    ]
    assert len(catalogs[0]) == 4
    assert_same_rows(*catalogs)
