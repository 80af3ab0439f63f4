"""Test queries on small datasets against manually calculated results."""

from datetime import datetime
from math import log, nan

import pytest

from lumenfold import schemas
from lumenfold.plans import cameras, evaluation, places, runs, timeline
from lumenfold.sources.tables import TABLE_SCHEMAS, create_small_df, table_path
from tests.support.rows import assert_same_rows

EVEN = [0.0] * 6
FIRST = [log(5), 0, 0, 0, 0, 0]
SECOND = [0, log(5), 0, 0, 0, 0]
# With class weights of 1 and 1/3, batch 0 has a loss of (ln 2 + ln 10 / 3) / (4/3), and batch 1 of ln 2.
SCORES = [
    (0, 0, FIRST),
    (0, 1, FIRST),
    (1, 1, SECOND),
    (1, None, EVEN),
    (1, 0, [nan] * 6),
]
EXPECTED_BATCH_LOSS = (2 * (3 * log(2) + log(10)) / 4 + log(2)) / 3


@pytest.fixture
def store(spark, tmp_path):
    """Return a function that writes a Parquet table and returns the data directory. Omitted columns are null."""

    def write_table(table, columns, rows):
        records = [dict(zip(columns.split(), row)) for row in rows]
        full_rows = [
            tuple(map(row.get, schemas.column_names(TABLE_SCHEMAS[table])))
            for row in records
        ]
        create_small_df(spark, full_rows, TABLE_SCHEMAS[table]).write.parquet(
            table_path(tmp_path, table)
        )
        return str(tmp_path)

    return write_table


@pytest.fixture
def one_run(store):
    times = datetime(2025, 1, 1), datetime(2025, 1, 1, 0, 10, 3)
    run_rows = [
        (1, "m", 3, [0, 3, 9, 9, 9, 9], *times),
        (2, "stopped", 3, [1] * 6, times[0], None),
    ]
    store(
        "training_runs",
        "run_id model_name epochs train_counts started_at finished_at",
        run_rows,
    )
    store(
        "epoch_metrics", "run_id epoch val_f1", [(1, 1, nan), (1, 3, 0.5), (1, 2, 0.5)]
    )
    return store(
        "eval_scores",
        "run_id split epoch batch_no label logits",
        [(1, "test", 3, *row) for row in SCORES],
    )


def test_capture_time(spark, store):
    cases = {
        ("2025:03:09 02:30:00", "2020:01:01 00:00:00"): (
            datetime(2025, 3, 9, 2, 30),
            "datetime_original",
        ),
        ("2023:02:29 10:00:00", "2024:02:29 23:59:59"): (
            datetime(2024, 2, 29, 23, 59, 59),
            "datetime",
        ),
        ("2024:01:01 24:00:00", "2024:01:01 10:00:60"): (None, None),
        ("2024:01:01 10:00:00 ", "2024-01-01 10:00:00"): (None, None),
        ("0000:01:01 00:00:00", None): (None, None),
    }
    times_df = timeline.capture_time(
        spark, store("photo_catalog", "datetime_original datetime", cases)
    )
    assert_same_rows(
        times_df.select("captured_at", "time_source").collect(), cases.values()
    )


def test_maker_share_by_year(spark, store):
    makes_by_year = {2020: ["a", " A ", "a", ""], 2021: ["A", "b"], 2023: ["a"]}
    rows = [
        (f"{year}:06:01 12:00:00", make)
        for year, makes in makes_by_year.items()
        for make in makes
    ] + [(None, "a")]
    expected = [
        (2020, "A", 3, 0.75, None),
        (2020, "UNKNOWN", 1, 0.25, None),
        (2021, "A", 1, 0.5, 0.75),
    ]
    expected += [(2021, "B", 1, 0.5, 0.0), (2023, "A", 1, 1.0, None)]
    shares_df = cameras.maker_share_by_year(
        spark, store("photo_catalog", "datetime camera_make", rows)
    )
    assert_same_rows(shares_df.collect(), expected)


def test_hotspot_profile(spark, store):
    rows = [
        (-0.5, 2.0, "b", "2020:01:01 18:00:00"),
        (-1.0, 2.9, "a", "2021:01:01 07:00:00"),
    ]
    rows += [(-0.1, 2.5, " ", None)] * 2 + [
        (90.0, 180.0, None, None),
        (91.0, 0.0, "c", None),
        (nan, 0.0, "c", None),
    ]
    expected = [
        (-1, 2, 4, "A", 7, datetime(2020, 1, 1, 18), datetime(2021, 1, 1, 7)),
        (90, 180, 1, *[None] * 4),
    ]
    hotspots_df = places.hotspot_profile(
        spark, store("photo_catalog", "latitude longitude camera_make datetime", rows)
    )
    assert_same_rows(hotspots_df.collect(), expected)


def test_map_tile_counts(spark, store):
    data_dir = store(
        "photo_catalog",
        "latitude longitude",
        [(90.0, 180.0), (60.0, 30.0), (0.0, -180.0), (5.0, None)],
    )
    expected = [
        (0, 0, 0, 3, 50.0, 10.0),
        (1, 1, 0, 2, 75.0, 105.0),
        (1, 0, 1, 1, 0.0, -180.0),
    ]
    expected += [
        (2, 3, 0, 1, 90.0, 180.0),
        (2, 2, 1, 1, 60.0, 30.0),
        (2, 0, 2, 1, 0.0, -180.0),
    ]
    assert_same_rows(
        places.map_tile_counts(spark, data_dir).filter("zoom <= 2").collect(), expected
    )


def test_weighted_loss(spark, one_run):
    expected = [(1, "test", 3, 3, EXPECTED_BATCH_LOSS, (4 * log(2) + log(10)) / 5)]
    assert_same_rows(evaluation.weighted_loss(spark, one_run).collect(), expected, 1e-6)


def test_classification_report(spark, one_run):
    expected = [
        (1, "landscape_nature", 0.5, 1.0, 2 / 3, 1),
        (1, "portrait_people", 1.0, 0.5, 2 / 3, 2),
    ]
    expected += [
        (1, class_name, 0.0, 0.0, 0.0, 0) for class_name in schemas.CLASSES[2:]
    ]
    expected += [
        (1, "macro avg", 0.75, 0.75, 2 / 3, 3),
        (1, "weighted avg", 5 / 6, 2 / 3, 2 / 3, 3),
    ]
    expected += [(1, "accuracy", None, None, 2 / 3, 3)]
    assert_same_rows(
        evaluation.classification_report(spark, one_run).collect(), expected
    )


def test_run_summary(spark, one_run):
    run_metadata = ("m", 6, list(schemas.CLASSES), 10.1, datetime(2025, 1, 1, 0, 10, 3))
    expected = [(1, 2 / 3, 2 / 3, EXPECTED_BATCH_LOSS, 2, 0.5, 3, *run_metadata)]
    assert_same_rows(runs.run_summary(spark, one_run).collect(), expected, 1e-6)


def test_maker_names_do_not_depend_on_the_locale(spark, store):
    data_dir = store("photo_catalog", "camera_make", [("Voigtländer",)])
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    profile_df = cameras.device_profile(spark, data_dir).select("maker")
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert profile_df.collect() == [("VOIGTLÄNDER",)]
    finally:
        locale.setDefault(original_locale)
