"""End-to-end CLI tests that chain commands through real folders, as a user would."""

import shutil

import pytest

from lumenfold.cli import main
from lumenfold.sources.catalog import read_catalog
from lumenfold.sources.tables import table_path
from lumenfold.sources.versions import resolve_current_path
from tests.support.rows import read_json_rows, read_table_rows


def run(*args):
    main(list(map(str, args)))


def read_stored_rows(spark, location):
    return spark.read.parquet(resolve_current_path(spark, str(location))).collect()


def test_catalog_and_report_commands_end_to_end(
    spark, small, image_folder, tmp_path, capsys
):
    run("ingest", image_folder, tmp_path / "store")
    run(
        "build-catalog",
        tmp_path / "store",
        tmp_path / "catalog",
        "--partition-by",
        "format",
    )
    n_images = read_catalog(spark, str(tmp_path / "catalog" / "parquet")).count()
    run("refresh-catalog", image_folder, tmp_path / "catalog" / "parquet")
    assert f"|kept|{n_images}|" in capsys.readouterr().out.replace(" ", "")

    run("report", tmp_path / "catalog" / "csv", tmp_path / "report", "--format", "csv")
    run(
        "trips",
        table_path(small, "photo_catalog"),
        tmp_path / "trips",
        "--gap-hours",
        48,
    )
    assert read_stored_rows(spark, tmp_path / "trips")
    run("profile", image_folder, tmp_path / "profile")
    run("locate", image_folder, tmp_path / "map")
    for command, output_dir in (("label", "labels"), ("subjects", "subjects")):
        table_paths = (
            table_path(small, name) for name in ("photo_tags", "class_keywords")
        )
        run(command, image_folder, *table_paths, tmp_path / output_dir)
    assert (
        sum(row.n for row in read_stored_rows(spark, tmp_path / "subjects" / "profile"))
        == n_images
    )
    assert ("maker", "UNKNOWN", n_images) in read_stored_rows(
        spark, tmp_path / "report"
    )
    assert ("total", "images", n_images) in read_stored_rows(
        spark, tmp_path / "profile"
    )
    assert read_stored_rows(spark, tmp_path / "map") == [] and list(
        (tmp_path / "labels").glob("csv/*/*.csv")
    )


def test_training_and_scoring_commands_end_to_end(
    spark, small, label_folder, image_folder, tmp_path
):
    pretrained_path = table_path(small, "saved_models")
    checkpoints_path = tmp_path / "run" / "checkpoints"
    run("prepare", label_folder, image_folder, tmp_path / "sets")
    run(
        "train",
        label_folder,
        image_folder,
        tmp_path / "run",
        "--models",
        pretrained_path,
        "--epochs",
        1,
    )
    assert read_json_rows(tmp_path / "run" / "test_results")[0]["weight_shift"] > 0
    run("evaluate", label_folder, image_folder, checkpoints_path, tmp_path / "quality")
    run("classify", image_folder, checkpoints_path, tmp_path / "verdicts")
    (counts,), (metrics,) = read_json_rows(
        tmp_path / "sets" / "row_counts"
    ), read_json_rows(tmp_path / "quality" / "metrics")
    assert metrics["n"] == counts["n_verified"]
    assert len(read_stored_rows(spark, tmp_path / "verdicts")) == len(
        read_table_rows(small, "class_images")
    )


def test_stream_command_processes_available_data_and_exits(spark, small, tmp_path):
    (tmp_path / "landing").mkdir()
    shutil.copy(table_path(small, "class_images"), tmp_path / "landing")
    command = ("stream", tmp_path / "landing", tmp_path / "out", "--kind", "classify")
    with pytest.raises(SystemExit, match="--models"):
        run(*command)
    run(*command, "--models", table_path(small, "saved_models"))
    assert len(read_stored_rows(spark, tmp_path / "out" / "table")) == len(
        read_table_rows(small, "class_images")
    )
