"""Test parsing of the label CSV export. The malformed records are synthetic."""

import csv
import io
import random
import re
from decimal import Decimal

import pytest
from lumenfold.functions.numbers import parse_bigint
from lumenfold.plans import labels as plans
from tests.support.rows import assert_same_rows, read_table_rows


def slow_number(cell):
    if not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell or ""
    ):
        return None
    number = int(Decimal(cell))
    return number if -(2**63) <= number < 2**63 else None


def reference_records(files):
    for name, text in files:
        for record in csv.DictReader(io.StringIO(text, newline="")):
            bucket = record["semantic_bucket"] or None
            tags = record.get("tags") or None
            yield name, slow_number(record["photo_id"]), bucket, tags, slow_number(
                record.get("rating")
            )


def test_parsed_export_matches_csv_module(spark, large):
    files = [tuple(file.values()) for file in read_table_rows(large, "label_files")]
    assert_same_rows(
        plans.read_features(spark, large).collect(), reference_records(files)
    )


def test_parse_bigint_preserves_precision(spark):
    cells = [
        "12",
        " 12 ",
        "12.0",
        "12.",
        ".5",
        "-.5",
        "+7",
        "-12.9",
        "1e3",
        "1.25E+1",
        "125e-1",
        "5e-9",
        "0e30",
        "007",
    ]
    cells += [
        "9007199254740993.0",
        "9223372036854775807.9",
        "9223372036854775808",
        "-9223372036854775808.5",
        "1e19",
    ]
    cells += [
        "0." + "9" * 50,
        "0." + "0" * 40 + "17e42",
        "0" * 30 + "4",
        "1" + "0" * 30 + "e-29",
    ]
    cells += [
        "",
        ".",
        "-",
        "e5",
        "1e",
        "im12",
        "1 2",
        "\t1",
        "1\n",
        "NaN",
        "inf",
        "0x10",
        "1d",
        "１２",
        None,
    ]
    df = spark.createDataFrame([(cell,) for cell in cells], "cell string")
    assert_same_rows(
        df.select("cell", parse_bigint("cell")).collect(),
        zip(cells, map(slow_number, cells)),
    )
