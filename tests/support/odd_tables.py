"""Tables with edge-case rows. All values, including the deliberately corrupted ones, are synthetic test data."""

from datetime import datetime
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet

from lumenfold.sources.tables import TABLE_SCHEMAS, table_path

# A local time that does not exist in the test session's time zone (DST gap).
WHEN = datetime(2025, 3, 9, 2, 30, 0, 123456)

TEXTS = [
    "",
    " ",
    "  padded ",
    "ALL",
    "unknown",
    "Größe",
    'a "b", c',
    "back\\",
    '\\"',
    '""',
    '"',
    "#x",
    "NaN",
    "null",
]
TEXTS += [
    "two\nlines",
    "cr\rlf\r\n",
    "end\r",
    "\ttab",
    "nul\0byte",
    "写真\U0001f4f7",
    "\ufeffmark",
    "x" * 5000,
]

TIMESTAMPS = [
    "2021:03:14 02:30:00",
    "0001:01:01 00:00:00",
    "9999:12:31 23:59:59",
    "1582:10:10 12:00:00",
]
TIMESTAMPS += [
    "2024:02:29 10:00:00",
    "2023:02:29 10:00:00",
    "0000:01:01 00:00:00",
    "2020:01:01 24:00:00",
]
TIMESTAMPS += [
    "2020:01:01 23:59:60",
    "2020:01:01 10:00:00\n",
    "2020:01:01 10:00:00 ",
    "2020-01-01 10:00:00",
    "",
]

FILE_NAMES = [
    "16770921.jpg",
    "16770922.jpg",
    "22620411.jpg",
    "22620412.jpg",
    "99999999_20230101.jpg",
    "20230230.jpg",
]
FILE_NAMES += ["20230101123456.jpg", "２０２１０５０６_20200101.jpg", "1234567.jpg"]

IMAGE_SIZES = [
    (1000, 1000),
    (999_999, 1),
    (2500, 2000),
    (4_999_999, 1),
    (65_535, 65_535),
    (10, 0),
    (0, 0),
    (-3000, 2000),
]
IMAGE_SIZES += [(-3000, -2000), (None, 5), (5, None)]

COORDINATES = [
    (90.0, 180.0),
    (-90.0, -180.0),
    (0.0, 0.0),
    (-0.0, -0.5),
    (90.01, 0.0),
    (0.0, -180.01),
    (nan, 1.0),
]
COORDINATES += [
    (1.0, inf),
    (-inf, 1.0),
    (1.0, None),
    (10.1, 179.9),
    (10.3, 180.0),
    (10.6, -179.7),
    (86.0, 5.0),
]

LOGITS = [
    [0.0] * 6,
    [1.0, 5.0, 5.0, 0.0, 0.0, 0.0],
    [-0.0, 0.0, -1.0, -1.0, -1.0, -1.0],
    [3e38, -3e38, 0, 0, 0, 0],
]
LOGITS += [
    [1.0] * 5,
    [1.0] * 7,
    [],
    None,
    [1.0] * 5 + [None],
    [1.0] * 5 + [nan],
    [inf] + [0.0] * 5,
    [-inf] + [0.0] * 5,
]


def _catalog_rows():
    cases = [
        {"camera_make": value, "camera_model": value, "error": value, "iso": 0}
        for value in TEXTS
    ]
    cases += [
        {"datetime_original": value, "iso": 65_535, "latitude": -1.0, "longitude": 1.0}
        for value in TIMESTAMPS
    ]
    cases += [
        {"datetime_original": "bad", "datetime": value, "file_name": "20200101.jpg"}
        for value in TIMESTAMPS
    ]
    cases += [{"file_name": name, "width": 4, "height": 3} for name in FILE_NAMES]
    cases += [
        {"width": width, "height": height, "format": "ALL", "iso": -5}
        for width, height in IMAGE_SIZES
    ]
    cases += [
        {"camera_model": "lens", "focal_length": value}
        for value in (nan, inf, -inf, 0.0, 1e-300, 0.1 + 0.2)
    ]
    cases += [
        {"latitude": latitude, "longitude": longitude}
        for latitude, longitude in COORDINATES
    ]
    rows = [
        {"path": f"odd/{n}", "file_name": "a.jpg", "modified_at": WHEN, **fields}
        for n, fields in enumerate(cases)
    ]
    stale_rows = [
        {**row, "modified_at": datetime(2025, 1, 1), "iso": 7} for row in rows[::3]
    ]
    return rows * 5 + stale_rows


def _score_rows():
    return [
        {
            "run_id": run,
            "split": split,
            "epoch": 1,
            "batch_no": n % 3,
            "photo_id": 1,
            "label": label,
            "logits": logits,
        }
        for run in (901, 902, 999)
        for split in ("val", "test")
        for n, logits in enumerate(LOGITS * 2)
        for label in (0, 1, 5, 6, -1, None)
    ]


def _run_rows():
    settings = {
        "model_name": "m",
        "epochs": 3,
        "batch_size": 8,
        "lr": 0.5,
        "weight_decay": 0.0,
        "unfreeze_after": 0,
    }
    base_row = {
        **settings,
        "freeze_backbone": True,
        "started_at": datetime(2025, 3, 9, 1, 0),
    }
    return [
        {
            **base_row,
            "run_id": 901,
            "train_counts": [0, None, 7],
            "finished_at": datetime(2025, 3, 9, 4, 0, 3),
        },
        {
            **base_row,
            "run_id": 902,
            "train_counts": [9, 2, 0, 0, 0, -4],
            "finished_at": WHEN,
        },
        {**base_row, "run_id": 903, "train_counts": [], "finished_at": WHEN},
        {**base_row, "run_id": 904, "train_counts": [1] * 6},
    ]


def _epoch_rows():
    f1_by_run = {
        901: [0.0, 0.5, 0.5, nan, None, 0.7, 0.7],
        902: [0.0, nan, None, -1.0],
        904: [0.7],
        998: [0.1 + 0.2],
    }
    return 2 * [
        {
            "run_id": run,
            "epoch": 1 + 3000 * n,
            "val_f1": score,
            "val_acc": n / 10,
            "train_loss": inf,
            "val_loss": nan,
        }
        for run, scores in f1_by_run.items()
        for n, score in enumerate(scores)
    ]


def _batch_rows():
    batches_by_epoch = {
        1: [(4, 0.5), (2, None)],
        2: [(4, nan), (4, 1.0)],
        3: [(0, 1.0)],
        4: [(3, None)],
    }
    base_row = {"run_id": 901, "logged_at": WHEN}
    return 2 * [
        {
            **base_row,
            "epoch": epoch,
            "batch_no": n,
            "n_rows": size,
            "n_correct": size // 2,
            "loss": loss,
        }
        for epoch, batches in batches_by_epoch.items()
        for n, (size, loss) in enumerate(batches)
    ]


def _label_rows():
    pairs = [
        (None, "food"),
        (9001, "Food"),
        (9001, "food "),
        (9001, None),
        (9002, "food"),
        (9003, "animals"),
    ]
    pairs += [(9001, "food")] * 20 + [(9001, "animals"), (-1, "food")]
    return [
        {"label_id": 2**62 - n, "photo_id": photo_id, "semantic_bucket": name}
        for n, (photo_id, name) in enumerate(pairs)
    ]


def write_edge_case_tables(source_dir, output_dir):
    paths = ["top.JPG", ".png", "a.jpg.bak", "b.jpg\n", "x.jpg/y", "odd/ /z.Jpeg"]
    paths += ["odd/\uff21.png", "odd/\U0001f4f7.png"]
    vectors = [
        None,
        [],
        [0.0] * 64,
        [1.0] * 63,
        [1.0] * 65,
        *([1.0] * 63 + [last] for last in (None, nan, inf)),
    ]
    extra_rows = {
        "photo_files": [
            {"path": path, "modified_at": WHEN, "content": b"" if n % 2 else None}
            for n, path in enumerate(paths)
        ],
        "photo_catalog": _catalog_rows(),
        "class_images": [
            {"file_name": name}
            for name in ("im9001.jpg", "IM9002.JPG", "im09003.jpg", "im-1.jpg")
        ],
        "photo_labels": _label_rows(),
        "photo_features": 2
        * [
            {"photo_id": 9001 + n, "features": vector}
            for n, vector in enumerate(vectors)
        ],
        "training_runs": _run_rows(),
        "epoch_metrics": _epoch_rows(),
        "train_batches": _batch_rows(),
        "eval_scores": _score_rows(),
    }
    for name in TABLE_SCHEMAS:
        table = pyarrow.parquet.read_table(table_path(source_dir, name))
        extended = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows.get(name, []), table.schema)]
        )
        pyarrow.parquet.write_table(extended, table_path(output_dir, name))
    return str(output_dir)


def write_empty_tables(source_dir, output_dir):
    for name in TABLE_SCHEMAS:
        table = pyarrow.parquet.read_table(table_path(source_dir, name))
        pyarrow.parquet.write_table(
            table if name == "saved_models" else table.slice(0, 0),
            table_path(output_dir, name),
        )
    return str(output_dir)
