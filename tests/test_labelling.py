"""Test tag-based labeling and per-class reports against pure-Python reference implementations."""

import re
import statistics
from collections import Counter, defaultdict
from datetime import datetime
from math import floor

import pytest

from lumenfold import schemas
from lumenfold.plans import files
from lumenfold.plans import labels as plans
from tests.support.rows import assert_same_rows, read_table_rows


def normalize_terms(terms):
    return {(term or "").strip(" ").lower() for term in terms or ()} - {""}


def load_class_keywords(data_dir):
    rows = read_table_rows(data_dir, "class_keywords")
    return {
        name: normalize_terms(
            row["keyword"] for row in rows if row["semantic_bucket"] == name
        )
        for name in schemas.CLASSES
    }


def reference_labels(data_dir):
    keywords = load_class_keywords(data_dir)
    tags = defaultdict(set)
    for row in read_table_rows(data_dir, "photo_tags"):
        tags[row["path"]] |= normalize_terms(row["tags"])
    photo_ids = dict.fromkeys(
        row["path"] for row in read_table_rows(data_dir, "photo_files")
    )
    for name in (row["file_name"] for row in read_table_rows(data_dir, "class_images")):
        match = re.fullmatch(r"im(0|-?[1-9][0-9]*)\.jpg", name)
        photo_ids[name] = (
            int(match[1]) if match and abs(int(match[1])) < 2**63 else None
        )
    for path in (
        path for path in photo_ids if path.lower().endswith((".jpg", ".jpeg", ".png"))
    ):
        best_class = max(keywords, key=lambda name: len(keywords[name] & tags[path]))
        matched_keywords = sorted(keywords[best_class] & tags[path])
        bucket = (
            best_class if matched_keywords else "other" if tags[path] else "unknown"
        )
        yield path, photo_ids[path], sorted(tags[path]), bucket, matched_keywords


def most_common_value(values, default=None):
    return min(
        Counter(values).items(), key=lambda pair: (-pair[1], pair[0]), default=[default]
    )[0]


def capture_time(photo):
    for text in (photo.datetime_original, photo.datetime):
        if match := re.fullmatch(
            r"(\d{4}):(\d\d):(\d\d) (\d\d):(\d\d):(\d\d)", text or "", re.ASCII
        ):
            try:
                return datetime(*map(int, match.groups()))
            except ValueError:
                continue
    return None


@pytest.fixture(params=["medium", "odd", "empty"])
def folder(request):
    if request.param == "odd":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param)


def test_semantic_buckets_match_reference(spark, folder):
    assert_same_rows(
        plans.derive_semantic_buckets(spark, folder).collect(), reference_labels(folder)
    )


def test_top_tags(spark, folder):
    tagged = [
        (bucket, tags) for _, _, tags, bucket, _ in reference_labels(folder) if tags
    ]
    global_counts = Counter(tag for _, tags in tagged for tag in tags)
    keywords = set().union(*load_class_keywords(folder).values())
    expected = []
    for name, size in Counter(bucket for bucket, _ in tagged).items():
        counts = Counter(
            sorted(tag for bucket, tags in tagged if bucket == name for tag in tags)
        )
        for rank, (tag, n) in enumerate(counts.most_common(20), 1):
            expected.append(
                (
                    name,
                    tag,
                    rank,
                    n,
                    n / size,
                    n / size * len(tagged) / global_counts[tag],
                    tag in keywords,
                )
            )
    assert_same_rows(plans.top_tags_per_bucket(spark, folder).collect(), expected)


def test_subject_profiles(spark, folder):
    bucket_by_path = {row[0]: row[3] for row in reference_labels(folder)}
    groups = defaultdict(list)
    expected = []
    for photo in files.build_catalog(spark, folder).collect():
        groups[bucket_by_path[photo.path]].append(photo)
    for name, photos in groups.items():
        coordinates = [
            (p.latitude, p.longitude)
            for p in photos
            if None not in (p.latitude, p.longitude)
        ]
        cells = [
            (floor(lat), floor(lon))
            for lat, lon in coordinates
            if abs(lat) <= 90 and abs(lon) <= 180
        ]
        top_make = most_common_value(
            filter(None, ((p.camera_make or "").strip(" ").upper() for p in photos))
        )
        times = list(filter(None, map(capture_time, photos)))
        peaks = most_common_value(time.hour for time in times), most_common_value(
            time.month for time in times
        )
        pixel_counts = [
            p.width * p.height for p in photos if None not in (p.width, p.height)
        ]
        isos = [p.iso for p in photos if p.iso is not None]
        medians = (
            float(statistics.median(values)) if values else None
            for values in (pixel_counts, isos)
        )
        expected.append(
            (
                name,
                len(photos),
                len(cells),
                *most_common_value(cells, (None, None)),
                top_make,
                *peaks,
                *medians,
            )
        )
    assert_same_rows(plans.profile_subjects(spark, folder).collect(), expected)
