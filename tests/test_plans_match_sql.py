"""Test that each query with a reference SQL statement returns the same rows as that statement in DuckDB."""

import pytest

from lumenfold.plans import (
    cameras,
    catalog,
    evaluation,
    files,
    labels,
    places,
    runs,
    scoring,
    sizes,
    steps,
    streams,
    timeline,
)
from tests.support.rows import assert_same_rows, get_query_plan, run_duckdb_query

SQL_BY_PLAN = {
    files.ingest_image_store: files.STORE_MANIFEST_SQL,
    files.scan_images: files.SCAN_IMAGES_SQL,
    files.folder_inventory: files.FOLDER_INVENTORY_SQL,
    catalog.catalog_parquet: catalog.WHOLE_CATALOG_SQL,
    catalog.catalog_csv: catalog.WHOLE_CATALOG_SQL,
    catalog.preview: catalog.PREVIEW_SQL,
    catalog.catalog_report: catalog.CATALOG_REPORT_SQL,
    catalog.missing_metadata: catalog.MISSING_METADATA_SQL,
    catalog.metadata_completeness: catalog.METADATA_COMPLETENESS_SQL,
    sizes.photo_dimensions: sizes.PHOTO_DIMENSIONS_SQL,
    sizes.size_category_counts: sizes.SIZE_CATEGORY_COUNTS_SQL,
    sizes.top_resolutions: sizes.TOP_RESOLUTIONS_SQL,
    sizes.resolution_histogram: sizes.RESOLUTION_HISTOGRAM_SQL,
    sizes.aspect_histogram: sizes.ASPECT_HISTOGRAM_SQL,
    timeline.name_dates: timeline.NAME_DATES_SQL,
    timeline.photos_per_year: timeline.PHOTOS_PER_YEAR_SQL,
    timeline.capture_time: timeline.CAPTURE_TIME_SQL,
    timeline.capture_hours: timeline.CAPTURE_HOURS_SQL,
    timeline.capture_seasons: timeline.CAPTURE_SEASONS_SQL,
    timeline.seasons_by_hemisphere: timeline.SEASONS_BY_HEMISPHERE_SQL,
    timeline.date_source_agreement: timeline.DATE_SOURCE_AGREEMENT_SQL,
    timeline.photo_trips: timeline.PHOTO_TRIPS_SQL,
    cameras.device_profile: cameras.DEVICE_PROFILE_SQL,
    cameras.top_models_per_maker: cameras.TOP_MODELS_PER_MAKER_SQL,
    cameras.maker_share_by_year: cameras.MAKER_SHARE_BY_YEAR_SQL,
    cameras.iso_distribution: cameras.ISO_DISTRIBUTION_SQL,
    cameras.iso_by_hour: cameras.ISO_BY_HOUR_SQL,
    cameras.camera_quality_profile: cameras.CAMERA_QUALITY_PROFILE_SQL,
    places.geotagged_points: places.GEOTAGGED_POINTS_SQL,
    places.gps_coverage: places.GPS_COVERAGE_SQL,
    places.geo_hotspots: places.GEO_HOTSPOTS_SQL,
    places.hotspot_profile: places.HOTSPOT_PROFILE_SQL,
    places.map_tile_counts: places.MAP_TILE_COUNTS_SQL,
    places.hotspot_regions: places.HOTSPOT_REGIONS_SQL,
    labels.class_distribution: labels.CLASS_DISTRIBUTION_SQL,
    labels.verify_files: labels.VERIFY_FILES_SQL,
    labels.row_counts: labels.ROW_COUNTS_SQL,
    labels.class_weights: labels.CLASS_WEIGHTS_SQL,
    scoring.predict_classes: scoring.PREDICT_CLASSES_SQL,
    scoring.checkpoint_round_trip: scoring.MODEL_TENSORS_SQL,
    evaluation.weighted_loss: evaluation.WEIGHTED_LOSS_SQL,
    evaluation.accuracy_and_f1: evaluation.ACCURACY_AND_F1_SQL,
    evaluation.confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    evaluation.classification_report: evaluation.CLASSIFICATION_REPORT_SQL,
    evaluation.class_ranking_quality: evaluation.CLASS_RANKING_QUALITY_SQL,
    runs.training_history: runs.TRAINING_HISTORY_SQL,
    runs.improving_epochs: runs.IMPROVING_EPOCHS_SQL,
    runs.best_epoch: runs.BEST_EPOCH_SQL,
    runs.history_json: runs.HISTORY_LISTS_SQL,
    runs.run_summary: runs.RUN_SUMMARY_SQL,
    runs.compare_run_settings: runs.COMPARE_RUN_SETTINGS_SQL,
    streams.stream_catalog_upsert: streams.CURRENT_CATALOG_SQL,
    streams.stream_daily_coverage: streams.DAILY_COVERAGE_SQL,
    streams.stream_geo_cells: streams.GEO_CELLS_SQL,
    streams.stream_training_progress: runs.TRAINING_PROGRESS_SQL,
    steps.filter_extensions: steps.IMAGE_FILES_SQL,
    steps.file_name: steps.FILE_NAME_SQL,
    steps.filter_dimensions: steps.SIZED_PHOTOS_SQL,
    steps.resolution: steps.RESOLUTION_SQL,
    steps.aspect_ratio: steps.ASPECT_RATIO_SQL,
    steps.size_category: steps.SIZE_CATEGORY_SQL,
    steps.date_token: steps.DATE_TOKEN_SQL,
    steps.parse_name_date: steps.NAME_DATE_SQL,
    steps.photo_year: steps.PHOTO_YEAR_SQL,
    steps.filter_dated: steps.DATED_PHOTOS_SQL,
    steps.filter_geotagged: steps.GEOTAGGED_PHOTOS_SQL,
    steps.geo_center: steps.GEO_CENTER_SQL,
    steps.filter_classes: steps.CLASS_ROWS_SQL,
    steps.encode_label: steps.ENCODED_LABELS_SQL,
    steps.image_path: steps.IMAGE_PATH_SQL,
    steps.accuracy: steps.ACCURACY_SQL,
    steps.weighted_f1: steps.WEIGHTED_F1_SQL,
}


@pytest.mark.parametrize("tables", ["medium", "odd", "empty"])
@pytest.mark.parametrize("query", SQL_BY_PLAN, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    if tables == "odd":
        request.getfixturevalue("no_broadcast")
    columns, expected = run_duckdb_query(data_dir, SQL_BY_PLAN[query])
    result_df = query(spark, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)
    assert not any(
        node in get_query_plan(result_df)
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
