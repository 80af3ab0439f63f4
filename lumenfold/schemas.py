"""Explicit schemas. Nothing is inferred, so empty inputs and all-null columns keep their types."""

# The target classes, in label order.
CLASSES = (
    "landscape_nature",
    "portrait_people",
    "urban_street",
    "animals",
    "travel_event",
    "food",
)

METADATA_SCHEMA = (
    "path string, file_name string, format string, width bigint, height bigint, datetime string, "
    "camera_model string, latitude double, longitude double, camera_make string, iso bigint, "
    "focal_length double, datetime_original string, error string"
)
CATALOG_SCHEMA = f"{METADATA_SCHEMA}, modified_at timestamp_ntz"

PHOTO_FILES_SCHEMA = "path string, modified_at timestamp_ntz, content binary"
CLASS_IMAGES_SCHEMA = "file_name string, content binary"
IMAGE_SCHEMA = "width bigint, height bigint, pixels binary"
RGB_IMAGES_SCHEMA = f"photo_id bigint, {IMAGE_SCHEMA}"

LABEL_FILES_SCHEMA = "file_name string, csv_text string"
PHOTO_LABELS_SCHEMA = (
    "label_id bigint, photo_id bigint, semantic_bucket string, tags string"
)
PHOTO_FEATURES_SCHEMA = "photo_id bigint, features array<float>"
PHOTO_TAGS_SCHEMA = "tagging_id bigint, path string, tags array<string>"
CLASS_KEYWORDS_SCHEMA = "keyword_id bigint, semantic_bucket string, keyword string"

SAVED_MODELS_SCHEMA = (
    "model_id bigint, epoch bigint, val_f1 double, val_acc double, classes array<string>, "
    "patch_weight array<float>, patch_bias array<float>, hidden_weight array<float>, "
    "hidden_bias array<float>, out_weight array<float>, out_bias array<float>"
)
TRAINING_RUNS_SCHEMA = (
    "run_id bigint, model_name string, epochs bigint, batch_size bigint, lr double, weight_decay double, "
    "freeze_backbone boolean, unfreeze_after bigint, train_counts array<bigint>, "
    "started_at timestamp_ntz, finished_at timestamp_ntz"
)
METRIC_FIELDS_SCHEMA = "train_loss double, train_acc double, val_loss double, val_acc double, val_f1 double"
EPOCH_METRICS_SCHEMA = f"run_id bigint, epoch bigint, {METRIC_FIELDS_SCHEMA}"
TRAIN_BATCHES_SCHEMA = (
    "run_id bigint, epoch bigint, batch_no bigint, n_rows bigint, n_correct bigint, loss double, "
    "logged_at timestamp_ntz"
)
EVAL_SCORES_SCHEMA = "run_id bigint, split string, epoch bigint, batch_no bigint, photo_id bigint, label bigint, logits array<float>"


def column_names(schema: str) -> list[str]:
    """Return the column names of one of the flat DDL schemas above, in order."""
    return [column.split()[0] for column in schema.split(",")]
