"""The command line: one subcommand per job, for ``python -m lumenfold`` and ``spark-submit``."""

import argparse
import dataclasses
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lumenfold import schemas
from lumenfold.jobs import catalog, dataset, scoring, training
from lumenfold.models import Backbone, OnnxBackbone
from lumenfold.operators.trips import photo_trips
from lumenfold.session import build_session
from lumenfold.sources.catalog import read_catalog
from lumenfold.sources.checkpoints import best_model
from lumenfold.sources.label_csv import read_features
from lumenfold.sources.storage import workspace
from lumenfold.sources.tables import stream_parquet
from lumenfold.sources.versions import resolve_current_path, publish_and_reload
from lumenfold.streaming import catalog as catalog_streams
from lumenfold.streaming import classifier as classifier_streams
from lumenfold.training.settings import Settings

PATH_ARG_HELP = {
    "images": "folder of image files, or an image store",
    "store": "image store; made if it does not exist",
    "labels": "label CSV file, or a folder of them",
    "label_table": "Parquet table with label_id, photo_id and semantic_bucket",
    "features": "Parquet table with photo_id and features, as the embed command writes it",
    "tags": "Parquet table with path and tags, a list of words or phrases",
    "keywords": "Parquet table with semantic_bucket and keyword",
    "models": "folder of stored checkpoints",
    "catalog": "stored catalog",
    "landing": "folder in which Parquet files arrive",
    "output": "folder for the results",
}

STREAMING_JOBS = {
    "ingest": (schemas.PHOTO_FILES_SCHEMA, catalog_streams.ingest_files),
    "upsert": (schemas.CATALOG_SCHEMA, catalog_streams.upsert_catalog),
    "coverage": (schemas.CATALOG_SCHEMA, catalog_streams.daily_coverage),
    "cells": (schemas.CATALOG_SCHEMA, catalog_streams.geo_cells),
    "progress": (schemas.TRAIN_BATCHES_SCHEMA, classifier_streams.training_progress),
    "classify": (schemas.CLASS_IMAGES_SCHEMA, classifier_streams.classify_images),
}


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a folder tree into an image store, and verify every copy."""
    return (
        catalog.ingest_image_store(spark, args.images, args.store)
        .groupBy("status", "load_no")
        .count()
    )


def build_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the metadata of a folder tree into a Parquet and a CSV catalog."""
    return catalog.build_catalog(spark, args.images, args.output, args.partition_by)


def refresh_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge new and changed images into a Parquet catalog."""
    return (
        catalog.refresh_catalog(spark, args.images, args.catalog, args.output)
        .groupBy("change_kind")
        .count()
    )


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tell from a stored catalog where, with what, when and how well photos are taken."""
    sections = catalog.build_catalog_report(spark, args.catalog, args.format)
    return publish_and_reload(sections, args.output).orderBy("section", "item")


def trips(spark: SparkSession, args: Namespace) -> DataFrame:
    """Group the photos of each folder in a stored catalog into trips."""
    return publish_and_reload(
        photo_trips(read_catalog(spark, args.catalog), args.gap_hours), args.output
    )


def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile a folder tree from its raw files."""
    return publish_and_reload(
        catalog.profile_folder(spark, args.images), args.output
    ).orderBy("section", "item")


def locate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the map data of a folder tree: located photos, coverage and map centre."""
    return publish_and_reload(
        catalog.map_photo_locations(spark, args.images), args.output
    )


def label(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a label CSV, giving each photo the class that its tags vote for."""
    inputs = (
        args.images,
        *_read_tags_and_keywords(spark, args),
        args.output,
        args.class_images,
    )
    return (
        dataset.derive_semantic_buckets(spark, *inputs)
        .groupBy("semantic_bucket")
        .count()
    )


def subjects(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store each photo's metadata and class, and tell where, when and how each subject is photographed."""
    profiles = dataset.profile_subjects(
        spark, args.images, *_read_tags_and_keywords(spark, args), args.output
    )
    return publish_and_reload(profiles, f"{args.output}/profile")


def prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split the labelled images into training, validation and test sets."""
    rows = dataset.prepare_dataset(
        spark, args.labels, args.images, args.output, args.seed, args.by_path
    )
    return (
        rows.groupBy("semantic_bucket").pivot("split", ["train", "val", "test"]).count()
    )


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the classifier from label CSV and image files."""
    inputs = (
        args.labels,
        args.images,
        _resolve_backbone(spark, args),
        args.output,
        _build_settings(args),
    )
    return training.train_classifier(
        spark, *inputs, by_path=args.by_path, resume=args.resume
    ).history


def fit_head(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train only the head, on cached features."""
    inputs = (
        *_read_labels_and_features(spark, args),
        args.output,
        _build_settings(args),
    )
    return training.fit_head(
        *inputs, n_features=args.n_features, resume=args.resume
    ).history


def tune_head(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the head under several learning rates and weight decays, and keep the best."""
    inputs = (
        *_read_labels_and_features(spark, args),
        args.output,
        _build_settings(args),
    )
    return training.tune_head(
        *inputs,
        rates=args.rates,
        weight_decays=args.weight_decays,
        n_features=args.n_features,
    )


def embed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store one backbone feature vector per image."""
    return scoring.embed_images(
        spark, args.images, _resolve_backbone(spark, args), args.output
    )


def classify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Label a folder of images with the best stored model."""
    return scoring.classify_folder(
        spark, args.images, args.models, args.output, args.onnx
    )


def evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Measure the best stored model on labelled images."""
    labels = read_features(spark, args.labels)
    return scoring.evaluate_saved_model(
        spark, labels, args.images, args.models, args.output, args.onnx
    )


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate every stored checkpoint on the current labels and cached features, and mark the best."""
    figures = scoring.validate_checkpoints(
        spark, *_read_labels_and_features(spark, args), args.models, args.batch_size
    )
    return publish_and_reload(figures, args.output).orderBy("model_id")


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a table current from arriving Parquet files."""
    if (args.kind == "classify") != (args.models is not None) or (
        args.onnx and not args.models
    ):
        raise SystemExit(
            "--models and --onnx go with the classify stream, which needs the former, and with no other"
        )
    schema, define = STREAMING_JOBS[args.kind]
    models = {"models": args.models, "backbone": args.onnx} if args.models else {}
    job = define(
        stream_parquet(spark, args.landing, schema), output=args.output, **models
    )
    if args.interval is None:
        return job.catch_up()
    job.start(args.interval).awaitTermination()
    return job.read()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lumenfold", description="Catalog, profile and classify photo collections."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable, *locations: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for location in locations:
            command.add_argument(location, help=PATH_ARG_HELP[location])
        return command

    add(ingest, "images", "store")
    add(build_catalog, "images", "output").add_argument(
        "--partition-by", nargs="+", default=[], metavar="COLUMN"
    )
    add(refresh_catalog, "images", "catalog").add_argument(
        "--output", help="keep a refreshed copy here instead"
    )
    add(report, "catalog", "output").add_argument(
        "--format", choices=["parquet", "csv"], default="parquet"
    )
    add(trips, "catalog", "output").add_argument(
        "--gap-hours", type=int, default=24, help="a longer pause ends a trip"
    )
    add(profile, "images", "output")
    add(locate, "images", "output")
    labeller, _ = (
        add(run, "images", "tags", "keywords", "output") for run in (label, subjects)
    )
    labeller.add_argument(
        "--class-images",
        help="also label this flat folder, whose names im<n>.jpg give photo ids",
    )

    preparer, trainer = (
        add(run, "labels", "images", "output") for run in (prepare, train)
    )
    preparer.add_argument("--seed", type=int, default=Settings.seed)
    for command in (preparer, trainer):
        command.add_argument(
            "--by-path",
            action="store_true",
            help="find images by the labels' path, not their id",
        )
    freezing = trainer.add_mutually_exclusive_group()
    freezing.add_argument(
        "--unfreeze-after",
        type=int,
        metavar="EPOCHS",
        help="let the backbone learn from then on",
    )
    freezing.add_argument(
        "--freeze-backbone",
        action="store_true",
        help="train only the head, not all layers",
    )
    fitter, tuner = (
        add(run, "label_table", "features", "output") for run in (fit_head, tune_head)
    )
    tuner.add_argument("--rates", type=float, nargs="+", default=training.TUNING_RATES)
    tuner.add_argument(
        "--weight-decays", type=float, nargs="+", default=training.TUNING_DECAYS
    )
    for command in (trainer, fitter, tuner):
        command.add_argument("--epochs", type=int, default=Settings.epochs)
        command.add_argument("--batch-size", type=int, default=Settings.batch_size)
        command.add_argument("--seed", type=int, default=Settings.seed)
        command.add_argument(
            "--shards",
            type=int,
            default=Settings.shards,
            help="tasks that train side by side",
        )
        command.add_argument(
            "--averagings",
            type=int,
            help="of the shards in each epoch; by default one per 8 shards",
        )
        command.add_argument(
            "--block-momentum",
            type=float,
            help="between averagings; 0.5 if there are 2+ shards",
        )
    for command in (trainer, fitter):
        command.add_argument("--lr", type=float, default=Settings.lr)
        command.add_argument(
            "--weight-decay", type=float, default=Settings.weight_decay
        )
        command.add_argument(
            "--resume",
            action="store_true",
            help="go on from the output's last checkpoint",
        )
    for command in (fitter, tuner):
        command.add_argument("--n-features", type=int, default=training.N_FEATURES)

    backbones = [
        c.add_mutually_exclusive_group(required=True)
        for c in (trainer, add(embed, "images", "output"))
    ]
    for choice in backbones:
        choice.add_argument(
            "--models", help="use the backbone of the best checkpoint in this folder"
        )
    scorers = [
        add(classify, "images", "models", "output"),
        add(evaluate, "labels", "images", "models", "output"),
    ]
    add(validate, "label_table", "features", "models", "output").add_argument(
        "--batch-size", type=int, default=32
    )
    streamer = add(stream, "landing", "output")
    for options in [*backbones, *scorers, streamer]:
        options.add_argument(
            "--onnx",
            type=_onnx_backbone,
            metavar="FILE",
            help="use this network as frozen backbone",
        )

    streamer.add_argument("--kind", choices=STREAMING_JOBS, required=True)
    streamer.add_argument("--models", help=PATH_ARG_HELP["models"])
    streamer.add_argument(
        "--interval",
        help="keep running, such as every '1 minute'; by default stop once caught up",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lumenfold").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with workspace(spark):
        args.run(spark, args).show(30, truncate=40)


def _read_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(resolve_current_path(spark, location))


def _read_labels_and_features(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return _read_table(
        spark, args.label_table, schemas.PHOTO_LABELS_SCHEMA
    ), _read_table(spark, args.features, schemas.PHOTO_FEATURES_SCHEMA)


def _read_tags_and_keywords(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return _read_table(spark, args.tags, schemas.PHOTO_TAGS_SCHEMA), _read_table(
        spark, args.keywords, schemas.CLASS_KEYWORDS_SCHEMA
    )


def _build_settings(args: Namespace) -> Settings:
    names = {field.name for field in dataclasses.fields(Settings)}
    return Settings(
        **{name: value for name, value in vars(args).items() if name in names}
    )


def _resolve_backbone(spark: SparkSession, args: Namespace) -> Backbone:
    return args.onnx or best_model(spark, args.models).backbone()


def _onnx_backbone(file: str) -> OnnxBackbone:
    return OnnxBackbone(Path(file).read_bytes(), Path(file).stem)
