"""File inventories and format audits for a directory tree."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from lumenfold.functions.paths import (
    content_kind,
    file_name,
    folder_name,
    image_extension,
    is_image,
)
from lumenfold.functions.sizes import resolution
from lumenfold.functions.sql import exprs
from lumenfold.operators.extraction import filter_extensions, read_headers
from lumenfold.operators.ranking import top_k_per_group


def scan_images(files_df: DataFrame) -> DataFrame:
    """List every image file with its folder, name, modification time, size in bytes and MD5 checksum."""
    return filter_extensions(files_df).select(
        "path",
        folder_name().alias("folder"),
        file_name().alias("file_name"),
        "modified_at",
        *exprs("bigint(length(content)) AS n_bytes", "md5(content) AS content_md5"),
    )


def folder_inventory(files_df: DataFrame, n_names: int = 5) -> DataFrame:
    """Count files and images per folder (non-recursively) and list the first names. Does not read file contents."""
    names_df = files_df.select(folder_name().alias("folder"), file_name().alias("name"))
    counts_df = names_df.groupBy("folder").agg(
        expr("count(*) AS n_files"), count_if(is_image("name")).alias("n_images")
    )
    first_names_df = (
        top_k_per_group(names_df, n_names, ["folder"], "name")
        .groupBy("folder")
        .agg(expr("sort_array(collect_list(name)) AS first_names"))
    )
    return counts_df.join(first_names_df, "folder")


def file_format_audit(files_df: DataFrame) -> DataFrame:
    """Summarise files by extension and detected content type, counting those whose header has image dimensions."""
    file_types_df = files_df.select(
        image_extension().alias("extension"),
        content_kind().alias("content_kind"),
        expr("coalesce(length(content), 0) AS n_bytes"),
        "content",
    )
    return (
        read_headers(file_types_df)
        .withColumn("resolution", resolution())
        .groupBy("extension", "content_kind")
        .agg(
            *exprs(
                "count(*) AS n_files",
                "sum(n_bytes) AS total_bytes",
                "count(format) AS n_sized",
                "try_sum(coalesce(resolution, 0)) AS total_pixels",
            )
        )
    )
