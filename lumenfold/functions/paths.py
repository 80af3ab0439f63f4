"""Path parsing and file type detection by extension or magic bytes."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring_index

from lumenfold.kernels.headers import JPEG_SIGNATURE, PNG_SIGNATURE

IMAGE_EXTENSIONS = ("jpg", "jpeg", "png")


def file_name(path: str = "path") -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def folder_name(path: str = "path") -> Column:
    """Return the part of the path before the last slash; empty if there is no slash."""
    return expr(
        f"left({path}, length({path}) - length(substring_index({path}, '/', -1)) - 1)"
    )


def is_image(path: str = "path") -> Column:
    """Check whether the path has an image extension (case-insensitive)."""
    return expr(_has_extension_sql(path, "|".join(IMAGE_EXTENSIONS)))


def image_extension(path: str = "path") -> Column:
    """Return the lowercase image extension, or ``other``."""
    cases = " ".join(
        f"WHEN {_has_extension_sql(path, extension)} THEN '{extension}'"
        for extension in IMAGE_EXTENSIONS
    )
    return expr(f"CASE {cases} ELSE 'other' END")


def content_kind(content: str = "content") -> Column:
    """Detect ``JPEG`` or ``PNG`` by file signature; otherwise return ``unread`` (null), ``empty`` or ``other``."""
    return expr(f"""CASE WHEN {content} IS NULL THEN 'unread'
                 WHEN length({content}) = 0 THEN 'empty'
                 WHEN startswith({content}, X'{JPEG_SIGNATURE.hex()}') THEN 'JPEG'
                 WHEN startswith({content}, X'{PNG_SIGNATURE.hex()}') THEN 'PNG'
                 ELSE 'other' END""")


def _has_extension_sql(path: str, extensions: str) -> str:
    return rf"{path} RLIKE r'(?i)\.({extensions})\z'"
