"""Label encoding for class names, and conversion between photo ids and image file names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from lumenfold.functions.sql import to_sql_literals
from lumenfold.schemas import CLASSES


def is_known_class(
    name: str = "semantic_bucket", classes: Sequence[str] = CLASSES
) -> Column:
    """Check whether the name is in ``classes``. Matching is case- and whitespace-sensitive."""
    return expr(f"{name} IN ({to_sql_literals(classes)})")


def encode_label(
    name: str = "semantic_bucket", classes: Sequence[str] = CLASSES
) -> Column:
    """Return the zero-based index of a class name in ``classes``; null if unknown."""
    return expr(
        f"nullif(array_position(array({to_sql_literals(classes)}), {name}), 0) - 1"
    )


def decode_label(label: str = "label", classes: Sequence[str] = CLASSES) -> Column:
    """Return the class name for a label index; null if out of range."""
    return expr(f"get(array({to_sql_literals(classes)}), try_cast({label} AS INT))")


def image_path(photo_id: str = "photo_id") -> Column:
    """Return a photo's expected path within the image directory: ``im<photo_id>.jpg``, without zero padding."""
    return expr(f"concat('im', string({photo_id}), '.jpg')")


def parse_photo_id(name: str = "file_name") -> Column:
    """Parse the photo id from a file name; null unless the name matches the ``image_path`` format exactly."""
    return expr(
        rf"try_cast(regexp_extract({name}, r'^im(0|-?[1-9][0-9]*)\.jpg\z') AS BIGINT)"
    )
