"""Parse dates from file names and local timestamps from EXIF strings, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr

from lumenfold.functions.sql import to_sql_literals

# Eight-digit values outside the nanosecond timestamp range are treated as serial numbers, not dates.
FIRST_NAME_DATE = "16770922"
LAST_NAME_DATE = "22620411"

EXIF_TIME_PATTERN = (
    r"^(?!0000)[0-9]{4}:[0-9]{2}:[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)

# Meteorological seasons starting in December, as month initials and as northern hemisphere names.
SEASONS = ("DJF", "MAM", "JJA", "SON")
NORTHERN_SEASONS = ("winter", "spring", "summer", "autumn")


def date_token(name: str = "file_name") -> Column:
    """Extract the first eight consecutive ASCII digits, even from a longer digit sequence; null if there is no match."""
    return expr(f"regexp_substr({name}, '[0-9]{{8}}')")


def parse_name_date(token: str = "date_token") -> Column:
    """Parse eight digits as ``yyyyMMdd``; null if the date is invalid or out of range."""
    return expr(
        f"""CASE WHEN {token} BETWEEN '{FIRST_NAME_DATE}' AND '{LAST_NAME_DATE}' THEN
                try_cast(concat_ws('-', left({token}, 4), substr({token}, 5, 2), substr({token}, 7)) AS DATE) END"""
    )


def photo_year(date: str = "date_from_name") -> Column:
    return expr(f"bigint(year({date}))")


def parse_exif_time(text: str) -> Column:
    """Strictly parse ``yyyy:MM:dd HH:mm:ss`` as a ``TIMESTAMP_NTZ``; null if malformed or invalid."""
    iso_text = (
        f"concat_ws('-', left({text}, 4), substr({text}, 6, 2), substr({text}, 9))"
    )
    return expr(
        f"CASE WHEN {text} RLIKE r'{EXIF_TIME_PATTERN}' THEN try_cast({iso_text} AS TIMESTAMP_NTZ) END"
    )


def resolve_capture_time(
    original: str = "datetime_original", modified: str = "datetime"
) -> Column:
    """Return the original capture time if valid, falling back to the last-modified time."""
    return coalesce(parse_exif_time(original), parse_exif_time(modified))


def season(month: str) -> Column:
    """Map a month number to ``DJF``, ``MAM``, ``JJA`` or ``SON``."""
    return expr(f"elt(int({month} % 12 div 3) + 1, {to_sql_literals(SEASONS)})")


def local_season(month: str, is_southern: str) -> Column:
    """Map a month number to its season name, offset by six months in the southern hemisphere."""
    return expr(
        f"elt(int(({month} + if({is_southern}, 6, 0)) % 12 div 3) + 1, {to_sql_literals(NORTHERN_SEASONS)})"
    )
