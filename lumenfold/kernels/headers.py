"""Extracts image dimensions and the catalog's EXIF tags from a JPEG or PNG file without decoding pixel data."""

import struct
from io import SEEK_CUR, SEEK_END
from typing import BinaryIO

JPEG_SIGNATURE = b"\xff\xd8\xff"
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
EXIF_PREFIX = b"Exif\0\0"

# JPEG markers: start of frame (SOF), standalone (no payload), end of header (EOI, SOS), and EXIF (APP1).
FRAME_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
STANDALONE_MARKERS = frozenset({0x00, 0x01, *range(0xD0, 0xD9)})
TERMINAL_MARKERS = frozenset({0xD9, 0xDA})
EXIF_MARKER = 0xE1

# EXIF tag IDs in the main, camera and GPS image file directories (IFDs).
MAKE = 0x010F
MODEL = 0x0110
DATETIME = 0x0132
CAMERA_DIRECTORY = 0x8769
GPS_DIRECTORY = 0x8825
ISO = 0x8827
DATETIME_ORIGINAL = 0x9003
FOCAL_LENGTH = 0x920A
LATITUDE_HEMISPHERE = 1
LATITUDE = 2
LONGITUDE_HEMISPHERE = 3
LONGITUDE = 4

# EXIF value types, mapped to the struct format of a single value.
TEXT_TYPES = {1: "c", 2: "c", 7: "c"}
INTEGER_TYPES = {1: "B", 3: "H", 4: "I", 6: "b", 8: "h", 9: "i", 13: "I"}
RATIONAL_TYPES = {5: "II", 10: "ii"}
BYTE_ORDERS = {b"II": "<", b"MM": ">"}

HEADER_SCHEMA = (
    "format string, width bigint, height bigint, datetime string, camera_model string, camera_make string, "
    "iso bigint, focal_length double, datetime_original string, latitude_dms array<double>, "
    "latitude_hemisphere string, longitude_dms array<double>, longitude_hemisphere string, error string"
)

Size = tuple[int, int]
IfdEntry = tuple[int, int, int, bytes]


def read_header(stream: BinaryIO) -> dict:
    """Return the ``HEADER_SCHEMA`` fields found in a file. Corrupt data is reported in ``error``, never raised."""
    signature = stream.read(len(PNG_SIGNATURE))
    if signature.startswith(JPEG_SIGNATURE):
        image_format, (size, exif) = "JPEG", _scan_jpeg(stream)
    elif signature == PNG_SIGNATURE:
        image_format, (size, exif) = "PNG", _scan_png(stream)
    else:
        return {"error": "neither JPEG nor PNG" if signature else "empty file"}
    if size is None:
        return {"error": f"{image_format} header gives no size"}
    return {
        "format": image_format,
        "width": size[0],
        "height": size[1],
        **(_parse_exif_fields(exif) if exif else {}),
    }


def _scan_jpeg(stream: BinaryIO) -> tuple[Size | None, bytes | None]:
    """Return the size and EXIF block. Scans by segment so an embedded thumbnail is never mistaken for the image."""
    size = exif = None
    stream.seek(2)
    while len(segment_header := stream.read(4)) == 4:
        prefix, marker, length = struct.unpack(">BBH", segment_header)
        if prefix != 0xFF or marker == 0xFF or marker in STANDALONE_MARKERS:
            stream.seek(-3, SEEK_CUR)
        elif marker in TERMINAL_MARKERS or length < 2:
            break
        elif marker in FRAME_MARKERS and size is None:
            frame = stream.read(length - 2)
            size = (
                struct.unpack_from(">HH", frame, 1)[::-1] if len(frame) >= 5 else None
            )
        elif marker == EXIF_MARKER and exif is None:
            segment = stream.read(length - 2)
            exif = (
                segment[len(EXIF_PREFIX) :] if segment.startswith(EXIF_PREFIX) else None
            )
        else:
            stream.read(length - 2)
        if size and exif:
            break
    return size, exif


def _scan_png(stream: BinaryIO) -> tuple[Size | None, bytes | None]:
    """Return the size and EXIF block. Seeks chunk by chunk because the EXIF chunk may follow the pixel data."""
    ihdr = stream.read(16)
    if len(ihdr) < 16 or ihdr[4:8] != b"IHDR":
        return None, None
    size = struct.unpack_from(">II", ihdr, 8)
    position = len(PNG_SIGNATURE)
    end = stream.seek(0, SEEK_END)
    while position + 8 <= end:
        stream.seek(position)
        length, chunk_type = struct.unpack(">I4s", stream.read(8))
        if chunk_type == b"eXIf":
            return size, stream.read(min(length, end - position)).removeprefix(
                EXIF_PREFIX
            )
        if chunk_type == b"IEND":
            break
        position += length + 12
    return size, None


def _parse_exif_fields(block: bytes) -> dict:
    if len(block) < 8 or block[:2] not in BYTE_ORDERS:
        return {"error": "unreadable EXIF block"}
    reader = _ExifReader(block)
    main_ifd = reader.directory(struct.unpack_from(reader.order + "I", block, 4)[0])
    camera_ifd = reader.directory(reader.integer(main_ifd.get(CAMERA_DIRECTORY)))
    gps_ifd = reader.directory(reader.integer(main_ifd.get(GPS_DIRECTORY)))
    focal_length = reader.fractions(camera_ifd.get(FOCAL_LENGTH), 1)
    fields = {
        "datetime": reader.text(main_ifd.get(DATETIME)),
        "camera_make": reader.text(main_ifd.get(MAKE)),
        "camera_model": reader.text(main_ifd.get(MODEL)),
        "datetime_original": reader.text(camera_ifd.get(DATETIME_ORIGINAL)),
        "iso": reader.integer(camera_ifd.get(ISO)),
        "focal_length": focal_length[0] if focal_length else None,
    }
    if LATITUDE in gps_ifd and LONGITUDE in gps_ifd:
        fields["latitude_dms"] = reader.fractions(gps_ifd[LATITUDE], 3)
        fields["longitude_dms"] = reader.fractions(gps_ifd[LONGITUDE], 3)
        fields["latitude_hemisphere"] = reader.text(gps_ifd.get(LATITUDE_HEMISPHERE))
        fields["longitude_hemisphere"] = reader.text(gps_ifd.get(LONGITUDE_HEMISPHERE))
    return {**fields, "error": "; ".join(reader.damage) or None}


class _ExifReader:
    """Bounds-checked tag reader. An invalid tag returns None and adds an error to ``damage``; others are unaffected."""

    def __init__(self, block: bytes):
        self.block = block
        self.order = BYTE_ORDERS[block[:2]]
        self.damage: list[str] = []

    def directory(self, offset: int | None) -> dict[int, IfdEntry]:
        """Return an IFD's entries keyed by tag, each as (tag, value type, count, inline value or offset)."""
        if offset is None:
            return {}
        if not 0 <= offset <= len(self.block) - 2:
            self.damage.append("EXIF directory lies outside the block")
            return {}
        (n_declared,) = struct.unpack_from(self.order + "H", self.block, offset)
        n_available = min(n_declared, (len(self.block) - offset - 2) // 12)
        if n_available < n_declared:
            self.damage.append("EXIF directory is cut off")
        table = self.block[offset + 2 : offset + 2 + 12 * n_available]
        return {
            entry[0]: entry for entry in struct.iter_unpack(self.order + "HHI4s", table)
        }

    def text(self, entry: IfdEntry | None) -> str | None:
        data = self._value_bytes(entry, TEXT_TYPES, 0)
        return None if data is None else data.rstrip(b"\0").decode("latin-1")

    def integer(self, entry: IfdEntry | None) -> int | None:
        data = self._value_bytes(entry, INTEGER_TYPES, 1)
        return (
            None
            if data is None
            else struct.unpack_from(self.order + INTEGER_TYPES[entry[1]], data)[0]
        )

    def fractions(self, entry: IfdEntry | None, count: int) -> list[float] | None:
        data = self._value_bytes(entry, RATIONAL_TYPES, count)
        if data is None:
            return None
        parts = struct.unpack_from(self.order + RATIONAL_TYPES[entry[1]] * count, data)
        if 0 in parts[1::2]:
            return self._spoiled(entry, "has a zero denominator")
        return [
            numerator / denominator
            for numerator, denominator in zip(parts[::2], parts[1::2])
        ]

    def _value_bytes(
        self, entry: IfdEntry | None, allowed_types: dict[int, str], min_count: int
    ) -> bytes | None:
        if entry is None:
            return None
        _, value_type, count, value_or_offset = entry
        if value_type not in allowed_types or count < min_count:
            return self._spoiled(entry, "has the wrong type or too few values")
        length = count * struct.calcsize(allowed_types[value_type])
        if length <= len(value_or_offset):
            return value_or_offset[:length]
        (offset,) = struct.unpack(self.order + "I", value_or_offset)
        if offset + length > len(self.block):
            return self._spoiled(entry, "lies outside the block")
        return self.block[offset : offset + length]

    def _spoiled(self, entry: IfdEntry, reason: str) -> None:
        self.damage.append(f"EXIF tag {entry[0]:#06x} {reason}")
