"""Builders for small test image files. All camera, timestamp and location metadata is synthetic."""

import struct
import zlib

import numpy as np

ASCII, SHORT, LONG, RATIONAL = 2, 3, 4, 5


def text(value):
    return ASCII, len(value) + 1, f"{len(value) + 1}s", [value.encode("latin-1")]


def short_tag_value(*values):
    return SHORT, len(values), f"{len(values)}H", values


def fractions(*pairs):
    return (
        RATIONAL,
        len(pairs),
        f"{2 * len(pairs)}I",
        [part for pair in pairs for part in pair],
    )


def offset_tag_value(offset, value_type=LONG, count=1):
    return value_type, count, "I", [offset]


def make_exif_block(main_tags=None, camera_tags=None, gps=None, byte_order="<"):
    """Build a TIFF block with each image file directory (IFD) after its values and the main IFD last."""
    block = bytearray(8)

    def add_ifd(tags):
        entries = b""
        for tag, (value_type, count, struct_format, values) in sorted(tags.items()):
            data = struct.pack(byte_order + struct_format, *values)
            if len(data) > 4:
                block.extend(data)
                data = struct.pack(byte_order + "I", len(block) - len(data))
            entries += struct.pack(byte_order + "HHI4s", tag, value_type, count, data)
        offset = len(block)
        block.extend(struct.pack(byte_order + "H", len(tags)) + entries + bytes(4))
        return offset

    pointers = {
        tag: offset_tag_value(add_ifd(tags))
        for tag, tags in ((0x8769, camera_tags), (0x8825, gps))
        if tags
    }
    main_ifd_offset = add_ifd({**pointers, **(main_tags or {})})
    block[:8] = (b"II" if byte_order == "<" else b"MM") + struct.pack(
        byte_order + "HI", 42, main_ifd_offset
    )
    return bytes(block)


def make_gps_tags(latitude, longitude):
    """Build GPS tags for coordinates given in whole degrees."""
    return {
        1: text("S" if latitude < 0 else "N"),
        2: fractions((abs(latitude), 1), (0, 1), (0, 1)),
        3: text("W" if longitude < 0 else "E"),
        4: fractions((abs(longitude), 1), (0, 1), (0, 1)),
    }


def make_jpeg_segment(marker, payload):
    return struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload


def make_jpeg_header(width, height, exif=None, leading_segments=b"", frame_marker=0xC0):
    """Build a JPEG file without pixel data."""
    frame = make_jpeg_segment(
        frame_marker, struct.pack(">BHHB", 8, height, width, 1) + b"\x01\x11\x00"
    )
    metadata = make_jpeg_segment(0xE1, b"Exif\0\0" + exif) if exif else b""
    return (
        b"\xff\xd8"
        + leading_segments
        + metadata
        + frame
        + make_jpeg_segment(0xDA, bytes(6))
        + b"\xff\xd9"
    )


def chunk(chunk_type, payload):
    return (
        struct.pack(">I", len(payload))
        + chunk_type
        + payload
        + struct.pack(">I", zlib.crc32(chunk_type + payload))
    )


def png(samples, palette=None, before=b"", after=b""):
    """Encode (height, width, channels) bytes as a complete PNG: grey, grey with alpha, RGB, RGBA or palette indices."""
    height, width, channels = samples.shape
    colour_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    scanlines = b"".join(b"\0" + row.tobytes() for row in samples.astype(np.uint8))
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            chunk(
                b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
            ),
            b"" if palette is None else chunk(b"PLTE", palette.tobytes()),
            before,
            chunk(b"IDAT", zlib.compress(scanlines)),
            after,
            chunk(b"IEND", b""),
        ]
    )


def make_block_jpeg(levels):
    """Build a complete baseline JPEG of uniform 8 x 8 blocks from (rows, columns, components) grey or YCbCr levels."""
    n_rows, n_columns, n_components = levels.shape
    bits, previous_block = "", [128] * n_components
    for block in levels.reshape(-1, n_components).tolist():
        for level, previous_level in zip(block, previous_block):
            dc_diff = level - previous_level
            size = abs(dc_diff).bit_length()
            magnitude = (
                format(dc_diff if dc_diff > 0 else dc_diff + 2**size - 1, f"0{size}b")
                if size
                else ""
            )
            bits += format(size, "04b") + magnitude + "0"
        previous_block = block
    bits += "1" * (-len(bits) % 8)
    components = range(1, n_components + 1)
    frame = struct.pack(">BHHB", 8, 8 * n_rows, 8 * n_columns, n_components)
    return b"".join(
        [
            b"\xff\xd8",
            make_jpeg_segment(0xE0, b"JFIF\0\1\1\0\0\1\0\1\0\0"),
            make_jpeg_segment(0xDB, b"\0" + bytes([8] * 64)),
            make_jpeg_segment(
                0xC0,
                frame
                + b"".join(bytes([component, 0x11, 0]) for component in components),
            ),
            make_jpeg_segment(
                0xC4, b"\x00" + bytes([0, 0, 0, 12] + [0] * 12) + bytes(range(12))
            ),
            make_jpeg_segment(0xC4, b"\x10" + bytes([1] + [0] * 15) + b"\0"),
            make_jpeg_segment(
                0xDA,
                bytes(
                    [
                        n_components,
                        *(part for c in components for part in (c, 0)),
                        0,
                        63,
                        0,
                    ]
                ),
            ),
            int(bits, 2).to_bytes(len(bits) // 8, "big").replace(b"\xff", b"\xff\0"),
            b"\xff\xd9",
        ]
    )


def encode_jpeg_with_jvm(spark, samples, progressive=False):
    """Encode RGB samples as a JPEG with 4:2:0 subsampling, using the JVM's ImageIO writer."""
    java = spark._jvm.java
    imageio = spark._jvm.javax.imageio
    image = imageio.ImageIO.read(java.io.ByteArrayInputStream(png(samples)))
    writer = imageio.ImageIO.getImageWritersByFormatName("JPEG").next()
    buffer = java.io.ByteArrayOutputStream()
    options = writer.getDefaultWriteParam()
    stream = imageio.stream.MemoryCacheImageOutputStream(buffer)
    options.setProgressiveMode(int(progressive))
    writer.setOutput(stream)
    writer.write(None, imageio.IIOImage(image, None, None), options)
    stream.close()
    return bytes(buffer.toByteArray())


def make_noise_image(width, height, channels=3, seed=0):
    return np.random.default_rng([seed, width, height]).integers(
        0, 256, (height, width, channels), np.uint8
    )


def make_solid_jpeg(
    width, height, scan_fraction=1.0, progressive=False, restart_interval=0
):
    """Build a mid-grey colour JPEG of any size, with data for ``scan_fraction`` of its blocks and no EOI marker."""
    n_mcus = -(-width // 8) * -(-height // 8)
    bits_per_mcu = 3 if progressive else 6
    mcus_per_interval = restart_interval or n_mcus
    interval_sizes = (
        min(mcus_per_interval, n_mcus - start)
        for start in range(0, n_mcus, mcus_per_interval)
    )
    scan = b"".join(
        bytes(-(-n * bits_per_mcu // 8)) + bytes([0xFF, 0xD0 + i % 8])
        for i, n in enumerate(interval_sizes)
    )
    frame = struct.pack(">BHHB", 8, height, width, 3) + b"\1\x11\0\2\x11\0\3\x11\0"
    huffman_table = bytes([1] + [0] * 15) + b"\0"
    return b"".join(
        [
            b"\xff\xd8",
            make_jpeg_segment(0xE0, b"JFIF\0\1\1\0\0\1\0\1\0\0"),
            make_jpeg_segment(0xDB, b"\0" + bytes([8] * 64)),
            make_jpeg_segment(0xC2 if progressive else 0xC0, frame),
            make_jpeg_segment(0xC4, b"\x00" + huffman_table + b"\x10" + huffman_table),
            make_jpeg_segment(0xDD, struct.pack(">H", restart_interval)),
            make_jpeg_segment(
                0xDA, b"\3\1\0\2\0\3\0" + bytes([0, 0 if progressive else 63, 0])
            ),
            scan[: int(scan_fraction * (len(scan) - 2))],
        ]
    )
