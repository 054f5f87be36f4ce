"""Extract size, dimensions and corruption flags from product JPEGs without decoding them."""

import struct

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.text import file_name
from cartlake.runtime import pickle_module_by_value
from cartlake.sources.feed import Feed, path_matches

pickle_module_by_value(__name__)

IMAGE_FILES = "**.jpg"

# Marker codes from the JPEG standard, ITU-T T.81, table B.1.
_START_OF_IMAGE = 0xD8
_END_OF_IMAGE = 0xD9
_START_OF_SCAN = 0xDA
_FILL = 0xFF
_FRAME_HEADERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_STANDALONE_MARKERS = frozenset([0x01, *range(0xD0, 0xD8)])


def parse_images(files_df: DataFrame) -> Feed:
    """Return one metadata row per image, including corrupt images, without the binary content.

    ``is_corrupt`` means the headers are incomplete, so a viewer could not open the file.
    ``is_truncated`` means the end-of-image marker is missing, so pixel data may be incomplete.
    """
    metadata_df = files_df.filter(path_matches(IMAGE_FILES)).select(
        "file_path",
        F.replace(file_name(F.col("file_path")), F.lit(".jpg")).alias("product_id"),
        F.expr("bigint(length(file_bytes)) AS size_bytes"),
        F.arrow_udf(_parse_dimensions_batch, "array<int>")("file_bytes").alias(
            "dimensions"
        ),
        F.expr("substring(file_bytes, -2) != X'FFD9' AS is_truncated"),
    )
    return Feed.of(
        metadata_df.selectExpr(
            "file_path",
            "product_id",
            "size_bytes",
            "dimensions[1] AS width",
            "dimensions[0] AS height",
            "dimensions IS NULL AS is_corrupt",
            "is_truncated",
        )
    )


def _parse_dimensions_batch(images: pa.Array) -> pa.Array:
    return pa.array(
        [_parse_jpeg_dimensions(image.as_py()) for image in images],
        pa.list_(pa.int32()),
    )


def _parse_jpeg_dimensions(data: bytes) -> tuple[int, int] | None:
    """Return ``(height, width)`` from the JPEG headers, or None if they are invalid.

    Reads segment by segment up to the first scan, which skips embedded thumbnails.
    """
    if data[:2] != bytes([_FILL, _START_OF_IMAGE]):
        return None
    dimensions, offset = None, 2
    while offset + 4 <= len(data) and data[offset] == _FILL:
        marker, length = struct.unpack_from(">BH", data, offset + 1)
        if marker == _FILL or marker in _STANDALONE_MARKERS:
            offset += 1 if marker == _FILL else 2
            continue
        segment_end = offset + 2 + length
        if (
            marker in (0x00, _START_OF_IMAGE, _END_OF_IMAGE)
            or length < 2
            or segment_end > len(data)
        ):
            return None
        if marker == _START_OF_SCAN:
            return dimensions
        if marker in _FRAME_HEADERS and length >= 8:
            dimensions = dimensions or struct.unpack_from(">HH", data, offset + 5)
        offset = segment_end
    return None
