"""JPEG decoding with the JVM's built-in decoder, which is available on every executor.

Spark's image data source only decodes whole directories and whole images, and skips some files.
This module decodes an image in *regions* that fit a memory budget and emits *bands* of a few pixel
rows, so neither the JVM nor a Spark row ever holds a large image in full. A file is unreadable if
its data ends before all the pixels declared in its header.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from taglens import jvm

# Samples are bytes, top row first: one per pixel for greyscale, or three for RGB.
PIXELS_TYPE = "struct<height: int, width: int, samples: binary>"
# Samples for `n_rows` pixel rows starting at `top`. Height and width refer to the full image.
BAND_TYPE = "struct<height: int, width: int, samples: binary, top: int, n_rows: int>"

BAND_BYTES = 2**20
REGION_BYTES = 48 * 2**20

# Upper bound on the pixel count of any JPEG.
ALL_PIXELS = 2**32
# Above this size the JVM decoder only returns luma and chroma, so we convert the colours ourselves.
MAX_CONVERTED_PIXELS = 2**31 - 3


def decode_jpeg(content: Column | str) -> Column:
    """Decode a JPEG to `PIXELS_TYPE`, or null on failure. Use `JpegBandDecoder` for large ones."""
    return jvm.call_java_udf("Jpeg$Whole", DataType.fromDDL(PIXELS_TYPE), content)


@dataclass(frozen=True)
class JpegBandDecoder:
    """Replaces a column of JPEG bytes with decoded `BAND_TYPE` values in consecutive rows.

    The original row holds the image's last band, or null if the image is unreadable. Earlier bands
    precede it in rows with no other columns populated.

    The JVM buffers `region_bytes` of pixels at a time and decodes from the top for each region.
    Images larger than `max_pixels` are subsampled to every nth row and column.
    """

    region_bytes: int = REGION_BYTES
    max_pixels: int | None = None

    def __call__(self, rows: DataFrame, column: str) -> DataFrame:
        reordered = rows.select(column, *rows.drop(column).columns)
        schema = reordered.withColumn(column, lit(None).cast(BAND_TYPE)).schema
        limits = (
            BAND_BYTES,
            self.region_bytes,
            self.max_pixels or ALL_PIXELS,
            MAX_CONVERTED_PIXELS,
        )
        return jvm.map_partitions(reordered, "Jpeg$Bands", limits, schema)


@dataclass(frozen=True)
class WholeImageDecoder:
    """Adapts a bytes-to-`PIXELS_TYPE` decoder to the band interface, with one band per image."""

    decoder: Callable[[Column], Column]

    def __call__(self, rows: DataFrame, column: str) -> DataFrame:
        image = col(column)
        band = image.withField("top", lit(0)).withField("n_rows", image.height)
        return rows.withColumn(column, self.decoder(image)).withColumn(column, band)
