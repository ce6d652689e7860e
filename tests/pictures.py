"""Synthetic JPEGs and minimal ONNX models for tests."""

import struct

import numpy as np


def field(field_number, value):
    """Encode a protobuf field. Integer values and payload lengths must be below 128."""
    if isinstance(value, int):
        return bytes([field_number << 3, value])
    return bytes([field_number << 3 | 2, len(value)]) + value


def make_single_op_model(
    operator=b"GlobalAveragePool", element_type=1, n_pictures=None
):
    """Build a single-operator ONNX model from x to y. By default, its classes are the RGB channels.

    If `n_pictures` is set, the model requires exactly that batch size.
    """
    dims = [field(1, n_pictures or 0), *(field(2, name) for name in (b"c", b"h", b"w"))]
    input_shape = (
        field(2, b"".join(field(1, dim) for dim in dims)) if n_pictures else b""
    )
    input_type, output_type = (
        field(2, field(1, field(1, element_type) + shape))
        for shape in (input_shape, b"")
    )
    node = field(1, b"x") + field(2, b"y") + field(4, operator)
    graph_io = field(11, field(1, b"x") + input_type) + field(
        12, field(1, b"y") + output_type
    )
    return (
        field(1, 8)
        + field(7, field(1, node) + field(2, b"g") + graph_io)
        + field(8, field(2, 13))
    )


def encode_pixels_as_jpeg(spark, pixels):
    """Encode a (height, width, channels) array with one or three channels as a JPEG."""
    jvm, (height, width, n_channels) = spark._jvm, pixels.shape
    image_cls = jvm.java.awt.image.BufferedImage
    image = image_cls(
        width,
        height,
        image_cls.TYPE_3BYTE_BGR if n_channels > 1 else image_cls.TYPE_BYTE_GRAY,
    )
    pixel_bytes = pixels[:, :, ::-1].astype(np.uint8).tobytes()
    buffer = jvm.java.awt.image.DataBufferByte(pixel_bytes, width * height)
    image.setData(
        jvm.java.awt.image.Raster.createRaster(image.getSampleModel(), buffer, None)
    )
    stream = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(image, "jpg", stream)
    return bytes(stream.toByteArray())


def make_solid_color_jpeg(spark, color, width, height):
    """Build a JPEG filled with a single grayscale or RGB color."""
    return encode_pixels_as_jpeg(spark, np.tile(color, (height, width, 1)))


def _make_jpeg_segment(marker, body):
    return struct.pack(">BBH", 0xFF, marker, len(body) + 2) + body


def make_two_tone_jpeg(width, height, n_channels=3):
    """Build an arbitrarily large baseline JPEG without allocating a pixel buffer.

    The gray level is 128 in the top half and 192 in the bottom half. Width must be a multiple of 32
    and height a multiple of 16. A block identical to the previous one is encoded as the bits 00.
    """
    channels = range(1, n_channels + 1)
    frame_header = struct.pack(">BHHB", 8, height, width, n_channels)
    segments = [
        _make_jpeg_segment(0xDB, bytes([0] + [2] * 64)),
        _make_jpeg_segment(
            0xC0,
            frame_header + b"".join(bytes([channel, 0x11, 0]) for channel in channels),
        ),
        _make_jpeg_segment(0xC4, bytes([0x00, 1, 1] + [0] * 14 + [0, 9])),
        _make_jpeg_segment(0xC4, bytes([0x10, 1] + [0] * 15 + [0])),
        _make_jpeg_segment(
            0xDA,
            bytes(
                [
                    n_channels,
                    *(n for channel in channels for n in (channel, 0)),
                    0,
                    63,
                    0,
                ]
            ),
        ),
    ]
    half_scan = bytes(width // 32 * height // 16 * n_channels)
    scan_data = half_scan + bytes([0b10100000]) + half_scan + bytes([0b00111111])
    return b"\xff\xd8" + b"".join(segments) + scan_data + b"\xff\xd9"


def falsify_jpeg_dimensions(content, width, height):
    """Overwrite the dimensions in a baseline JPEG's header, leaving the image data unchanged."""
    size_offset = content.index(b"\xff\xc0") + 5
    return (
        content[:size_offset]
        + struct.pack(">HH", height, width)
        + content[size_offset + 4 :]
    )
