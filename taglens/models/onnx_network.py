"""Image classifier backed by a user-supplied pretrained ONNX network."""

import hashlib
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from taglens.functions.batches import softmax
from taglens.functions.pixels import REGION_BYTES, JpegBandDecoder, WholeImageDecoder
from taglens.operators.classification import Decoder, Scorer

# Input tensor layouts: N is batch, H is height, W is width and C is channel. A network with the
# JPEG layout does its own decoding and receives one file at a time as a byte vector.
LAYOUTS = ("NCHW", "NHWC", "JPEG")

# The input tensor uses 12 bytes per pixel, so this limit equals 1.6 GB.
MAX_INPUT_PIXELS = 2**27


def resize(pixels: np.ndarray, side: int, axes: tuple[int, ...] = (0, 1)) -> np.ndarray:
    """Resize an image to `side` pixels along the given axes using area averaging."""
    for axis in axes:
        edges = np.arange(side + 1) * pixels.shape[axis] // side
        bin_sizes = np.maximum(np.diff(edges), 1).astype(np.float32)
        sums = np.add.reduceat(pixels, edges[:-1], axis, np.float32)
        pixels = sums / np.expand_dims(bin_sizes, (1 - axis, 2))
    return pixels


@dataclass(frozen=True)
class OnnxNetwork:
    """A network that maps RGB images to one value per class. Executors need `onnxruntime`.

    By default, images are passed at their original size as float32 values from 0 to 255. Oversized
    images are subsampled (see `max_pixels`). If the network's input has a fixed batch size, batches
    are padded to that size.
    """

    serialized: bytes = field(repr=False)
    # Input and output tensor names; None selects the network's first input or output.
    input_name: str | None = None
    output_name: str | None = None
    layout: str = "NCHW"
    # Preprocessing for networks that do not resize and standardise their own input.
    side: int | None = None
    mean: tuple[float, float, float] = (0.0, 0.0, 0.0)
    std: tuple[float, float, float] = (1.0, 1.0, 1.0)
    # True if the output still needs a softmax.
    gives_logits: bool = False
    # Overrides the JVM decoder. Maps a binary column to `pixels.PIXELS_TYPE`, or to null.
    decoder: Callable[[Column], Column] | None = None
    # Maximum number of images per inference call.
    batch_size: int = 32
    # Size of the image region that the JVM decodes at a time.
    region_bytes: int = REGION_BYTES
    # Larger images are subsampled uniformly to fit; None disables the limit. Ignored when `side` is
    # set, because each band is then resized as it arrives and every pixel contributes.
    max_pixels: int | None = MAX_INPUT_PIXELS

    def __post_init__(self):
        if self.layout not in LAYOUTS:
            raise ValueError(f"layout must be one of {LAYOUTS}, not {self.layout!r}")

    def __getstate__(self) -> dict:
        # The decoder only builds query plans on the driver, so it is not pickled for the executors.
        return {**vars(self), "decoder": None}

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, **settings) -> Self:
        """Load a network from any file system that Spark can access."""
        return cls(
            bytes(spark.read.format("binaryFile").load(path).first().content),
            **settings,
        )

    @classmethod
    def from_table(cls, networks: DataFrame, network_id: int) -> Self:
        """Load a network, including its tensor names and layout, from the `networks` table."""
        row = networks.filter(networks.network_id == network_id).first()
        if row is None:
            raise ValueError(f"There is no network {network_id}.")
        return cls(bytes(row.content), row.input_name, row.output_name, row.layout)

    @property
    def decoding(self) -> Decoder | None:
        """The decoder, if any, that converts image bytes to pixel bands for the scorer."""
        if self.layout == "JPEG":
            return None
        if self.decoder:
            return WholeImageDecoder(self.decoder)
        return JpegBandDecoder(
            self.region_bytes, None if self.side else self.max_pixels
        )

    def _assembler(self) -> Callable[[dict], np.ndarray | None]:
        """Build a function that buffers bands in order and returns the input tensor on the last."""
        buffer = None

        def add_band(band: dict) -> np.ndarray | None:
            nonlocal buffer
            height, width, top, n_rows = (
                band[key] for key in ("height", "width", "top", "n_rows")
            )
            if top == 0 and self.layout == "NCHW":
                buffer = np.empty(
                    (3, height, self.side or width), np.float32
                ).transpose(1, 2, 0)
            elif top == 0:
                buffer = np.empty((height, self.side or width, 3), np.float32)
            pixels = np.frombuffer(band["samples"], np.uint8).reshape(n_rows, width, -1)
            # This assignment broadcasts greyscale pixels across the three channels.
            buffer[top : top + n_rows] = (
                resize(pixels, self.side, (1,)) if self.side else pixels
            )
            if top + n_rows < height:
                return None
            image, buffer = (
                resize(buffer, self.side, (0,)) if self.side else buffer
            ), None
            if any(self.mean) or any(value != 1 for value in self.std):
                image -= np.float32(self.mean)
                image /= np.float32(self.std)
            return image.transpose(2, 0, 1) if self.layout == "NCHW" else image

        return add_band

    def load(self) -> Scorer:
        """Load the network and return a scorer that batches fully assembled images by shape."""
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Spark already runs a task on every core.
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            self.serialized, options, ["CPUExecutionProvider"]
        )
        input_name = self.input_name or session.get_inputs()[0].name
        output_names = [self.output_name or session.get_outputs()[0].name]
        input_shape = {node.name: node.shape for node in session.get_inputs()}.get(
            input_name
        )
        fixed_batch_size = (
            input_shape[0] if input_shape and isinstance(input_shape[0], int) else 0
        )
        assemble = self._assembler()

        def run_on_files(files: list[bytes]) -> list[np.ndarray]:
            return [
                session.run(output_names, {input_name: np.frombuffer(data, np.uint8)})[
                    0
                ]
                for data in files
            ]

        def run_on_bands(bands: list[dict]) -> list[np.ndarray]:
            images = [image for image in map(assemble, bands) if image is not None]
            indices_by_shape, outputs = defaultdict(list), {}
            for index, image in enumerate(images):
                indices_by_shape[image.shape].append(index)
            for indices in indices_by_shape.values():
                for batch_indices in batched(
                    indices, fixed_batch_size or self.batch_size
                ):
                    batch = [images[index] for index in batch_indices]
                    batch += batch[:1] * (fixed_batch_size - len(batch_indices))
                    tensor = np.stack(batch) if batch[1:] else batch[0][None]
                    (values,) = session.run(output_names, {input_name: tensor})
                    outputs.update(zip(batch_indices, values.reshape(len(batch), -1)))
            return [outputs[index] for index in range(len(images))]

        def score(inputs: pa.Array) -> np.ndarray:
            outputs = (run_on_files if self.layout == "JPEG" else run_on_bands)(
                inputs.to_pylist()
            )
            if not outputs:
                return np.empty((0, 0))
            values = np.array(outputs, float).reshape(len(outputs), -1)
            return softmax(values) if self.gives_logits else values

        return score

    def class_ids(self, columns: np.ndarray) -> np.ndarray:
        """Return the output column indices unchanged, since they are the class ids."""
        return columns

    def fingerprint(self) -> str:
        """Return a SHA-256 digest of the network and its input and output settings."""
        tensor_config = (
            self.input_name,
            self.output_name,
            self.layout,
            self.gives_logits,
        )
        config = repr((*tensor_config, self.side, self.mean, self.std, self.max_pixels))
        return hashlib.sha256(self.serialized + config.encode()).hexdigest()
