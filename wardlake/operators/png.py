"""Decode PNG files with zlib and numpy, for executors that have no imaging library."""

import struct
import zlib
from collections import defaultdict

import numpy as np

# From the PNG specification: the signature; the channels and allowed bit depths of each colour type; and the first
# row, first column, row step and column step of each pass of an interlaced image.
_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_COLOUR_TYPES = {
    0: (1, (1, 2, 4, 8, 16)),
    2: (3, (8, 16)),
    3: (1, (1, 2, 4, 8)),
    4: (2, (8, 16)),
    6: (4, (8, 16)),
}
_ADAM7_PASSES = (
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
    (1, 0, 2, 1),
)
_PALETTE_TYPE = 3


def decode_png(content: bytes) -> np.ndarray | None:
    """Decode a PNG into a (row, column, channel) array without alpha. Return None if it is truncated or invalid."""
    try:
        return _decode_samples(_parse_chunks(content))
    except (ValueError, LookupError, OverflowError, struct.error, zlib.error):
        return None


def _parse_chunks(content: bytes) -> dict[bytes, bytes]:
    if not content.startswith(_SIGNATURE + b"\0\0\0\rIHDR"):
        raise ValueError("not a PNG file")
    chunks = defaultdict(list)
    offset = len(_SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        body = content[offset + 8 : offset + 8 + length]
        if struct.unpack_from(">I", content, offset + 8 + length) != (
            zlib.crc32(chunk_type + body),
        ):
            raise ValueError("wrong checksum")
        chunks[chunk_type].append(body)
        offset += length + 12
    return {chunk_type: b"".join(bodies) for chunk_type, bodies in chunks.items()}


def _decode_samples(chunks: dict[bytes, bytes]) -> np.ndarray:
    width, height, bit_depth, colour_type, methods, interlace = struct.unpack(
        ">IIBBHB", chunks[b"IHDR"]
    )
    channels, allowed_depths = _COLOUR_TYPES[colour_type]
    if (
        not width
        or not height
        or bit_depth not in allowed_depths
        or methods
        or interlace > 1
    ):
        raise ValueError("impossible header")
    pass_specs = _ADAM7_PASSES if interlace else ((0, 0, 1, 1),)
    grids = [
        (range(top, height, row_step), range(left, width, column_step))
        for top, left, row_step, column_step in pass_specs
    ]
    passes = [
        (rows, columns, 1 + (len(columns) * channels * bit_depth + 7) // 8)
        for rows, columns in grids
        if rows and columns
    ]
    expected_size = sum(len(rows) * stride for rows, _, stride in passes)
    decompressor = zlib.decompressobj()
    data = np.frombuffer(
        decompressor.decompress(chunks[b"IDAT"], expected_size + 1), np.uint8
    )
    if len(data) != expected_size or not decompressor.eof:
        raise ValueError("the data does not fill the image")

    image = np.empty((height, width, channels), np.uint16)
    for rows, columns, stride in passes:
        filtered, data = np.split(data, [len(rows) * stride])
        samples = _unfilter_scanlines(
            filtered.reshape(-1, stride), max(1, channels * bit_depth // 8)
        )
        if bit_depth < 8:
            samples = np.unpackbits(samples, axis=1).reshape(
                len(rows), -1, bit_depth
            ) @ (1 << np.arange(bit_depth)[::-1])
        samples = (samples.view(">u2") if bit_depth == 16 else samples).reshape(
            len(rows), -1, channels
        )
        image[rows.start :: rows.step, columns.start :: columns.step] = samples[
            :, : len(columns)
        ]
    if colour_type == _PALETTE_TYPE:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[image[:, :, 0]]
    return image[:, :, : 3 if channels > 2 else 1]


def _unfilter_scanlines(scanlines: np.ndarray, bytes_per_pixel: int) -> np.ndarray:
    """Reverse the PNG filter applied to each scanline.

    A pixel depends only on pixels to its left and above, so each anti-diagonal is decoded in one vectorised step.
    """
    filter_types = scanlines[:, :1]
    residuals = scanlines[:, 1:].reshape(len(scanlines), -1, bytes_per_pixel)
    height, width, _ = residuals.shape
    pixels = np.pad(residuals, ((1, 0), (1, 0), (0, 0))).astype(np.int16)
    for diagonal in range(height + width - 1) if filter_types.any() else ():
        row = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        column = diagonal - row
        left = pixels[row + 1, column]
        above = pixels[row, column + 1]
        upper_left = pixels[row, column]
        paeth_index = np.abs(
            [above - upper_left, left - upper_left, left + above - 2 * upper_left]
        ).argmin(axis=0)
        predicted = np.choose(
            filter_types[row],
            [
                0,
                left,
                above,
                (left + above) // 2,
                paeth_index.choose([left, above, upper_left]),
            ],
        )
        pixels[row + 1, column + 1] = (residuals[row, column] + predicted) % 256
    return pixels[1:, 1:].astype(np.uint8).reshape(height, -1)
