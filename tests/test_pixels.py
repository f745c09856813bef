import math
import struct
import zlib

import numpy as np
import pytest

from tests.support import collect_rows_by_key, write_datasets
from wardlake.operators.pixels import decode_pixels
from wardlake.operators.png import decode_png
from wardlake.plans.imaging import jobs
from wardlake.sources.namespace import DERIVED, Namespace

# Adam7 pass number for each pixel of an 8x8 tile in an interlaced PNG.
ADAM7_PASS_GRID = np.array(
    [
        list(map(int, row))
        for row in "16462646 77777777 56565656 77777777 36463646 77777777 56565656 77777777".split()
    ]
)


def apply_png_filters(scanlines, bytes_per_pixel):
    """Filter the scanlines byte by byte, cycling through the five PNG filter types, one per scanline."""
    data = bytearray()
    for row_index, scanline in enumerate(scanlines):
        previous = scanlines[row_index - 1] if row_index else bytes(len(scanline))
        data.append(row_index % 5)
        for offset, value in enumerate(scanline):
            left, upper_left = (
                line[offset - bytes_per_pixel] if offset >= bytes_per_pixel else 0
                for line in (scanline, previous)
            )
            above = previous[offset]
            paeth = min(
                (left, above, upper_left),
                key=lambda candidate: abs(left + above - upper_left - candidate),
            )
            data.append(
                (value - (0, left, above, (left + above) // 2, paeth)[row_index % 5])
                % 256
            )
    return data


def png(samples, colour_type=0, bit_depth=8, interlaced=False, palette=b""):
    height, width, channels = samples.shape
    passes = (
        np.tile(ADAM7_PASS_GRID, (height, width))[:height, :width]
        if interlaced
        else np.ones((height, width))
    )
    data = b""
    for pass_mask in (passes == pass_number for pass_number in range(1, 8)):
        rows = (
            row[mask].ravel()
            for row, mask in zip(samples, pass_mask, strict=True)
            if mask.any()
        )
        scanlines = [
            np.packbits(row[:, None] >> np.arange(bit_depth)[::-1] & 1).tobytes()
            for row in rows
        ]
        data += apply_png_filters(scanlines, max(1, channels * bit_depth // 8))
    header = struct.pack(
        ">IIBBBBB", width, height, bit_depth, colour_type, 0, 0, interlaced
    )
    compressed = zlib.compress(data)
    chunks = [
        b"IHDR" + header,
        *[b"PLTE" + palette] * bool(palette),
        b"IDAT" + compressed[:5],
        b"IDAT" + compressed[5:],
        b"IEND",
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(f">I{len(chunk)}sI", len(chunk) - 4, chunk, zlib.crc32(chunk))
        for chunk in chunks
    )


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize(
    "colour_type, channels, depth",
    [(0, 1, 1), (0, 1, 4), (0, 1, 16), (2, 3, 8), (3, 1, 2), (4, 2, 8), (6, 4, 16)],
)
def test_decodes_all_png_colour_types(colour_type, channels, depth, interlaced):
    palette = np.arange(12, dtype=np.uint8).reshape(4, 3)
    for shape in ((11, 13), (1, 1), (3, 2)):
        samples = np.random.default_rng(0).integers(0, 2**depth, (*shape, channels))
        content = png(
            samples,
            colour_type,
            depth,
            interlaced,
            palette.tobytes() * (colour_type == 3),
        )
        expected = (
            palette[samples[:, :, 0]]
            if colour_type == 3
            else samples[:, :, : 3 if channels > 2 else 1]
        )
        assert np.array_equal(decode_png(content), expected)


def test_decode_returns_none_for_truncated_or_corrupt_png():
    content = png(np.arange(12).reshape(3, 4, 1))
    for offset in range(len(content)):
        assert decode_png(content[:offset]) is None
        assert (
            decode_png(
                content[:offset]
                + bytes([content[offset] ^ 0x40])
                + content[offset + 1 :]
            )
            is None
        )


def test_images_are_resized_normalised_captioned_and_persisted(spark, tmp_path):
    samples = np.random.default_rng(1).integers(0, 256, (7, 700, 4))
    images = {
        "colour": ("cfp", png(samples, colour_type=6)),
        "flat": ("OCT", png(np.full((3, 700, 1), 77))),
        "cut": ("other", png(samples, colour_type=6)[:-5]),
        "empty": (None, b""),
        "null": (None, None),
    }
    rows = [
        {
            "image_id": name,
            "modality": modality,
            "condition_text": "text",
            "content": content,
        }
        for name, (modality, content) in images.items()
    ]
    results = collect_rows_by_key(
        jobs.retinal_training_set(
            spark, write_datasets(tmp_path, retinal_images=rows * 2), tmp_path
        ),
        "image_id",
    )
    assert [
        (results[name]["caption"], results[name]["status"], results[name]["width"])
        for name in images
    ] == [
        ("CFP, text", "ready", 700),
        ("OCT B-scan, text", "ready", 700),
        ("text", "unreadable", None),
        ("text", "missing", None),
        ("text", "missing", None),
    ]
    assert results["flat"]["mean_intensity"] == 0

    expected = samples[:, :, :3]
    for size in (7, 700):
        spans = (
            slice(math.floor(i * size / 512), math.ceil((i + 1) * size / 512))
            for i in range(512)
        )
        expected = np.stack([expected[span].mean(axis=0) for span in spans], axis=1)
    expected = (expected - expected.min()) / np.ptp(expected)
    assert results["colour"]["mean_intensity"] == pytest.approx(expected.mean())
    assert results["colour"]["middle_row"] == pytest.approx(expected[256].mean(axis=1))
    stored = collect_rows_by_key(
        Namespace(spark, tmp_path, DERIVED)["retinal_training_set"].read(), "image_id"
    )
    assert np.allclose(
        decode_pixels(stored["colour"]["pixels"], 3),
        expected.transpose(2, 0, 1),
        atol=1e-6,
    )
    assert {name for name, row in stored.items() if row["split"]} == {"colour", "flat"}


@pytest.mark.parametrize("shift", [0, 4_096])
def test_frechet_distance_matches_closed_form_and_is_translation_invariant(
    spark, tmp_path, shift
):
    rng = np.random.default_rng(2)
    real = rng.integers(-8, 9, (300, 64)) / 4
    generated = rng.integers(-8, 9, (200, 64)) / 2
    embeddings = {
        0: real,
        1: real,
        2: real + 0.5,
        3: generated,
        4: generated[:1],
        5: generated[[0, 0]],
        None: generated,
    }
    rows = [
        {"label": label, "embedding": vector}
        for label, vectors in embeddings.items()
        for vector in (vectors + shift).tolist()
    ]
    rows += [
        {"label": 6, "embedding": [1.0] * 63},
        {"label": 0, "embedding": [math.nan] * 64},
    ]
    results = collect_rows_by_key(
        jobs.compute_image_set_distance(
            spark, write_datasets(tmp_path, files=3, embeddings=rows)
        ),
        "version",
    )

    real_cov = np.cov(real.T)
    generated_cov = np.cov(generated.T)
    general_distance = np.sum((real.mean(0) - generated.mean(0)) ** 2) + np.trace(
        real_cov + generated_cov
    )
    general_distance -= (
        2 * np.sqrt(np.linalg.eigvals(real_cov @ generated_cov).real).sum()
    )
    point_mass_distance = np.sum((real.mean(0) - generated[0]) ** 2) + np.trace(
        real_cov
    )
    expected = {1: 0, 2: 16, 3: general_distance, 4: None, 5: point_mass_distance}
    assert {
        version: row["distance"] for version, row in results.items()
    } == pytest.approx(expected, abs=1e-7)
    assert (results[3]["real_images"], results[3]["generated_images"]) == (300, 200)
