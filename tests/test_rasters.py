"""Round-trip tests for GeoTIFF decoding. All rasters, including corrupt ones, are synthetic."""

import struct
import zlib
from datetime import date

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from linepack.plans.handover import price_offline_rebuild
from linepack.sources.rasters import _decompress_lzw, decode_rasters
from linepack.sources.sinks import write_table
from tests import odd_tables
from tests.odd_tables import INGESTED_AT
from tests.support import day, rows

NO_DATA = -999


def lzw(data: bytes) -> bytes:
    bits, code_table, prefix = f"{256:09b}", {}, b""
    for byte in (data[index : index + 1] for index in range(len(data) + 1)):
        if byte and (not prefix or prefix + byte in code_table):
            prefix += byte
            continue
        code_width = (258 + len(code_table)).bit_length()
        bits += f"{code_table.get(prefix, prefix[0]):0{code_width}b}"
        code_table[prefix + byte if byte else b""], prefix = 258 + len(code_table), byte
        if 258 + len(code_table) == 4094:
            bits, code_table = f"{bits}{256:012b}", {}
    bits += f"{257:0{(258 + len(code_table)).bit_length()}b}"
    bits += "0" * (-len(bits) % 8)
    return int(bits, 2).to_bytes(len(bits) // 8)


def make_geotiff(
    pixels: np.ndarray,
    compression: int = 1,
    tile_size: int = 0,
    pixel_is_point: bool = False,
) -> bytes:
    """Encode a GeoTIFF at half-degree resolution with its first pixel centred on 50 N, 125 W."""
    byte_order, (height, width) = pixels.dtype.str[0], pixels.shape
    if tile_size:
        padded = np.pad(
            pixels, [(0, -height % tile_size), (0, -width % tile_size)]
        ).astype(pixels.dtype)
        origins = [
            (top, left)
            for top in range(0, height, tile_size)
            for left in range(0, width, tile_size)
        ]
        blocks = [
            padded[top : top + tile_size, left : left + tile_size]
            for top, left in origins
        ]
    else:
        blocks = [pixels[top : top + 35] for top in range(0, height, 35)]
    compress = {1: bytes, 5: lzw, 8: zlib.compress}[compression]
    compressed_blocks = [compress(block.tobytes()) for block in blocks]
    byte_counts = np.array([len(block) for block in compressed_blocks])
    offsets = 8 + byte_counts.cumsum() - byte_counts

    if tile_size:
        layout_tags = {322: tile_size, 323: tile_size, 324: offsets, 325: byte_counts}
    else:
        layout_tags = {273: offsets, 278: 35, 279: byte_counts}
    geo_keys = [1, 1, 0, 1, 1025, 0, 1, 1 + pixel_is_point]
    tiepoint = [-125, 50] if pixel_is_point else [-125.25, 50.25]
    sample_tags = {
        258: 8 * pixels.itemsize,
        259: compression,
        339: " uif".index(pixels.dtype.kind),
    }
    tags_by_type = {
        (3, "u2"): {256: width, 257: height, 34735: geo_keys} | sample_tags,
        (4, "u4"): layout_tags,
        (12, "f8"): {33550: [0.5, 0.5, 0], 33922: [0, 0, 0, *tiepoint, 0]},
        (2, "u1"): {42113: list(f"{NO_DATA}\0".encode())},
    }
    body, entries = b"".join(compressed_blocks), {}
    for (value_type, dtype), tags in tags_by_type.items():
        for tag, values in tags.items():
            data = np.array(values, byte_order + dtype).tobytes()
            offset = struct.pack(f"{byte_order}I", 8 + len(body))
            value_or_offset = data.ljust(4, b"\0") if len(data) <= 4 else offset
            entries[tag] = (
                struct.pack(f"{byte_order}HHI", tag, value_type, np.size(values))
                + value_or_offset
            )
            body += data
    header = (b"II" if byte_order == "<" else b"MM") + struct.pack(
        f"{byte_order}HI", 42, 8 + len(body)
    )
    directory = b"".join(entries[tag] for tag in sorted(entries))
    return (
        header
        + body
        + struct.pack(f"{byte_order}H", len(entries))
        + directory
        + bytes(4)
    )


@given(st.integers(1, 30_000), st.sampled_from([1, 2, 16, 256]), st.integers(0, 99))
def test_lzw_round_trip_across_code_widths_and_table_resets(size, alphabet_size, seed):
    data = (
        np.random.default_rng(seed)
        .integers(alphabet_size, size=size, dtype=np.uint8)
        .tobytes()
    )
    assert _decompress_lzw(lzw(data)) == data


@pytest.mark.parametrize(
    "damaged, reason",
    [(b"\x80\x7f\xff", "before it is defined"), (bytes(8000), "never cleared")],
    ids=["undefined_code", "full_table"],
)
def test_rejects_corrupt_lzw(damaged, reason):
    with pytest.raises(ValueError, match=reason):
        _decompress_lzw(damaged)


def test_decoded_pixels_are_grouped_by_product_with_errors_last(table):
    tiff = make_geotiff(np.ones((2, 3), "<f4"))
    contents = [tiff, b"<html>", tiff, None, tiff, tiff, b"", tiff]
    files = [
        (f"{(814, 610)[n % 2]}_2024010{n + 1}.tif", content)
        for n, content in enumerate(contents)
    ]
    rasters_df = table("path string, content binary", *files).coalesce(1)

    decoded = decode_rasters(rasters_df, ["610", "814"]).collect()

    categories = ["fault" if row.reason else row.product for row in decoded]
    assert categories == ["610"] * 12 + ["814"] * 18 + ["fault"] * 3


def test_offline_rebuild_uses_latest_rasters_and_latest_valid_fallback(spark, tmp_path):
    def make_raster(*values: float) -> bytes:
        return make_geotiff(np.array([values], "<f4"))

    rasters = [
        ("nw/610_20240102.tif", make_raster(50, 50)),
        ("nw/610_20240102.tif", make_raster(1, 2)),
        ("ne/610_20240102.tif", make_raster(1, 6, NO_DATA)),
        ("ne/610_20240102.tif.bak", make_raster(70)),
        ("nw/814_20240102.tif", None),
    ]
    fallbacks = [
        ("ALL", f"date,level_pct\n{day(1)},99"),
        (
            None,
            f"level_pct,date\n0.25,{day(1)}\n0.75,{day(1)}\nW,{day(2)}\n8,{day(3)}\n7,soon",
        ),
        ("ALL", f"date,level\n{day(1)},98"),
    ]
    tables = {
        "hub_prices": [
            (1, 5, day(1), 0.1, INGESTED_AT),
            (2, 5, day(33), 1 / 3, INGESTED_AT),
        ],
        "outlook_rasters": [
            (n, *raster, INGESTED_AT) for n, raster in enumerate(rasters)
        ],
        "csv_drops": [
            (n, "storage", None, area, "f.csv", text, INGESTED_AT)
            for n, (area, text) in enumerate(fallbacks)
        ],
    }
    features_df = price_offline_rebuild(spark, odd_tables.write(tmp_path, tables))
    columns = (
        "date",
        "level_pct",
        "outlook_610_idx",
        "outlook_814_idx",
        "gas_mwh",
        "target_t30",
    )
    assert rows(features_df, *columns) == [
        (day(1), 0.5, 3, 0, 0, 0),
        (day(2), 0.5, 3, 0, 0, 0),
        (day(3), 8, 3, 0, 0, 1 / 3),
    ]
    assert dict(features_df.dtypes)["outlook_814_idx"] == "double"
