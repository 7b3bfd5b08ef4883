"""Temperature outlooks published as GeoTIFF rasters on a latitude-longitude grid.

Spark distributes the files across tasks. Each task decodes one strip or tile at a time into pixels;
everything else, from parsing file names to rounding coordinates, is done in Spark SQL. Supports
single-band TIFF 6.0, either uncompressed or compressed with Deflate or LZW.
"""

import struct
import sys
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, try_to_date

from linepack.operators.rows import latest_per_key
from linepack.session import estimate_parallelism
from linepack.sources.tables import read_raw, require_input

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# File names start with the product code and contain the issue date, e.g. 610temp_20180305.tif.
FILE_NAME_PATTERN = r"(?i)(?:^|/)(\d{3})(?!\d)[^/]*?(?<!\d)(\d{8})(?!\d)[^/]*\.tiff?\z"

# Tag IDs and value type codes defined by the TIFF and GeoTIFF specifications.
TIFF_TAGS = {
    256: "width",
    257: "height",
    258: "bits",
    259: "compression",
    273: "offsets",
    277: "bands",
    278: "block_height",
    279: "byte_counts",
    317: "predictor",
    322: "block_width",
    323: "block_height",
    324: "offsets",
    325: "byte_counts",
    339: "sample_format",
    33550: "pixel_size",
    33922: "tie_point",
    34735: "geo_keys",
    42113: "no_data",
}
VALUE_TYPES = {2: "u1", 3: "u2", 4: "u4", 12: "f8"}
SAMPLE_KINDS = {1: "u", 2: "i", 3: "f"}
PIXEL_IS_POINT = [1025, 0, 1, 2]
# Special TIFF LZW codes, and the bit width of each code following a clear code.
LZW_CLEAR = 256
LZW_END = 257
LZW_FIRST_PHRASE = 258
LZW_WIDTHS = np.array(
    [min(12, (LZW_FIRST_PHRASE + n).bit_length()) for n in range(4096)]
)
# Target pixel count per batch returned to Spark, since a strip may contain only a few pixels.
BATCH_PIXELS = 20_000

_LZW_CODE_END_BITS = np.cumsum(LZW_WIDTHS)
_DECODED_SCHEMA = (
    "path string, product string, obs_date date, "
    "reason string, lat double, lon double, t_anom double"
)
_DECODE_ERRORS = (ValueError, LookupError, ArithmeticError, struct.error, zlib.error)


def read_rasters(spark: SparkSession, pattern: str) -> DataFrame:
    """Read ``path`` and ``content`` from raster files, or an archive's latest fetch per path."""
    if not pattern.endswith(".parquet"):
        require_input(spark, pattern)
        return spark.read.format("binaryFile").load(pattern).select("path", "content")
    archive_df = read_raw(spark, pattern, "outlook_rasters")
    latest_df = latest_per_key(
        archive_df.select("path", "raster_id"), ["path"], "raster_id"
    )
    repartitioned_df = archive_df.repartition(estimate_parallelism(spark), "raster_id")
    return repartitioned_df.join(latest_df, "raster_id", "left_semi").select(
        "path", "content"
    )


def decode_rasters(rasters_df: DataFrame, products: Sequence[str]) -> DataFrame:
    """Decode tiles into one row per valid pixel, plus a ``reason`` row per rejected file."""
    issue_date = try_to_date(regexp_extract("path", FILE_NAME_PATTERN, 2), "yyyyMMdd")
    product = regexp_extract("path", FILE_NAME_PATTERN, 1)
    parsed_df = rasters_df.withColumns({"product": product, "obs_date": issue_date})
    has_valid_name = col("product").isin(*products) & col("obs_date").isNotNull()
    invalid_df = parsed_df.filter(~has_valid_name).selectExpr(
        "path", "'no product and day in name' AS reason"
    )
    decoded_df = parsed_df.filter(has_valid_name).mapInArrow(
        _decode_files, _DECODED_SCHEMA
    )
    return decoded_df.unionByName(invalid_df, allowMissingColumns=True)


def to_grid_rows(decoded_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop pixels from rejected files and round coordinates so that grid cells match exactly."""
    rounded_coords = [f"rint({axis} * 1e6) / 1e6 AS {axis}" for axis in ("lat", "lon")]
    valid_df = decoded_df.join(rejected_df, "path", "left_anti")
    return valid_df.selectExpr("product", "obs_date", *rounded_coords, "t_anom")


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's pixels ordered by product, followed by its error rows.

    This ordering clusters each product's rows, and the error rows, into their own Parquet pages,
    so a filtered read can skip the other pages.
    """
    for batch in batches:
        metadata = batch.drop_columns(["content"])
        tiles = []
        pixel_count = 0
        sorted_indices = pc.sort_indices(batch["product"]).to_pylist()
        for file_index, reason, pixels in _iter_tiles(batch["content"], sorted_indices):
            tiles.append((file_index, reason, pixels))
            if (pixel_count := pixel_count + pixels.shape[1]) >= BATCH_PIXELS:
                yield _tiles_to_record_batch(metadata, tiles)
                tiles, pixel_count = [], 0
        if tiles:
            yield _tiles_to_record_batch(metadata, tiles)


def _iter_tiles(
    contents: pa.Array, file_indices: Iterable[int]
) -> Iterator[tuple[int, str | None, np.ndarray]]:
    """Yield the file index and pixels of each strip or tile, then an error per unreadable file."""
    failures = []
    for file_index in file_indices:
        try:
            for pixels in _decode_pixels(contents[file_index].as_py() or b""):
                yield file_index, None, pixels
        except _DECODE_ERRORS as error:
            failures.append(
                (file_index, f"unreadable: {error!r}", np.full((3, 1), np.nan))
            )
    yield from failures


def _tiles_to_record_batch(
    metadata: pa.RecordBatch, tiles: Sequence[tuple]
) -> pa.RecordBatch:
    file_indices, reasons, pixels = zip(*tiles)
    tile_indices = np.arange(len(tiles)).repeat(
        [tile_pixels.shape[1] for tile_pixels in pixels]
    )
    pixel_metadata = metadata.take(np.take(file_indices, tile_indices))
    columns = [
        *pixel_metadata.columns,
        pa.array(reasons, pa.string()).take(tile_indices),
        *np.hstack(pixels),
    ]
    return pa.record_batch(
        columns, names=[*pixel_metadata.schema.names, "reason", "lat", "lon", "t_anom"]
    )


def _decode_pixels(content: bytes) -> Iterator[np.ndarray]:
    """Yield the latitudes, longitudes and values of the valid pixels in each strip or tile."""
    byte_order = {b"II*\0": "<", b"MM\0*": ">"}[content[:4]]
    tags = {"bands": [1], "compression": [1], "predictor": [1], "sample_format": [1]}
    tags |= _read_tags(content, byte_order)
    (width,), (height,), (bits,) = tags["width"], tags["height"], tags["bits"]
    (block_width,) = tags.get("block_width", [width])
    (block_height,) = tags.get("block_height", [height])
    if tags["bands"] != [1] or tags["predictor"] != [1]:
        raise ValueError("only one band without a predictor is supported")
    sample_dtype = np.dtype(
        f"{byte_order}{SAMPLE_KINDS[tags['sample_format'][0]]}{bits // 8}"
    )
    decompress = {1: bytes, 5: _decompress_lzw, 8: zlib.decompress}[
        tags["compression"][0]
    ]
    no_data = float(bytes(tags.get("no_data", b"nan")).rstrip(b"\0"))

    geo_keys = np.reshape(tags.get("geo_keys", []), (-1, 4)).tolist()
    centre_offset = 0 if PIXEL_IS_POINT in geo_keys else 0.5
    tie_column, tie_row, _, tie_lon, tie_lat, _ = tags["tie_point"]
    lon_step, lat_step, _ = tags["pixel_size"]
    for block_index, (offset, size) in enumerate(
        zip(tags["offsets"], tags["byte_counts"])
    ):
        if offset + size > len(content):
            raise ValueError("the file is cut off")
        if size:
            block_row, block_column = divmod(block_index, -(-width // block_width))
            top = block_row * block_height
            left = block_column * block_width
            values = np.frombuffer(
                decompress(content[offset : offset + size]), sample_dtype
            )
            values = values.reshape(-1, block_width)[: height - top, : width - left]
            row, column = np.nonzero(np.isfinite(values) & (values != no_data))
            lat = tie_lat - (top + row + centre_offset - tie_row) * lat_step
            lon = tie_lon + (left + column + centre_offset - tie_column) * lon_step
            yield np.array([lat, lon, values[row, column]])


def _read_tags(content: bytes, byte_order: str) -> dict[str, list]:
    (ifd_offset,) = struct.unpack_from(f"{byte_order}I", content, 4)
    (entry_count,) = struct.unpack_from(f"{byte_order}H", content, ifd_offset)
    tags = {}
    for entry_offset in range(ifd_offset + 2, ifd_offset + 2 + 12 * entry_count, 12):
        tag, value_type, count, offset = struct.unpack_from(
            f"{byte_order}HHII", content, entry_offset
        )
        if tag in TIFF_TAGS:
            dtype = np.dtype(byte_order + VALUE_TYPES[value_type])
            start = entry_offset + 8 if count * dtype.itemsize <= 4 else offset
            tags[TIFF_TAGS[tag]] = np.frombuffer(content, dtype, count, start).tolist()
    return tags


def _decompress_lzw(data: bytes) -> bytes:
    """Decompress TIFF LZW data.

    Codes between two clear codes have fixed bit offsets, so they are read in one vectorized step.
    """
    padded = np.frombuffer(data + bytes(2), np.uint8).astype(np.int32)
    windows = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    bit_offset, output = 0, []
    while True:
        count = np.searchsorted(_LZW_CODE_END_BITS, 8 * len(data) - bit_offset, "right")
        widths = LZW_WIDTHS[:count]
        byte, bit = np.divmod(bit_offset + _LZW_CODE_END_BITS[:count] - widths, 8)
        codes = np.append(
            windows[byte] >> (24 - widths - bit) & ((1 << widths) - 1), LZW_END
        )
        stop = np.argmax((codes == LZW_CLEAR) | (codes == LZW_END))
        if stop == len(LZW_WIDTHS):
            raise ValueError("the LZW table is full and never cleared")
        output.append(_decode_lzw_codes(codes[:stop]))
        if codes[stop] == LZW_END:
            return b"".join(output)
        bit_offset += _LZW_CODE_END_BITS[stop]


def _decode_lzw_codes(codes: np.ndarray) -> bytes:
    """Decode a run of LZW codes into bytes.

    Phrase ``k`` is the output of the code at index ``k`` plus the next byte. Phrase lengths and
    bytes are therefore back-references, which are resolved by pointer doubling.
    """
    indices = np.arange(len(codes))
    is_phrase = codes >= LZW_FIRST_PHRASE
    parents = np.where(is_phrase, codes - LZW_FIRST_PHRASE, indices)
    if (is_phrase & (parents >= indices)).any():
        raise ValueError("an LZW code is used before it is defined")
    depths, ancestors = is_phrase.astype(int), parents
    while is_phrase[ancestors].any():
        depths = depths + depths[ancestors]
        ancestors = ancestors[ancestors]
    lengths = depths + 1
    starts = np.cumsum(lengths) - lengths
    pointers = np.arange(lengths.sum()) + np.repeat(starts[parents] - starts, lengths)
    while ((next_pointers := pointers[pointers]) != pointers).any():
        pointers = next_pointers
    return np.repeat(codes.astype(np.uint8), lengths)[pointers].tobytes()
