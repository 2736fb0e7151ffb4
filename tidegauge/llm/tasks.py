"""Helpers for running Arrow and NumPy code in Spark tasks on size-limited slices."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tidegauge.folders import Folder, unique_work_path

SLICE_BYTES = 1 << 20

_SHIPPED_CONTEXTS = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to executors once per SparkContext, so it need not be installed there."""
    if spark.sparkContext in _SHIPPED_CONTEXTS:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("tidegauge", resources.files("tidegauge"))]
        for name, entry in pending:
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    target = Folder(spark, unique_work_path(spark, "library") + ".zip")
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)
    _SHIPPED_CONTEXTS.add(spark.sparkContext)


def slice_by_size(sizes: np.ndarray, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of total size up to ``max_size``; oversized items get their own."""
    cumulative = offsets(sizes + 1)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(cumulative, cumulative[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths(values: pa.Array) -> np.ndarray:
    """Return bytes per string or items per list, 0 for nulls. Structs use their first field."""
    if pa.types.is_struct(values.type):
        return lengths(values.field(0))
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)


def sliced_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_size: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that passes ``func`` whole values, about ``max_size`` bytes at a time."""
    ship_library(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_size(lengths(batch), max_size):
                yield func(batch[batch_slice])

    return arrow_udf(apply, return_type)


class Words(NamedTuple):
    """Dictionary-encoded words in order: ``owner`` indexes the texts, ``code`` ``distinct``."""

    owner: np.ndarray
    code: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    return encode_lists(pc.ascii_split_whitespace(texts))


def encode_lists(lists: pa.Array) -> Words:
    """Encode lists of strings with a shared dictionary, skipping empty strings."""
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    list_idx = np.repeat(np.arange(len(lists)), lengths(lists))
    is_non_empty = (lengths(encoded.dictionary) > 0)[codes]
    return Words(list_idx[is_non_empty], codes[is_non_empty], encoded.dictionary)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row and every row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def list_array(sizes: np.ndarray, items: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``items`` into lists of the given sizes."""
    return pa.ListArray.from_arrays(offsets(sizes).astype(np.int32), items)


def join_strings(strings: pa.Array, separator: str = "") -> str:
    """Join strings without converting each one to a Python object."""
    single_list = list_array(np.array([len(strings)]), strings)
    return pc.binary_join(single_list, pa.scalar(separator, strings.type))[0].as_py()


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
