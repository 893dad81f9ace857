"""Helpers for running NumPy and Arrow code on executors over size-bounded slices of text."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import tillbook
from tillbook.llm.arrays import slice_by_size
from tillbook.session import new_scratch_path
from tillbook.storage.folder import Folder

SLICE_BYTES = 1 << 20

_contexts_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it even if it is not installed."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package_dir = Path(tillbook.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = Folder(spark, new_scratch_path(spark))
    zip_name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.write_bytes(zip_name, zip_buffer.getvalue())
    sc.addPyFile(folder / zip_name)
    _contexts_with_package.add(sc)


def iter_row_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``limit`` bytes or list elements, never splitting a row.

    Memory freed while processing the slices is released to the OS. Otherwise the allocators would
    retain on the order of a hundred megabytes per worker through all later jobs.
    """
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    # Add a per-row memory overhead so that empty rows also count toward the limit.
    for row_slice in slice_by_size(
        sizes.fill_null(0).to_numpy().astype(np.int64) + 64, limit
    ):
        yield row_slice
        pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict[str, pa.Array | np.ndarray]],
    schema: str,
    sized_by: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of rows and return the columns it produces, without a shuffle."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch[sized_by], limit):
                yield pa.record_batch(func(batch[row_slice]))

    ship_package(df.sparkSession)
    return df.mapInArrow(process_batches, schema)
