"""Read the source tables in a data directory.

Each table is read from a Parquet file or directory named ``NAME.parquet``, unless the jobs maintain
it as a stored table in the same directory. Reports can therefore read directly from the jobs'
output directory.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from tillbook.schemas import SOURCE_TABLES
from tillbook.session import allow_duplicate_json_keys
from tillbook.storage.formats import UNORDERED_LAYOUT, FileLayout
from tillbook.storage.table import StoredTable

_RESPONSE_TABLES = {"api_pages", "sync_responses"}
_STORED_TABLE_NAMES = {
    "sales_history": "sales_lines",
    "purchase_history": "purchase_lines",
}
# Sales and items are upserted by id; purchases by id and by period.
_LAYOUTS = {
    "sales_history": FileLayout(("id", "line_no")),
    "purchase_history": FileLayout(("bill_id", "line_no", "id"), months_of="fecha"),
    "catalog_items": FileLayout(("id",)),
}


def open_stored_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    seed_df: DataFrame | None = None,
    schema: StructType | None = None,
) -> StoredTable:
    """Open a source table as a ``StoredTable``, initializing it from ``seed_df`` if it doesn't exist.

    A seed that is already range-partitioned by id is written without a shuffle. A wider ``schema``
    stores extra columns in the same files without exposing them to other jobs.
    """
    if name in _RESPONSE_TABLES:
        allow_duplicate_json_keys(spark)
    path = f"{data_dir}/{_STORED_TABLE_NAMES.get(name, name)}"
    layout = _LAYOUTS.get(name, UNORDERED_LAYOUT)
    schema = schema or SOURCE_TABLES[name]
    table = StoredTable(spark, path, schema, layout=layout)
    if seed_df is not None and not table.exists:
        table.append(seed_df, in_ranges=layout.is_met_by(seed_df))
    return table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    table = open_stored_table(spark, data_dir, name)
    if table.exists:
        return table.read()
    return spark.read.schema(SOURCE_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_validated_table(
    spark: SparkSession, data_dir: str, name: str, after_version: int | None = None
) -> DataFrame:
    """Read a source table, failing fast if its files don't match the declared schema.

    Without validation, a missing column would be read as nulls and a type mismatch would only fail
    later. If a stored table has had only appends since ``after_version``, older files are skipped.
    """
    table = open_stored_table(spark, data_dir, name)
    paths = table.folders_since(after_version)
    df = table.appended_since(after_version)
    if paths is None:
        paths = [table.path if table.exists else f"{data_dir}/{name}.parquet"]
        df = read_table(spark, data_dir, name)
    if paths:
        actual_schema = spark.read.parquet(
            *paths, mergeSchema=True, recursiveFileLookup=True
        ).schema
        if mismatches := list(_find_schema_mismatches(name, df.schema, actual_schema)):
            raise ValueError("; ".join(mismatches))
    return df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a source table as a file stream, oldest file first, including files that arrive later."""
    reader = spark.readStream.schema(SOURCE_TABLES[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = open_stored_table(spark, data_dir, name)
    # The braces turn the path into a glob, because a file stream rejects a path to a single file.
    path_glob = (
        f"{table.path}/version=*" if table.exists else f"{data_dir}/{{{name}}}.parquet"
    )
    return reader.parquet(path_glob)


def _find_schema_mismatches(
    path: str, expected: DataType, actual: DataType
) -> Iterator[str]:
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            if field.name in actual.names:
                name = field.name
                yield from _find_schema_mismatches(
                    f"{path}.{name}", field.dataType, actual[name].dataType
                )
            else:
                yield f"{path} lacks {field.name}"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_schema_mismatches(
            path, expected.elementType, actual.elementType
        )
    elif expected.simpleString() != actual.simpleString():
        yield f"{path} is {actual.simpleString()}, not {expected.simpleString()}"
