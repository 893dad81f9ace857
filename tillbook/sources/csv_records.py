"""Read and parse CSV data that may contain malformed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_csv,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StructType

from tillbook.functions.parsing import to_string_schema, parse_as_type
from tillbook.schemas import AMOUNT, TEXT, build_struct
from tillbook.storage.formats import CSV_FIELD_WRITE_OPTIONS, CSV_QUOTE_OPTIONS

# A valid field is either fully quoted or doesn't start with a quote. Possessive quantifiers keep
# matching linear in time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FLOAT_TOLERANCE = 1e-13
_CORRUPT_RECORD_COL = "_misfit"
_CSV_PARSE_OPTIONS = {
    **CSV_QUOTE_OPTIONS,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
}


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV records as strings, with a monotonically increasing ``record_no``.

    Any line ending is accepted. A record may span lines, so the files are split by the CSV reader
    rather than by line.
    """
    reader = spark.read.options(
        **_CSV_PARSE_OPTIONS, multiLine=True, recursiveFileLookup=True
    )
    serialized = to_csv(struct(*schema.names), CSV_FIELD_WRITE_OPTIONS)
    return reader.csv(path, _build_raw_schema(schema)).select(
        monotonically_increasing_id().alias("record_no"),
        coalesce(
            regexp_replace(_CORRUPT_RECORD_COL, r"[\r\n]+\z", ""), serialized
        ).alias("record"),
    )


def parse_records(
    records_df: DataFrame, schema: StructType, allow_rounding: bool = False
) -> DataFrame:
    """Parse each CSV ``record`` into the typed columns of ``schema`` and add a rejection ``reason``.

    ``reason`` is null for a valid record, otherwise ``broken quoting``, ``wrong number of fields``
    or ``unreadable <field>``. Empty records and header rows are dropped wherever they appear. Only
    an empty field is read as null, and only if the column is nullable; ``NA`` is a valid name.

    Unless ``allow_rounding`` is set, an amount is unreadable if casting it to the column type loses
    more precision than the floating-point tolerance.
    """
    raw_schema = _build_raw_schema(schema)
    # Wrapping in explode() stops the optimizer from repeating the parse in every downstream filter.
    fields = explode(
        array(from_csv("record", raw_schema.simpleString(), _CSV_PARSE_OPTIONS))
    )
    parsed_df = records_df.filter(col("record") != "").withColumn("fields", fields)

    raw_cols = {name: col("fields")[name] for name in raw_schema.names}
    typed_cols = {
        field.name: parse_as_type(raw_cols[field.name], field.dataType)
        for field in schema
    }
    reason = when(~col("record").rlike(_VALID_QUOTING_PATTERN), "broken quoting").when(
        raw_cols[_CORRUPT_RECORD_COL].isNotNull(), "wrong number of fields"
    )
    for name in schema.names:
        is_invalid = isnull(name) & (
            raw_cols[name].isNotNull() | (not schema[name].nullable)
        )
        if schema[name].dataType == AMOUNT and not allow_rounding:
            rounding_error = F.abs(raw_cols[name].try_cast("double") - col(name))
            is_invalid |= rounding_error > _FLOAT_TOLERANCE * greatest(
                F.abs(name), lit(1_000)
            )
        reason = reason.when(is_invalid, f"unreadable {name}")
    is_header = array(*raw_cols.values()).eqNullSafe(lit([*schema.names, None]))
    return (
        parsed_df.filter(~is_header)
        .withColumns(typed_cols)
        .withColumn("reason", reason)
        .drop("fields")
    )


def _build_raw_schema(schema: StructType) -> StructType:
    return build_struct(to_string_schema(schema), **{_CORRUPT_RECORD_COL: TEXT})
