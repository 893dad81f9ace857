"""Column expressions for normalizing and tokenizing product names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_union,
    lit,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
)

from tillbook.schemas import TEXT


def normalize_name(name: Column | str) -> Column:
    """Normalize a name to Unicode NFC and upper case, collapsing and trimming whitespace.

    Spark has no built-in Unicode normalization, so that step runs in a pandas UDF. Apply this to
    distinct names rather than to every line item.
    """

    @pandas_udf(TEXT)
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return trim(regexp_replace(upper(normalize_nfc(name)), r"[ \t\r\n]+", " "))


def terms(name: Column | str) -> Column:
    """Return the distinct word unigrams and bigrams of the name, in upper case."""
    normalized = regexp_replace(upper(name), r"[\s,]+", " ")
    unigrams = regexp_extract_all(normalized, lit(r"(\S+)"))
    bigrams = regexp_extract_all(normalized, lit(r"(?<!\S)(?=(\S+ \S+))"))
    return array_union(unigrams, bigrams)
