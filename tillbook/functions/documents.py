"""Null-safe field accessors for invoices, bills and catalog items. Missing data never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    get,
    isnull,
    lit,
    size,
    try_element_at,
    when,
)

from tillbook.functions.parsing import parse_as_type
from tillbook.schemas import AMOUNT, DATE, LINE

# Retailer-specific conventions: the placeholder for sales without a seller, the supplier document
# type that denotes a purchase, and the custom fields that hold an item's family and supplier.
NO_SELLER_LABEL = "No se ha registrado un vendedor"
BILL_TYPE = "bill"
FAMILY_FIELD_POSITION = 1
SUPPLIER_FIELD_ID = "7"


def seller_name() -> Column:
    """Return the seller's name, or ``NO_SELLER_LABEL`` if there is no seller. A null name stays null."""
    return when(isnull("seller"), NO_SELLER_LABEL).otherwise(col("seller.name"))


def project_line_items() -> Column:
    """Project the invoice's line items to name, price, quantity and total.

    ``arrays_zip`` allows nested schema pruning in Parquet scans; ``transform`` would read all fields.
    """
    return arrays_zip(*(f"items.{field}" for field in LINE.names))


def line_count(lines_col: str) -> Column:
    """Count the line items in ``lines_col``, or return 0 if it is null. Reads only one nested field."""
    return coalesce(array_size(f"{lines_col}.quantity"), lit(0))


def is_bill() -> Column:
    """Return whether a supplier document is a purchase. Never null."""
    return col("type").eqNullSafe(BILL_TYPE)


def stock_on_hand() -> Column:
    """Return the item's available quantity, or null if its inventory isn't tracked."""
    return parse_as_type(_inventory_value("availableQuantity"), AMOUNT)


def opening_stock() -> Column:
    """Return the item's quantity on the date inventory tracking started."""
    return parse_as_type(_inventory_value("initialQuantity"), AMOUNT)


def stock_start_date() -> Column:
    """Return the date inventory tracking started for the item."""
    return parse_as_type(_inventory_value("initialQuantityDate"), DATE)


def custom_field_at(index: int) -> Column:
    """Return the value of the item's custom field at a zero-based index."""
    return get("customFields.value", index)


def custom_field_by_id(field_id: str) -> Column:
    """Return the value of the item's first custom field with the given id."""
    return get(F.filter("customFields", lambda field: field["id"] == field_id), 0)[
        "value"
    ]


def _inventory_value(key: str) -> Column:
    # The API returns a single-key inventory map for items whose stock isn't tracked.
    return when(size("inventory") != 1, try_element_at("inventory", lit(key)))
