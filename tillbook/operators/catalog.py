"""Product catalog operators: item attributes, the costed catalog and change detection."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from tillbook.functions.documents import (
    FAMILY_FIELD_POSITION,
    custom_field_at,
    stock_on_hand,
    stock_start_date,
)
from tillbook.operators.costing import compute_product_costs
from tillbook.operators.rows import filter_not_null
from tillbook.schemas import AMOUNT, ITEM_ATTRIBUTES

# The family and start date under which the shop lists its services.
SERVICE_FAMILY = "SERVICIOS"
SERVICE_START_DATE = date(2023, 1, 2)


def extract_item_attributes(items: DataFrame) -> DataFrame:
    """Return each item's id, name, stock on hand (``cantidad_x``), family and stock start date."""
    return items.select(
        "id",
        col("name").alias("nombre"),
        stock_on_hand().alias("cantidad_x"),
        custom_field_at(FAMILY_FIELD_POSITION).alias("familia"),
        stock_start_date().alias("fecha_inicial"),
    )


def build_costed_catalog(items: DataFrame, cost_state: DataFrame) -> DataFrame:
    """Join items that have a dated purchase to their costs, given a ``build_cost_state`` result.

    Items that share a name are not deduplicated.
    """
    costs = filter_not_null(compute_product_costs(cost_state), "fecha_ult_compra").drop(
        "cantidad", "total"
    )
    return extract_item_attributes(items).drop("id").join(costs, "nombre")


def append_services(catalog: DataFrame, services: DataFrame) -> DataFrame:
    """Append a row with zero stock and cost to the costed catalog for each service."""
    service_rows = services.select(
        "nombre",
        "proveedor",
        lit(0).cast(AMOUNT).alias("cantidad_x"),
        lit(SERVICE_FAMILY).alias("familia"),
        lit(SERVICE_START_DATE).alias("fecha_inicial"),
        lit(0).alias("promedio"),
    )
    return catalog.unionByName(service_rows, allowMissingColumns=True)


def diff_catalog(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compare two ``extract_item_attributes`` results, returning each id's latest values.

    The ``change`` column is ``added``, ``unlisted``, ``updated`` or ``same``.
    """
    old = stored.select("id", struct(*ITEM_ATTRIBUTES.names).alias("old"))
    new = incoming.select("id", struct(*ITEM_ATTRIBUTES.names).alias("new"))
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "unlisted")
        .when(col("old") == col("new"), "same")
        .otherwise("updated")
    )
    return (
        old.join(new, "id", "full")
        .select(coalesce("new", "old").alias("item"), change_type.alias("change"))
        .select("item.*", "change")
    )
