"""Schemas for the ingested documents and the stored line-item tables.

The line-item tables keep the Spanish column names that the shop's other tools read: ``fecha`` date,
``hora`` time, ``nombre`` product name, ``precio`` price, ``cantidad`` quantity, ``cliente`` client,
``totalFact`` document total, ``metodo`` payment method, ``vendedor`` seller and ``proveedor``
supplier.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT = DecimalType(18, 4)
SUMMED_AMOUNT = DecimalType(38, 4)
DATE = DateType()
INT = IntegerType()
LONG = LongType()
LOCAL_TIMESTAMP = TimestampNTZType()
TEXT = StringType()


def build_struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``bases``, followed by the given nullable fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


PARTY = build_struct(name=TEXT)
LINE = build_struct(name=TEXT, price=AMOUNT, quantity=AMOUNT, total=AMOUNT)
BILL_LINE = build_struct(build_struct(id=TEXT), LINE)
INVOICE_LINE = build_struct(
    BILL_LINE,
    description=TEXT,
    discount=TEXT,
    productKey=TEXT,
    unit=TEXT,
    tax=TEXT,
    reference=TEXT,
)
_INVOICE_HEADER = build_struct(
    id=LONG,
    date=DATE,
    datetime=LOCAL_TIMESTAMP,
    client=PARTY,
    seller=PARTY,
    totalPaid=AMOUNT,
    paymentMethod=TEXT,
)

# The subset of each document's fields that the load jobs parse from an API page.
INVOICE = build_struct(_INVOICE_HEADER, items=ArrayType(LINE))
BILL = build_struct(
    id=LONG,
    date=DATE,
    type=TEXT,
    total=AMOUNT,
    provider=PARTY,
    purchases=build_struct(items=ArrayType(BILL_LINE)),
)
CATALOG_ITEM = build_struct(
    id=LONG,
    name=TEXT,
    inventory=MapType(TEXT, TEXT),
    customFields=ArrayType(build_struct(id=TEXT, value=TEXT)),
)
DOCUMENT_SCHEMAS = {"invoices": INVOICE, "bills": BILL, "items": CATALOG_ITEM}

# Documents before deduplication: one row for each time a document was fetched.
FETCHED_INVOICE = build_struct(
    _INVOICE_HEADER,
    items=ArrayType(INVOICE_LINE),
    total=AMOUNT,
    subtotal=AMOUNT,
    discount=AMOUNT,
    tax=AMOUNT,
    balance=AMOUNT,
    dueDate=DATE,
    status=TEXT,
    term=TEXT,
    paymentForm=TEXT,
    observations=TEXT,
    payments=TEXT,
    barCodeContent=TEXT,
    numberTemplate=TEXT,
    stamp=TEXT,
    warehouse=TEXT,
    anotation=TEXT,
    termsConditions=TEXT,
    priceList=TEXT,
    costCenter=TEXT,
    type=TEXT,
    decimalPrecision=TEXT,
    operationType=TEXT,
    printingTemplate=TEXT,
    fetched_at=LOCAL_TIMESTAMP,
)
FETCHED_BILL = build_struct(BILL, fetched_at=LOCAL_TIMESTAMP)

LANDED_RESPONSE = build_struct(
    response_id=LONG,
    run_id=LONG,
    resource=TEXT,
    kind=TEXT,
    start=LONG,
    fetched_at=LOCAL_TIMESTAMP,
    status=INT,
    body=TEXT,
)
# A sync paginates through a collection again if it changed mid-pass. ``pass_no`` starts at 1.
SYNC_RESPONSE = build_struct(LANDED_RESPONSE, pass_no=INT)

# The CSV schemas, and the stored line-item schemas that extend them with key columns.
SALES_CSV = build_struct(
    id=LONG,
    fecha=DATE,
    hora=LOCAL_TIMESTAMP,
    nombre=TEXT,
    precio=AMOUNT,
    cantidad=AMOUNT,
    total=AMOUNT,
    cliente=TEXT,
    totalFact=AMOUNT,
    metodo=TEXT,
    vendedor=TEXT,
)
PURCHASE_CSV = build_struct(
    id=LONG,
    fecha=DATE,
    nombre=TEXT,
    cantidad=AMOUNT,
    precio=AMOUNT,
    total=AMOUNT,
    totalFact=AMOUNT,
    proveedor=TEXT,
)
SALES_LINE = build_struct(SALES_CSV, line_no=INT)
PURCHASE_LINE = build_struct(PURCHASE_CSV, bill_id=LONG, line_no=INT)

CSV_RECORD = build_struct(record_no=LONG, record=TEXT)
ITEM_ATTRIBUTES = build_struct(
    id=LONG, nombre=TEXT, cantidad_x=AMOUNT, familia=TEXT, fecha_inicial=DATE
)

SOURCE_TABLES = {
    "api_pages": LANDED_RESPONSE,
    "sync_responses": SYNC_RESPONSE,
    "invoices": FETCHED_INVOICE,
    "bills": FETCHED_BILL,
    "catalog_items": CATALOG_ITEM,
    "sales_history": SALES_LINE,
    "purchase_history": PURCHASE_LINE,
    "purchase_csv": CSV_RECORD,
    "sales_csv": CSV_RECORD,
    "service_products": build_struct(nombre=TEXT, proveedor=TEXT),
}
