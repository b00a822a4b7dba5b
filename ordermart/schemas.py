"""Table schemas shared by readers, writers and catalog DDL."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)
MONEY_GRAND_TOTAL = DecimalType(30, 2)


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# The five operational tables, in the column order of their exports. "lenght" is how the source
# system spells it.
CUSTOMERS = schema(
    customer_id=STRING,
    customer_unique_id=STRING,
    customer_zip_code_prefix=INT,
    customer_city=STRING,
    customer_state=STRING,
)
PRODUCTS = schema(
    product_id=STRING,
    product_category_name=STRING,
    product_name_lenght=INT,
    product_description_lenght=INT,
    product_photos_qty=INT,
    product_weight_g=INT,
    product_length_cm=INT,
    product_height_cm=INT,
    product_width_cm=INT,
)
ORDERS = schema(
    order_id=STRING,
    customer_id=STRING,
    order_status=STRING,
    order_purchase_timestamp=TIMESTAMP_NTZ,
    order_approved_at=TIMESTAMP_NTZ,
    order_delivered_carrier_date=TIMESTAMP_NTZ,
    order_delivered_customer_date=TIMESTAMP_NTZ,
    order_estimated_delivery_date=TIMESTAMP_NTZ,
)
ORDER_ITEMS = schema(
    order_id=STRING,
    order_item_id=INT,
    product_id=STRING,
    seller_id=STRING,
    shipping_limit_date=TIMESTAMP_NTZ,
    price=MONEY,
    freight_value=MONEY,
)
ORDER_PAYMENTS = schema(
    order_id=STRING,
    payment_sequential=INT,
    payment_type=STRING,
    payment_installments=INT,
    payment_value=MONEY,
)
SOURCE_TABLES = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
}

# Expected primary key of each operational table. File exports do not enforce these keys.
SOURCE_KEYS = {
    "customers": ["customer_id"],
    "products": ["product_id"],
    "orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
}

# Change data capture (CDC) feed: each row is the full order record after the change.
ORDER_UPDATES = schema(
    schema(update_id=LONG, changed_at=TIMESTAMP_NTZ, received_at=TIMESTAMP_NTZ), ORDERS
)

# Raw CSV exports, one row per line. Line 1 of each file is the header.
CSV_LINES = schema(
    file_name=STRING, line_no=LONG, source_table=STRING, line_text=STRING
)

# The prices at which each product sold on each day.
PRICE_HISTORY = schema(product_id=STRING, price_date=DATE, price=MONEY)

# The star schema.
DIM_PRODUCT = schema(
    product_key=LONG,
    product_id=STRING,
    product_category_name=STRING,
    product_weight_g=INT,
    product_length_cm=INT,
    product_height_cm=INT,
    product_width_cm=INT,
    product_price=DOUBLE,
    dw_start_date=DATE,
    dw_end_date=DATE,
)
DIM_CUSTOMER = schema(
    cust_key=INT,
    customer_unique_id=STRING,
    customer_city=STRING,
    customer_state=STRING,
    recency=INT,
    frequency=LONG,
    monetary=DOUBLE,
    recency_score=INT,
    frequency_score=INT,
    monetary_score=INT,
    rfm_score=STRING,
    segment=STRING,
)
DIM_DATE = schema(
    date_key=INT, full_date=DATE, year=INT, quarter=INT, month=INT, day=INT
)
FACT_SALES = schema(
    sales_key=LONG,
    order_id=STRING,
    cust_key=INT,
    product_key=LONG,
    order_purchase_date_key=INT,
    order_status=STRING,
    price=DOUBLE,
    freight_value=DOUBLE,
    payment_value=DOUBLE,
    payment_type=STRING,
    order_year=INT,
    order_month=INT,
)
FACT_PARTITION_COLUMNS = ("order_year", "order_month")

# Clean order items with their order's purchase date, year and month.
MONTHLY_SALES = schema(
    order_id=STRING,
    order_item_id=INT,
    product_id=STRING,
    price=MONEY,
    freight_value=MONEY,
    purchase_date=DATE,
    order_year=INT,
    order_month=INT,
)
