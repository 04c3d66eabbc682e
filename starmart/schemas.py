"""Fixed schemas of the warehouse tables and of landed order lines.

Money is ``decimal(18,4)`` in facts and ``decimal(18,2)`` for list prices;
ids of customers, products and sales are strings, store ids are bigints and
calendar keys are ``yyyymmdd`` integers.
"""

from __future__ import annotations

from pyspark.sql import types as T

LANDED_LINE_COLUMNS = [
    "order_id", "order_date", "customer_id", "customer_name", "product_id",
    "product_name", "category", "sub_category", "quantity", "sales", "region",
]
"""Business columns of a landed order line, all raw file text."""

LANDED_LINES = (
    "order_id string, order_date string, customer_id string, customer_name string, "
    "product_id string, product_name string, category string, sub_category string, "
    "quantity string, sales string, region string, source_file string, "
    "source_line bigint, loaded_at timestamp_ntz"
)

DIM_CUSTOMER = (
    "customer_id string, customer_name string, customer_address string, "
    "customer_email string, customer_phone string"
)
DIM_PRODUCT = (
    "product_id string, product_name string, product_category string, "
    "product_subcategory string, product_price decimal(18,2), product_description string"
)
DIM_STORE = "store_id bigint, store_name string, store_location string"
DIM_TIME = (
    "time_id int, cal_date date, year int, quarter int, month int, day int, "
    "day_of_week int, day_name string, is_weekend boolean"
)
FACT_SALES = (
    "sale_id string, product_id string, store_id bigint, customer_id string, "
    "time_id int, quantity_sold int, total_sale_amount decimal(18,4)"
)
FACT_INVENTORY = (
    "inventory_id bigint, product_id string, store_id bigint, stock_level int, "
    "last_updated date"
)
ORDER_FILES = "file_path string, content string, landed_at timestamp_ntz"
ORDER_LINES_REJECTED = (
    "source_file string, source_line bigint, loaded_at timestamp_ntz, order_id string, order_date string, reason string"
)
LOAD_LEDGER = "source_file string, loaded_at timestamp_ntz, run_id string"

TABLES = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_store": DIM_STORE,
    "dim_time": DIM_TIME,
    "fact_sales": FACT_SALES,
    "fact_inventory": FACT_INVENTORY,
    "order_lines": LANDED_LINES,
    "order_files": ORDER_FILES,
    "order_lines_rejected": ORDER_LINES_REJECTED,
    "load_ledger": LOAD_LEDGER,
}


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(18,4)": T.DecimalType(18, 4),
    "decimal(18,2)": T.DecimalType(18, 2),
    "decimal(28,4)": T.DecimalType(28, 4),
    "decimal(38,2)": T.DecimalType(38, 2),
}


def struct_type(ddl: str) -> T.StructType:
    """The ``StructType`` of a flat column list such as ``"a string, b int"``.

    Only the column types used by the warehouse tables are known; this needs
    no running session, unlike Spark's own DDL reader.
    """
    fields = []
    for part in ddl.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name.strip()], True))
    return T.StructType(fields)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in struct_type(ddl).fields]


def conform(df, ddl: str):
    """Select and cast ``df``'s columns to the given schema, by name."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct_type(ddl).fields])
