"""Schema definitions for the raw sales extract, the change feed and the star schema."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

_BIGINT = LongType()
_INT = IntegerType()
_DATE = DateType()
_TEXT = StringType()

# Extract columns in file order: (name, data type, CSV header, mart column name).
# PII and payment columns have no mart name because they are never stored.
_COLUMN_SPECS = (
    ("order_id", _BIGINT, "order_id", "Order_Id"),
    ("ref_num", _BIGINT, "ref_num", "Ref_Num"),
    ("order_date", _DATE, "order_date", "Order_Date"),
    ("status", _TEXT, "status", "Status"),
    ("year", _INT, "year", "Year"),
    ("month", _INT, "month", "Month"),
    ("item_id", _BIGINT, "item_id", "Item_Id"),
    ("sku", _TEXT, "sku", "Item_Name"),
    ("category", _TEXT, "category", "Category"),
    ("cust_id", _BIGINT, "cust_id", "Cust_Id"),
    ("user_name", _TEXT, "User Name", "User_Name"),
    ("gender", _TEXT, "Gender", "Gender"),
    ("state", _TEXT, "State", "State"),
    ("county", _TEXT, "County", "County"),
    ("city", _TEXT, "City", "City"),
    ("place_name", _TEXT, "Place Name", "Place_Name"),
    ("zip", _TEXT, "Zip", "Zip"),
    ("region", _TEXT, "Region", "Region"),
    ("age", _INT, "age", "Age"),
    ("discount_amount", MONEY, "discount_amount", "Discount_Amount"),
    ("price", MONEY, "price", "Price"),
    ("qty_ordered", _INT, "qty_ordered", "Qty_Ordered"),
    ("total", MONEY, "total", "Total"),
    ("value", MONEY, "value", "Value"),
    ("discount_percent", DecimalType(5, 2), "Discount_Percent", "Discount_Percent"),
    ("payment_method", _TEXT, "payment_method", None),
    ("bi_st", _TEXT, "bi_st", None),
    ("name_prefix", _TEXT, "Name Prefix", None),
    ("first_name", _TEXT, "First Name", None),
    ("middle_initial", _TEXT, "Middle Initial", None),
    ("last_name", _TEXT, "Last Name", None),
    ("full_name", _TEXT, "full_name", None),
    ("e_mail", _TEXT, "E Mail", None),
    ("phone_no", _TEXT, "Phone_No", None),
    ("ssn", _TEXT, "SSN", None),
    ("customer_since", _TEXT, "Customer Since", None),
)

EXPORT_SCHEMA = StructType(
    [StructField(name, dtype) for name, dtype, _, _ in _COLUMN_SPECS]
)
CSV_HEADER = tuple(header for _, _, header, _ in _COLUMN_SPECS)
NAMES_BY_HEADER = {header: name for name, _, header, _ in _COLUMN_SPECS}
PERSONAL_COLUMNS = tuple(
    name for name, _, _, mart_name in _COLUMN_SPECS if not mart_name
)
MART_NAMES = {name: mart_name for name, _, _, mart_name in _COLUMN_SPECS if mart_name}
EXPORT_NAMES = {mart_name: name for name, mart_name in MART_NAMES.items()}
MART_SCHEMA = StructType(
    [StructField(col, dtype) for _, dtype, _, col in _COLUMN_SPECS if col]
)
MART_COLUMNS = tuple(MART_SCHEMA.names)

FEED_SCHEMA = StructType(
    [
        StructField("change_id", _BIGINT),
        StructField("changed_at", TimestampType()),
        StructField("batch_date", _DATE),
        *EXPORT_SCHEMA.fields,
    ]
)
# LINE_KEY identifies an order line in the feed. Sorting by CHANGE_ORDER orders a line's changes
# from oldest to newest.
LINE_KEY = ("Order_Id", "Item_Id")
CHANGE_ORDER = ("changed_at", "change_id")

LOAD_DATE = "LOAD_DATE"
CREATED_DATE = "TGT_CREATED_DATE"
MODIFIED_DATE = "TGT_MODIFIED_DATE"
AUDIT_COLUMNS = (LOAD_DATE, CREATED_DATE, MODIFIED_DATE)


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension with one row per distinct natural key.

    Surrogate keys in `id_column` are assigned in ascending `numbered_by` order. `business_id` is
    the source system's ID column; one ID can map to several rows when other attributes change.
    """

    name: str
    natural_key: tuple[str, ...]
    id_column: str
    numbered_by: str
    business_id: str

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.natural_key, *AUDIT_COLUMNS, self.id_column)

    @property
    def numbering_order(self) -> tuple[str, ...]:
        """Sort order for deterministic IDs: `numbered_by`, then the rest of the natural key."""
        return (
            self.numbered_by,
            *(c for c in self.natural_key if c != self.numbered_by),
        )


ORDERS = Dimension(
    "orders",
    natural_key=("Order_Id", "Ref_Num", "Order_Date", "Status", "Year", "Month"),
    id_column="Purchase_Id",
    numbered_by="Order_Date",
    business_id="Order_Id",
)
ITEMS = Dimension(
    "items",
    natural_key=("Item_Id", "Item_Name", "Category"),
    id_column="Product_Id",
    numbered_by="Item_Id",
    business_id="Item_Id",
)
CUSTOMERS = Dimension(
    "customers",
    natural_key=("Cust_Id", "User_Name", "Gender"),
    id_column="User_Id",
    numbered_by="Cust_Id",
    business_id="Cust_Id",
)
ADDRESS = Dimension(
    "address",
    natural_key=("State", "County", "City", "Place_Name", "Zip"),
    id_column="Add_Id",
    numbered_by="State",
    business_id="Zip",
)
REGION = Dimension(
    "region",
    natural_key=("Region",),
    id_column="Region_Id",
    numbered_by="Region",
    business_id="Region",
)
DIMENSIONS = (ORDERS, ITEMS, CUSTOMERS, ADDRESS, REGION)

DIMENSION_COLUMNS = tuple(column for d in DIMENSIONS for column in d.natural_key)
MEASURES = tuple(column for column in MART_COLUMNS if column not in DIMENSION_COLUMNS)
SALES_ID = "Sales_ID"
FACT_IDS = (SALES_ID, *(d.id_column for d in DIMENSIONS))
FACT_COLUMNS = (*FACT_IDS, *MEASURES)

SOURCE = "source_sales"
STAGING = "staging_sales"
FACT = "fact_sales"
REPORT = "report_sales"
DIMENSION_TABLES = tuple(d.table for d in DIMENSIONS)
MART_TABLES = (SOURCE, STAGING, *DIMENSION_TABLES, FACT, REPORT)

# Control tables that track the Sales_ID range assigned to each appended extract, and which extracts
# were loaded into the source table. An extract is identified by a digest of its rows.
LEDGER = "load_ledger"
APPENDED = "appended_extracts"
LEDGER_SCHEMA = (
    StructType()
    .add("digest", _TEXT)
    .add("first_sales_id", _BIGINT)
    .add("last_sales_id", _BIGINT)
)

_TYPES = {
    **{field.name: field.dataType for field in (*MART_SCHEMA, *FEED_SCHEMA)},
    **dict.fromkeys(FACT_IDS, _BIGINT),
    **dict.fromkeys(AUDIT_COLUMNS, _DATE),
}


def get_schema(columns: Iterable[str]) -> StructType:
    """Return the schema for the given mart or feed columns."""
    return StructType([StructField(column, _TYPES[column]) for column in columns])
