"""Column groups and declared schemas that the layers share."""

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The header that a landing file is expected to carry, in file order.
LANDING_HEADERS = (
    "Row ID",
    "Order ID",
    "Order Date",
    "Ship Date",
    "Ship Mode",
    "Customer ID",
    "Customer Name",
    "Segment",
    "Country",
    "City",
    "Postal Code",
    "Product ID",
    "Category",
    "Product Name",
    "Sales Amount",
)

# Where the stricter naming rule puts an underscore.
WORD_BOUNDARY_PATTERN = "(?<=[a-z])(?=[A-Z])|[^A-Za-z0-9]+"


def plain_name(header: str) -> str:
    """The column name of a header: lower case, with underscores for spaces."""
    return header.lower().replace(" ", "_")


def snake_name(header: str) -> str:
    """The stricter name: ASCII words, split at case changes too, joined by single underscores."""
    return re.sub(WORD_BOUNDARY_PATTERN, "_", header).strip("_").lower()


def quoted(name: str) -> str:
    """The name as an identifier, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


NAMING_RULES = {"plain": plain_name, "snake": snake_name}

LANDING_COLUMNS = tuple(plain_name(header) for header in LANDING_HEADERS)
DATE_COLUMNS = ("order_date", "ship_date")

SHIPPING_COLUMNS = ("ship_date", "ship_mode", "city")
ORDER_VALUE_COLUMNS = ("order_date", *SHIPPING_COLUMNS)
VALIDITY_COLUMNS = ("is_current", "start_date", "end_date")
VERSION_COLUMNS = ("order_id", *ORDER_VALUE_COLUMNS, *VALIDITY_COLUMNS)

CUSTOMER_DETAIL_COLUMNS = ("customer_name", "segment", "country")
CUSTOMER_GROUP_COLUMNS = ("customer_id", *CUSTOMER_DETAIL_COLUMNS)
COUNTED_COLUMNS = (*CUSTOMER_GROUP_COLUMNS, "order_id", "order_date")

AUDIT_COLUMNS = ("file_path", "execution_datetime")

# Of two messages about the same thing, the one that is greater in these columns is the later edit.
UPDATE_SORT_COLUMNS = ("changed_at", "update_id")

# A column has one type wherever it occurs; those not listed are text.
_COLUMN_TYPES: dict[str, DataType] = {
    "row_id": LongType(),
    "sales_amount": DoubleType(),
    "is_current": BooleanType(),
    "start_date": TimestampType(),
    "end_date": TimestampType(),
    "execution_datetime": TimestampType(),
    "extract_date": DateType(),
    "export_date": DateType(),
    "form_id": LongType(),
    "update_id": LongType(),
    "changed_at": TimestampType(),
    "delivered_at": TimestampType(),
    "line_no": LongType(),
    "arrived_at": TimestampType(),
}


def _build_schema(*names: str, **types: DataType) -> StructType:
    known = _COLUMN_TYPES | types
    return StructType(
        [StructField(name, known.get(name, StringType())) for name in names]
    )


LANDING_SCHEMA = _build_schema(*LANDING_COLUMNS)
ARCHIVE_SCHEMA = _build_schema("file_name", "line_no", "arrived_at", "line_text")
EXPORT_ARCHIVE_SCHEMA = _build_schema(
    "export_date", "file_name", "line_no", "line_text"
)
FORM_SCHEMA = _build_schema(
    "form_id", "customer_id", "customer_name", "country", "city", "postal_code"
)
BRONZE_SCHEMA = _build_schema(*LANDING_COLUMNS, *AUDIT_COLUMNS)
LOADED_SCHEMA = _build_schema(*LANDING_COLUMNS, "source_file", "execution_datetime")
UPDATE_SCHEMA = _build_schema(
    "update_id", "changed_at", "delivered_at", *LANDING_COLUMNS
)
EXTRACT_SCHEMA = _build_schema(
    "extract_date",
    "order_id",
    *DATE_COLUMNS,
    "ship_mode",
    *CUSTOMER_GROUP_COLUMNS,
    "city"
)
HISTORY_SCHEMA = _build_schema(
    *VERSION_COLUMNS, *AUDIT_COLUMNS, order_date=DateType(), ship_date=DateType()
)
