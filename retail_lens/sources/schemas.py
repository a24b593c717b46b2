"""Declared schemas of the warehouse tables the reports read.

Every input is a flat table of nullable columns.  Money is ``decimal(18,2)``
in USD, currency rates ``decimal(18,6)``; timestamps have no zone and hold UTC,
except ``line_attrs.refund_date_pst`` which holds Pacific local time.

``REQUIRED`` lists the columns each table promises never to leave empty; the
input check counts rows that break the promise and sets them aside.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(18, 6)
LONG = LongType()
INT = IntegerType()
STR = StringType()
DATE = DateType()
TS = TimestampNTZType()
BOOL = BooleanType()


def _struct(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, StructType] = {
    "order_headers": _struct(
        ("order_id", LONG),
        ("customer_id", LONG),
        ("location_id", LONG),
        ("created_at", TS),
        ("cancelled_at", TS),
        ("platform_adj", STR),
        ("billing_city", STR),
        ("billing_country", STR),
        ("billing_zip", STR),
        ("destination_city", STR),
        ("destination_country", STR),
        ("destination_zip", STR),
        ("updated_at", TS),
    ),
    "line_attrs": _struct(
        ("order_id", LONG),
        ("line_items_id", LONG),
        ("order_date", DATE),
        ("order_processed_date_pst", DATE),
        ("refund_date_pst", TS),
        ("gift_card", BOOL),
        ("is_item_gwp_adj", BOOL),
        ("is_lion_discount_applied", BOOL),
        ("product_title", STR),
        ("digital_vs_retail", STR),
    ),
    "line_facts": _struct(
        ("order_id", LONG),
        ("line_items_id", LONG),
        ("order_quantity", LONG),
        ("gross_sales_usd", MONEY),
        ("total_discounts_usd", MONEY),
        ("line_item_duties_usd", MONEY),
        ("net_sales_usd", MONEY),
        ("subtotal_ordered_usd", MONEY),
        ("subtotal_refunded_usd", MONEY),
        ("is_item_gwp_adj", BOOL),
        ("is_lion_discount_applied", BOOL),
        ("rate", RATE),
    ),
    "refund_lines": _struct(
        ("order_id", LONG),
        ("refund_line_item_id", LONG),
        ("refund_id", LONG),
        ("location_id", LONG),
        ("latest_refund_line_item_id", INT),
        ("agg_subtotal", MONEY),
        ("refunded_at", TS),
    ),
    "omni_lines": _struct(
        ("order_id", LONG),
        ("line_items_id", LONG),
        ("customer_id", LONG),
        ("location_id", LONG),
        ("order_date", DATE),
        ("fiscal_year", INT),
        ("fiscal_week", INT),
        ("digital_vs_retail", STR),
        ("is_domestic", BOOL),
        ("gross_sales_usd", MONEY),
        ("line_item_duties_usd", MONEY),
        ("total_discounts_usd", MONEY),
        ("loaded_at", TS),
    ),
    "locations": _struct(
        ("location_id", LONG),
        ("name", STR),
        ("location_type", STR),
        ("city", STR),
        ("region", STR),
        ("country", STR),
        ("zip", STR),
        ("opened_on", DATE),
        ("updated_at", TS),
    ),
    "store_daily": _struct(
        ("location_id", LONG),
        ("day", DATE),
        ("fiscal_year", INT),
        ("fiscal_week", INT),
        ("traffic", LONG),
        ("total_orders", LONG),
        ("net_sales", MONEY),
    ),
    "zip_markets": _struct(
        ("zip_code", STR),
        ("dma_description", STR),
    ),
    "web_sessions": _struct(
        ("session_date", DATE),
        ("country_code", STR),
        ("country", STR),
        ("device", STR),
        ("utm_source", STR),
        ("sessions", LONG),
    ),
    "orders_daily": _struct(
        ("attributed_country_code", STR),
        ("source_name_adj", STR),
        ("order_date", DATE),
        ("orders", LONG),
        ("revenue", MONEY),
        ("product_qty", LONG),
    ),
    "customer_accounts": _struct(
        ("customer_id", LONG),
        ("first_name", STR),
        ("last_name", STR),
        ("email", STR),
        ("birthday", DATE),
        ("tags", STR),
        ("created_at", TS),
        ("updated_at", TS),
    ),
    "customer_tag_history": _struct(
        ("customer_id", LONG),
        ("updated_at", TS),
        ("tags", STR),
    ),
}

# Columns each table promises to fill on every row.
REQUIRED: dict[str, tuple[str, ...]] = {
    "order_headers": ("created_at", "order_id", "updated_at"),
    "line_attrs": ("digital_vs_retail", "line_items_id", "order_id", "order_processed_date_pst"),
    "line_facts": (
        "gross_sales_usd",
        "line_items_id",
        "net_sales_usd",
        "order_id",
        "subtotal_ordered_usd",
        "subtotal_refunded_usd",
        "total_discounts_usd",
    ),
    "refund_lines": (
        "latest_refund_line_item_id",
        "order_id",
        "refund_id",
        "refund_line_item_id",
        "refunded_at",
    ),
    "omni_lines": (
        "digital_vs_retail",
        "fiscal_week",
        "fiscal_year",
        "gross_sales_usd",
        "line_items_id",
        "loaded_at",
        "location_id",
        "order_date",
        "order_id",
        "total_discounts_usd",
    ),
    "locations": (
        "city",
        "country",
        "location_id",
        "location_type",
        "name",
        "opened_on",
        "updated_at",
        "zip",
    ),
    "store_daily": ("day", "fiscal_week", "fiscal_year", "location_id", "net_sales"),
    "zip_markets": ("zip_code",),
    "web_sessions": ("country", "device", "session_date", "utm_source"),
    "orders_daily": ("attributed_country_code", "order_date", "orders", "product_qty", "revenue"),
    "customer_accounts": ("created_at", "customer_id", "first_name", "updated_at"),
    "customer_tag_history": ("customer_id", "updated_at"),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
