"""Reading, writing and cleaning the store's raw exports."""

from shoplens.sources.clean import (
    EVENT_TYPES, clean_order_lines, clean_orders, clean_web_events, valid_events,
    valid_lines,
)
from shoplens.sources.schemas import STORE_SCHEMAS
from shoplens.sources.tables import read_store_table, read_table, write_table

__all__ = [
    "EVENT_TYPES", "STORE_SCHEMAS", "clean_order_lines", "clean_orders",
    "clean_web_events", "read_store_table", "read_table", "valid_events",
    "valid_lines", "write_table",
]
