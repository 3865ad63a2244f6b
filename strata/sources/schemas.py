"""Declared schemas of the raw sources.

Every column is typed up front: schema inference would turn digit strings
such as postal codes or card digits into numbers and lose leading zeros.
Money is DECIMAL(18,2); event and payment times are zone-less timestamps.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_DDL: dict[str, str] = {
    "customers": "customer_id BIGINT, customer_name STRING, email STRING, created_at DATE",
    "orders": "order_id BIGINT, customer_id BIGINT, order_date DATE, amount DECIMAL(18,2)",
    "order_items": (
        "order_item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, "
        "unit_price DECIMAL(18,2), discount DECIMAL(18,2), line_total DECIMAL(18,2)"
    ),
    "products": (
        "product_id BIGINT, product_name STRING, category STRING, subcategory STRING, "
        "price DECIMAL(18,2), cost DECIMAL(18,2), supplier STRING, sku STRING, "
        "created_at DATE, updated_at DATE"
    ),
    "stores": (
        "store_id BIGINT, store_name STRING, store_type STRING, address STRING, city STRING, "
        "state STRING, country STRING, postal_code STRING, phone STRING, manager_name STRING, "
        "opened_at DATE, updated_at DATE"
    ),
    "inventory": (
        "inventory_id BIGINT, product_id BIGINT, store_id BIGINT, quantity_on_hand INT, "
        "reorder_point INT, reorder_quantity INT, last_restocked_at DATE, updated_at DATE"
    ),
    "payments": (
        "payment_id BIGINT, order_id BIGINT, payment_method STRING, payment_status STRING, "
        "transaction_amount DECIMAL(18,2), processing_fee DECIMAL(18,2), gateway STRING, "
        "card_last_four STRING, processed_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "customer_events": (
        "event_id BIGINT, customer_id BIGINT, event_type STRING, event_category STRING, "
        "page_url STRING, session_id STRING, device_type STRING, browser STRING, "
        "event_timestamp TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ"
    ),
}

# Earlier full extracts of the catalog sources, used to build change history.
EXTRACT_DDL: dict[str, str] = {
    "product_extracts": "extracted_at TIMESTAMP_NTZ, " + RAW_DDL["products"],
    "inventory_extracts": "extracted_at TIMESTAMP_NTZ, " + RAW_DDL["inventory"],
}

# The key of each entity, as asserted by the source checks.
ENTITY_KEYS: dict[str, str] = {
    "customers": "customer_id",
    "orders": "order_id",
    "order_items": "order_item_id",
    "products": "product_id",
    "stores": "store_id",
    "inventory": "inventory_id",
    "payments": "payment_id",
    "customer_events": "event_id",
}

ENTITIES = tuple(RAW_DDL)


def raw_table_name(entity: str) -> str:
    """File/table name of a raw entity: ``raw_<entity>``."""
    return f"raw_{entity}"


def schema_of(entity: str) -> StructType:
    ddl = RAW_DDL.get(entity) or EXTRACT_DDL[entity]
    return StructType.fromDDL(ddl)


def ddl_fields(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a DDL column list, split at top-level commas."""
    fields, depth, current = [], 0, ""
    for ch in ddl + ",":
        if ch == "," and depth == 0:
            name, _, dtype = current.strip().partition(" ")
            fields.append((name, dtype.strip()))
            current = ""
            continue
        depth += ch == "(" or ch == "<"
        depth -= ch == ")" or ch == ">"
        current += ch
    return fields


def columns_of(entity: str) -> list[str]:
    """Column names of an entity, without needing a Spark session."""
    ddl = RAW_DDL.get(entity) or EXTRACT_DDL[entity]
    return [name for name, _ in ddl_fields(ddl)]
