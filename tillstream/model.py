"""Schemas of published events and definitions of the warehouse tables that store them."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Required fields and their Spark types for each event type. A dict represents a nested
# object and a list represents an array of such objects.
EVENT_SCHEMAS = {
    "order": {
        "order_id": "string",
        "customer_id": "string",
        "order_date": "date",
        "status": "string",
        "total_amount": "double",
        "items": [
            {
                "product_id": "string",
                "product_name": "string",
                "quantity": "bigint",
                "price": "double",
            }
        ],
        "shipping_address": {"street": "string", "city": "string", "country": "string"},
    },
    "inventory": {
        "inventory_id": "string",
        "product_id": "string",
        "warehouse_id": "string",
        "quantity_change": "bigint",
        "reason": "string",
        "timestamp": "timestamp",
    },
    "user_activity": {
        "user_id": "string",
        "activity_type": "string",
        "ip_address": "string",
        "user_agent": "string",
        "timestamp": "timestamp",
        "metadata": {"session_id": "string", "platform": "string"},
    },
}
EVENT_TYPES = tuple(EVENT_SCHEMAS)

# The values that publishers are documented to send. Other values are still loaded, but reported by audits.
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered")
ALLOWED_VALUES = {
    "status": ORDER_STATUSES,
    "reason": ("restock", "sale", "return", "damage"),
    "activity_type": (
        "login",
        "logout",
        "view_product",
        "add_to_cart",
        "remove_from_cart",
    ),
    "platform": ("web", "mobile", "tablet"),
}
ALLOWED_RANGES = {"quantity_change": (-100, 100)}
UUID_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "inventory_id",
    "warehouse_id",
    "user_id",
    "session_id",
)

LINEAGE_COLUMNS = {
    "source_file": "string",
    "batch_id": "string",
    "load_timestamp": "timestamp",
}
# Columns that trace a loaded row back to its message delivery. Present only if a loader added them.
MESSAGE_ID_COLUMNS = {"message_id": "bigint", "publish_time": "timestamp"}
BUS_POSITION_COLUMNS = {"bus_partition": "int", "bus_offset": "bigint"}
# Partition columns that every table has in the catalog, in addition to its own.
COMMIT_METADATA_COLUMNS = {"commit_id": "bigint", "last_load_day": "date"}
# Shared by all rows from the same event, which makes it the join key for the order tables.
BUCKET_COLUMN = "batch_id"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and storage layout.

    `day_column` is the date partition column. If it is not in `columns`, it is derived on write
    from the SQL expression `day_from`. `bloom_filters` lists the columns used for point lookups.
    If `buckets` is nonzero, rows are bucketed by event into that many buckets.
    """

    name: str
    columns: dict[str, str]
    cluster_by: tuple[str, ...]
    day_column: str | None = None
    day_from: str | None = None
    bloom_filters: tuple[str, ...] = ()
    buckets: int = 0

    @property
    def key(self) -> str:
        """The declared primary key column (not enforced)."""
        return next(iter(self.columns))

    @property
    def day(self) -> str:
        """The SQL expression for a row's partition date; null if the table is not partitioned by day."""
        return self.day_from or self.day_column or "CAST(NULL AS date)"

    def plus(self, columns: dict[str, str]) -> Table:
        """Return this table definition extended with `columns`."""
        return (
            self
            if columns.keys() <= self.columns.keys()
            else replace(self, columns={**self.columns, **columns})
        )

    @property
    def stored_columns(self) -> dict[str, str]:
        return (
            {**self.columns, self.day_column: "date"} if self.day_from else self.columns
        )


ORDER = Table(
    "order",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_date": "date",
        "status": "string",
        "total_amount": "double",
        **LINEAGE_COLUMNS,
    },
    cluster_by=("customer_id",),
    day_column="order_date",
    bloom_filters=("customer_id",),
)
ITEM = Table(
    "item",
    {
        "item_id": "string",
        "product_id": "string",
        "product_name": "string",
        "order_id": "string",
        "quantity": "bigint",
        "price": "double",
        **LINEAGE_COLUMNS,
    },
    cluster_by=("order_id",),
    bloom_filters=("order_id", "batch_id"),
)
SHIPPING_ADDRESS = Table(
    "shipping_address",
    {
        "shipping_address_id": "string",
        "order_id": "string",
        "street": "string",
        "city": "string",
        "country": "string",
        **LINEAGE_COLUMNS,
    },
    cluster_by=("order_id",),
    bloom_filters=("order_id", "batch_id"),
)
INVENTORY = Table(
    "inventory",
    {**EVENT_SCHEMAS["inventory"], **LINEAGE_COLUMNS},
    cluster_by=("product_id", "warehouse_id"),
    day_column="event_day",
    day_from="to_date(timestamp)",
    bloom_filters=("product_id", "warehouse_id"),
)
USER_ACTIVITY = Table(
    "user_activity",
    {
        "user_activity_id": "string",
        "user_id": "string",
        "activity_type": "string",
        "ip_address": "string",
        "user_agent": "string",
        "timestamp": "timestamp",
        "session_id": "string",
        "platform": "string",
        **LINEAGE_COLUMNS,
    },
    cluster_by=("user_id", "session_id"),
    day_column="event_day",
    day_from="to_date(timestamp)",
    bloom_filters=("user_id", "session_id"),
)
BRIDGE = Table(
    "user_customer_bridge",
    {"user_customer_bridge_id": "string", "user_id": "string", "customer_id": "string"},
    cluster_by=("user_id", "customer_id"),
    bloom_filters=("user_id", "customer_id"),
)
REJECTS = Table(
    "rejects",
    {
        "message_id": "bigint",
        "publish_time": "timestamp",
        "reason": "string",
        "event_type": "string",
        "fields": "string",
        "payload": "binary",
    },
    cluster_by=("reason", "message_id"),
)

LOADED_TABLES = (ORDER, ITEM, SHIPPING_ADDRESS, INVENTORY, USER_ACTIVITY)
DECLARED_TABLES = (*LOADED_TABLES, BRIDGE)

# The event type that populates each loaded table.
EVENT_TYPE_BY_TABLE = {
    "order": "order",
    "item": "order",
    "shipping_address": "order",
    "inventory": "inventory",
    "user_activity": "user_activity",
}

# The deduplication key of each loaded table: unique per row, except for duplicates from retried writes.
ROW_KEY_BY_TABLE = {
    "order": "batch_id",
    "item": "item_id",
    "shipping_address": "batch_id",
    "inventory": "batch_id",
    "user_activity": "user_activity_id",
}

# Inventory or activity events that were sent twice have identical values in these columns.
MOVEMENT_COLUMNS = tuple(EVENT_SCHEMAS["inventory"])
ACTIVITY_COLUMNS = (
    "user_id",
    "activity_type",
    "ip_address",
    "user_agent",
    "timestamp",
    "session_id",
    "platform",
)


def table_named(
    name: str, among: tuple[Table, ...] = (*DECLARED_TABLES, REJECTS)
) -> Table:
    """Look up a table by its exact name."""
    for table in among:
        if table.name == name:
            return table
    raise ValueError(
        f"unknown table {name!r}; expected one of {', '.join(table.name for table in among)}"
    )


def with_event_buckets(num_buckets: int) -> list[Table]:
    """Return the declared tables, with the order tables bucketed identically so they join without a shuffle."""
    order_tables = (ORDER, ITEM, SHIPPING_ADDRESS)
    return [
        replace(table, buckets=num_buckets) if table in order_tables else table
        for table in DECLARED_TABLES
    ]


def to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
