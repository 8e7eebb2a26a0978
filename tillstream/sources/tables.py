"""Read report inputs from a warehouse or a directory of tables exported as `<name>.parquet`."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.sql import to_utc, literal
from tillstream.model import (
    ACTIVITY_COLUMNS,
    BRIDGE,
    INVENTORY,
    ITEM,
    ORDER,
    SHIPPING_ADDRESS,
    USER_ACTIVITY,
    Table,
    to_ddl,
)
from tillstream.period import start_of_day
from tillstream.sources.messages import read_topic, repartition_small_input
from tillstream.sources.warehouse import Warehouse

_EXPORT_NAMES = {"order": "order_header"}


def loaded_after_sql(cutoff: datetime) -> str:
    """Return a predicate for warehouse rows loaded after `cutoff`. It prunes older partitions before file listing."""
    return f"last_load_day >= {literal(to_utc(cutoff).date())} AND load_timestamp > {literal(cutoff)}"


class Tables:
    """Reads each table with its declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        warehouse = Warehouse(spark, data_dir)
        self.spark = spark
        self.root = warehouse.folder.root
        self.snapshot = warehouse.snapshot()
        self.topic_path = self._export_path("topic_message")

    def _export_path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def _export(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._export_path(name))

    def _optional_export(self, name: str, schema: str) -> DataFrame:
        export_exists = self.snapshot.log.folder.exists(f"{name}.parquet")
        return self.spark.read.schema(schema).parquet(
            *([self._export_path(name)] if export_exists else [])
        )

    def read(
        self, table: Table, first_day: date | None = None, before: date | None = None
    ) -> DataFrame:
        """Read a table, optionally limited to days in [`first_day`, `before`). Warehouse reads prune other days."""
        if self.snapshot.version:
            df = self.snapshot.read(table)
        else:
            df = self._export(
                _EXPORT_NAMES.get(table.name, table.name), to_ddl(table.columns)
            )
        # Exports have no derived day column, so filter on the source timestamp instead.
        use_timestamp = table.day_from and not self.snapshot.version
        for operator, day in ((">=", first_day), ("<", before)):
            if day:
                column, bound = (
                    ("timestamp", start_of_day(day))
                    if use_timestamp
                    else (table.day_column, day)
                )
                df = df.filter(f"{column} {operator} {literal(bound)}")
        return df.select(*table.columns)

    def loaded_after(self, table: Table, cutoff: datetime) -> DataFrame:
        """Return rows loaded after `cutoff`. Warehouse reads prune partitions last loaded on an earlier day."""
        if self.snapshot.version:
            return (
                self.snapshot.scan(table)
                .filter(loaded_after_sql(cutoff))
                .select(*table.columns)
            )
        return self.read(table).filter(f"load_timestamp > {literal(cutoff)}")

    @property
    def headers(self) -> DataFrame:
        return self.read(ORDER)

    @property
    def items(self) -> DataFrame:
        return self.read(ITEM)

    @property
    def addresses(self) -> DataFrame:
        return self.read(SHIPPING_ADDRESS)

    @property
    def inventory(self) -> DataFrame:
        return self.read(INVENTORY)

    @property
    def activity(self) -> DataFrame:
        return self.read(USER_ACTIVITY)

    @property
    def bridge(self) -> DataFrame:
        return self.read(BRIDGE)

    @property
    def links(self) -> DataFrame:
        """The feed of user-customer pairs to be loaded into the bridge table."""
        return self._export(
            "user_customer_link",
            "user_id string, customer_id string, linked_at timestamp",
        )

    @property
    def challenged_activity(self) -> DataFrame:
        """Activity that the site quarantined as suspicious; empty if the export is missing."""
        columns = {name: USER_ACTIVITY.columns[name] for name in ACTIVITY_COLUMNS}
        return self._optional_export("challenged_activity", to_ddl(columns))

    @property
    def reviews(self) -> DataFrame:
        """Manual review verdicts on whether an account was used by a bot; empty if the export is missing."""
        return self._optional_export("user_review", "user_id string, verdict string")

    @property
    def archive_objects(self) -> DataFrame:
        return self._export(
            "archive_object", "path string, written_at timestamp, content string"
        )

    @property
    def topic(self) -> DataFrame:
        return read_topic(self.spark, self.topic_path)

    @property
    def messages(self) -> DataFrame:
        """Topic messages, repartitioned for parsing if needed."""
        return repartition_small_input(self.topic.drop("ordering_key"))
