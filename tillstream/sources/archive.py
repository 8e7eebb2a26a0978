"""JSON archive of all loaded rows, organized by table and load minute."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.json_values import to_json_record
from tillstream.functions.lineage import archive_stem
from tillstream.functions.sql import literal
from tillstream.model import LOADED_TABLES, Table
from tillstream.session import configure_session, run_in_parallel
from tillstream.sources.files import Folder

_SUCCESS_MARKER = "_SUCCESS"
# Subdirectory for records migrated from another archive.
_BY_DAY_DIR = "by_day"
_ORIGIN = "_origin"
# Gzip files are not splittable, so cap their size to let large loads be read in parallel.
RECORDS_PER_FILE = 250_000


class Archive:
    """JSON Lines files under `<root>/<table>/yyyy/MM/dd/HH/mm/<table>_<yyyyMMddHHmmss>_<load name>.json/`.

    The load name distinguishes loads within the same second and makes retries idempotent.
    Load files are gzipped because every record repeats its keys; uncompressed files can also be read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.folder = Folder(spark, root)

    def write(
        self,
        table_dfs: dict[Table, DataFrame],
        load_time: datetime | None = None,
        load_name: str | None = None,
    ) -> None:
        """Archive one load. `load_time` defaults to now and supplies any missing `load_timestamp` column."""
        load_time = load_time or datetime.now(UTC)
        load_name = load_name or uuid.uuid4().hex
        stem_exprs = (
            archive_stem(literal(table.name), literal(load_time)) for table in table_dfs
        )
        stems = self.spark.sql(f"VALUES ({', '.join(stem_exprs)})").first()
        run_in_parallel(
            self.spark,
            (
                partial(
                    self._write_table,
                    table,
                    table_dfs[table],
                    load_time,
                    f"{stem}_{load_name}.json",
                )
                for table, stem in zip(table_dfs, stems, strict=True)
            ),
        )

    def _write_table(
        self, table: Table, df: DataFrame, load_time: datetime, subdir: str
    ) -> None:
        """Write directly to the final path, since object store renames are not atomic. `_SUCCESS` marks completion."""
        if self.folder.exists(f"{subdir}/{_SUCCESS_MARKER}"):
            return
        field_exprs = {name: f"`{name}`" for name in table.columns}
        if "load_timestamp" not in df.columns:
            field_exprs["load_timestamp"] = literal(load_time)
        records_df = df.selectExpr(f"{to_json_record(field_exprs)} AS value")
        output_path = self.folder.path(subdir)
        if self.folder.exists(subdir):
            # Resume an interrupted write. Use a separate directory to avoid the failed attempt's staged files.
            records_df = records_df.exceptAll(
                self.spark.read.text(output_path, recursiveFileLookup=True)
            )
            output_path = f"{output_path}/rest-{uuid.uuid4().hex}"
        records_df.write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
            output_path, compression="gzip"
        )
        self.folder.create_text(f"{subdir}/{_SUCCESS_MARKER}", "")

    def take_over(self, records_df: DataFrame, origin: str) -> None:
        """Migrate (table_name, day, line) records into a new archive. A rerun writes only the missing records.

        `origin` identifies the source of the records. Raises ValueError if the archive holds data from any
        other source, since that data would be mixed with the migrated records.
        """
        if not any(self.folder.exists(table.name) for table in LOADED_TABLES):
            self.folder.create_text(_ORIGIN, origin)
        if not self.folder.exists(_ORIGIN) or self.folder.read_text(_ORIGIN) != origin:
            raise ValueError(
                f"{self.folder.root} is in use for other records; name a new folder"
            )

        def migrate_table(table: Table) -> None:
            subdir = f"{table.name}/{_BY_DAY_DIR}"
            if self.folder.exists(f"{subdir}/{_SUCCESS_MARKER}"):
                return
            lines_df = records_df.filter(f"table_name = '{table.name}'").selectExpr(
                "line AS value", "day"
            )
            if self.folder.exists(subdir):
                existing_df = self.spark.read.schema(
                    "value string, day date, attempt string"
                ).text(self.folder.path(subdir))
                lines_df = lines_df.exceptAll(existing_df.drop("attempt"))
            # The attempt ID is unique, so nothing is overwritten; dynamic mode avoids other attempts' staged files.
            writer = (
                lines_df.hint("rebalance", "day")
                .selectExpr("*", f"'a{uuid.uuid4().hex}' AS attempt")
                .write
            )
            writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy("day", "attempt").text(self.folder.path(subdir))
            self.folder.create_text(f"{subdir}/{_SUCCESS_MARKER}", "")

        run_in_parallel(
            self.spark, (partial(migrate_table, table) for table in LOADED_TABLES)
        )

    def read(
        self, one_record_per_file: bool = False, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Read records as (path, written_at, content), optionally filtered by load day. Paths are relative to the root.

        Set `one_record_per_file` for a legacy archive that stores each row as a pretty-printed document.
        """
        day_suffixes = (
            suffix
            for day in set(days or ())
            for suffix in (f"/{day:%Y/%m/%d}", f"/{_BY_DAY_DIR}/day={day}")
        )
        suffixes = [""] if days is None else list(day_suffixes)
        subdirs = (
            table.name + suffix for table in LOADED_TABLES for suffix in suffixes
        )
        input_paths = [
            self.folder.path(subdir) for subdir in subdirs if self.folder.exists(subdir)
        ]
        if not input_paths:
            return self.spark.createDataFrame(
                [], "path string, written_at timestamp, content string"
            )
        lines_df = self.spark.read.text(
            input_paths, wholetext=one_record_per_file, recursiveFileLookup=True
        )
        path_expr = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
        return lines_df.selectExpr(
            f"substring({path_expr}, {len(self.folder.root) + 2}) AS path",
            "_metadata.file_modification_time AS written_at",
            "value AS content",
        )
