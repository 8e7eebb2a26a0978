"""Validate DataFrames against a table's schema and write them as Parquet in its declared layout."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import StructType

from tillstream.functions.sql import aliased_columns
from tillstream.model import BUCKET_COLUMN, Table, to_ddl


class SchemaMismatchError(ValueError):
    """The data does not match the table's schema. Nothing in the transaction was written."""


def conform_to_schema(df: DataFrame, target: Table, required: Table) -> DataFrame:
    """Select the target columns by name and cast them using SQL INSERT rules, which reject string-to-number casts.

    All columns of `required` must be present except `load_timestamp`, which defaults to the current time.
    Other target columns default to null. A derived day column is accepted but always recomputed.
    """
    input_columns = df.columns
    errors = [
        f"has no column {name}"
        for name in input_columns
        if name not in target.stored_columns
    ]
    errors += [
        f"needs the column {name}"
        for name in required.columns
        if name not in (*input_columns, "load_timestamp")
    ]
    if errors:
        raise SchemaMismatchError(f"table {target.name} {' and '.join(errors)}")
    defaults = {
        name: "current_timestamp()" if name == "load_timestamp" else "NULL"
        for name in target.columns
    }
    df = df.selectExpr(
        *(
            f"`{name}`" if name in input_columns else f"{value} AS `{name}`"
            for name, value in defaults.items()
        )
    )
    try:
        df = df.to(StructType.fromDDL(to_ddl(target.columns)))
    except AnalysisException as error:
        raise SchemaMismatchError(
            f"the rows do not fit table {target.name}: {error.getMessage()}"
        ) from None
    return (
        df.selectExpr("*", f"{target.day_from} AS {target.day_column}")
        if target.day_from
        else df
    )


def _cluster_rows(table: Table, df: DataFrame) -> DataFrame:
    """Range-partition and sort by day and clustering keys to enable file skipping on those columns.

    The input partition ID is a tiebreaker, so a skewed key with too many rows for one task is
    split across adjacent files.
    """
    sort_columns = [*filter(None, [table.day_column]), *table.cluster_by]
    partitioned_df = df.selectExpr(
        "*", "spark_partition_id() AS _origin"
    ).repartitionByRange(*sort_columns, "_origin")
    return partitioned_df.drop("_origin").sortWithinPartitions(*sort_columns)


def write_table_files(
    table: Table, df: DataFrame, path: str, namespace: str | None
) -> dict[str | None, str | None]:
    """Write conformed rows to a new directory and return the latest load date for each day written.

    Bucketed tables get one file per bucket and day, sorted by the clustering keys. Spark supports bucketing only
    through `saveAsTable`, so they need a `namespace` for a temporary staging table.
    """
    df = (
        df.repartition(table.buckets, BUCKET_COLUMN)
        if table.buckets
        else _cluster_rows(table, df)
    )
    load_day_expr = (
        "to_date(load_timestamp)" if "load_timestamp" in table.columns else "date(NULL)"
    )
    day_pairs_expr = f"CAST(sort_array(collect_set(array({table.day_column or table.day}, {load_day_expr}))) AS array<array<string>>)"
    observation = Observation()
    # Min/max statistics only prune on the leading sort key. Adaptive Bloom filters are sized to fit their values.
    bloom_options = {
        f"parquet.bloom.filter.enabled#{name}": True for name in table.bloom_filters
    }
    writer = (
        df.observe(observation, *aliased_columns(days=day_pairs_expr))
        .write.format("parquet")
        .partitionBy(*filter(None, [table.day_column]))
    )
    writer = writer.options(**bloom_options, path=path).option(
        "parquet.bloom.filter.adaptive.enabled", True
    )
    # The data is mostly hex IDs, which Zstandard compresses by half and Snappy (the default) does not compress.
    writer = writer.option("compression", "zstd")
    if table.buckets:
        staging_table = f"`{namespace}`.staging_{uuid.uuid4().hex}"
        writer.bucketBy(table.buckets, BUCKET_COLUMN).sortBy(
            *table.cluster_by
        ).saveAsTable(staging_table)
        df.sparkSession.sql(f"DROP TABLE {staging_table}")
    else:
        writer.save()
    return {day: last_load_day for day, last_load_day in observation.get["days"]}
