"""Range partitioning into blocks with known bounds, so that rows can be replicated to an adjacent block."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCKS_PER_PARTITION = 8
_SAMPLE_KEYS_PER_BLOCK = 16
# Capped because the bounds are embedded in the query plan as a literal.
_MAX_BLOCKS = 1 << 15


class KeyRangePartitioner:
    """Partition keys into blocks of roughly equal size. Block `i` starts at `bounds[i]`, which is an existing key.

    `keys_df` must have one column. Bounds come from a size-limited sample; their placement does not affect results.
    """

    def __init__(self, keys_df: DataFrame):
        keys_df = keys_df.toDF("key").filter("key IS NOT NULL")
        key_count, min_key = keys_df.agg(F.count("*"), F.min("key")).first()
        num_partitions = int(
            keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sample_size = (
            min(num_partitions * _BLOCKS_PER_PARTITION, _MAX_BLOCKS)
            * _SAMPLE_KEYS_PER_BLOCK
        )
        sample_df = keys_df.filter(
            F.pmod(F.xxhash64("key"), F.lit(max(key_count // sample_size, 1))) == 0
        ).distinct()
        sample_keys = sorted(
            row.key for row in sample_df.limit(4 * sample_size).collect()
        )
        self.bounds = sorted({min_key, *sample_keys[::_SAMPLE_KEYS_PER_BLOCK]} - {None})
        self._bounds = F.from_json(
            F.lit(json.dumps(self.bounds)), f"array<{keys_df.dtypes[0][1]}>"
        )

    def last_where(self, predicate: Callable[[Column], Column]) -> Column:
        """Binary search for the last block whose lower bound satisfies `predicate`, defaulting to 0.

        The predicate must also be true for all earlier bounds.
        """
        steps = F.lit(
            [1 << bit for bit in reversed(range(len(self.bounds).bit_length() + 1))]
        )
        return F.aggregate(
            steps,
            F.lit(0),
            lambda block, step: F.when(
                predicate(self.bound(block + step)), block + step
            ).otherwise(block),
        )

    def block_of(self, key: Column) -> Column:
        return self.last_where(lambda bound: bound <= key)

    def bound(self, block: Column) -> Column:
        return F.get(self._bounds, block)


def with_cyclic_lead(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return (key, value, next_<value>) per row, using a lead ordered by key and value that wraps around.

    Values must not be null and are shuffled once. A lone row, or a row with a null key, gets its own value as
    the lead. Rows on a block's lower bound are replicated to the end of the previous block.
    """
    partitioner = KeyRangePartitioner(df.select(key))
    key_col = F.col("key")
    value_col = F.col("value")
    bucketed_df = (
        df.select(key, value)
        .toDF("key", "value")
        .withColumn("home", partitioner.block_of(key_col))
    )
    replica_flags = F.when(
        partitioner.bound(F.col("home")) == key_col, F.lit([0, 1])
    ).otherwise(F.lit([0]))
    block = F.pmod(
        F.col("home") - F.col("guest"), F.lit(max(len(partitioner.bounds), 1))
    )
    # Partition null-key rows by value, which avoids skew and makes each row's lead its own value.
    window_spec = Window.partitionBy(
        block, F.when(key_col.isNull(), value_col)
    ).orderBy("guest", "key", "value")
    replicated_df = bucketed_df.select("*", F.explode(replica_flags).alias("guest"))
    lead_df = replicated_df.withColumn(
        "next", F.coalesce(F.lead("value").over(window_spec), "value")
    )
    return (
        lead_df.filter("guest = 0")
        .select("key", "value", "next")
        .toDF(key, value, f"next_{value}")
    )
