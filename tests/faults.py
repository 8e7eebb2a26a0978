"""Sinks for fault injection tests."""

from collections import Counter

from tillstream.sources.archive import Archive
from tillstream.sources.warehouse import Warehouse


class FlakyWarehouse(Warehouse):
    """Warehouse that fails the given write attempts (1-based, per table) after writing their files."""

    def __init__(self, spark, root, **failing_attempts):
        super().__init__(spark, str(root))
        self.failing_attempts = failing_attempts
        self.attempts = Counter()

    def write_files(self, table, df):
        self.attempts[table.name] += 1
        write_result = super().write_files(table, df)
        if self.attempts[table.name] in self.failing_attempts.get(table.name, ()):
            raise OSError("made-up failure")
        return write_result


class HangingWarehouse(Warehouse):
    """Warehouse whose first write to the `item` table blocks for ten minutes inside a Spark task."""

    has_hung = False

    def write_files(self, table, df):
        if table.name == "item" and not self.has_hung:
            self.has_hung = True
            self.spark.range(0, 1, 1, 1).selectExpr(
                "reflect('java.lang.Thread', 'sleep', id + 600000)"
            ).collect()
        return super().write_files(table, df)


class FlakyArchive(Archive):
    """Archive whose first write fails after storing only one table."""

    has_failed = False

    def write(self, table_dfs, *args):
        if self.has_failed:
            return super().write(table_dfs, *args)
        self.has_failed = True
        super().write(dict([next(iter(table_dfs.items()))]), *args)
        raise OSError("made-up failure")
