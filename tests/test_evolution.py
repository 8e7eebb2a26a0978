"""Tests for schema evolution: adding columns to the loaded tables."""

import pytest

from tests.compare import collect_sorted_rows
from tests.samples import ABSENT, activity, line_item, messages, order, utc
from tillstream.ingest.evolution import add_columns
from tillstream.ingest.loader import Loader
from tillstream.maintenance.archive_jobs import restore_missing_records
from tillstream.maintenance.history import roll_back
from tillstream.maintenance.layout import compact
from tillstream.maintenance.queries import NEW_COLUMNS
from tillstream.sources.archive import Archive

pytestmark = pytest.mark.side_by_side


def test_added_columns_are_loaded_and_preserved_by_maintenance(
    spark, warehouse, tmp_path
):
    def collect_new_column_values():
        return [
            [value for (value,) in collect_sorted_rows(warehouse.read(table), *columns)]
            for table, columns in NEW_COLUMNS.items()
        ]

    archive = Archive(spark, str(tmp_path / "archive"))
    Loader(warehouse, tables=["order"]).load(
        messages(spark, order(coupon_code="too early")), utc(2025, 4, 1)
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    for _ in range(2):
        add_columns(warehouse, NEW_COLUMNS)
    assert (
        warehouse.snapshot().version == 2
        and set(tmp_path.rglob("*.parquet")) == files_before
    )

    line_items = [
        line_item(gift_wrap=value) for value in (True, False, "true", 1, None, ABSENT)
    ]
    activity_events = [
        activity(
            user_id=str(index),
            metadata={"session_id": "s", "platform": "web", "app_build": build},
        )
        for index, build in enumerate(["41", 42.0, 4.5])
    ]
    messages_df = messages(
        spark, order(coupon_code=2.5, items=line_items), *activity_events
    )
    Loader(warehouse, archive, tables=list(NEW_COLUMNS)).load(
        messages_df, utc(2025, 4, 2)
    )
    expected = [[None, "2.5"], [None] * 4 + [False, True], [None, 41, 42]]
    assert collect_new_column_values() == expected
    compact(warehouse)
    roll_back(warehouse, utc(2025, 4, 1), utc(2025, 4, 3))
    restore_missing_records(warehouse, archive.read())
    assert collect_new_column_values() == expected


@pytest.mark.parametrize(
    "columns",
    [
        {"order": {"status": "bigint"}},
        {"order": {"status": ""}},
        {"order": {"note": "array<int>"}},
        {"order": {"outcome": "string"}},
        {"order": {"items": "string"}},
        {"order": {"a b": "string"}},
        {"order": {"note": "string"}, "inventory": {"note": "bigint"}},
        {"orders": {"note": "string"}},
    ],
)
def test_rejects_type_changes_column_drops_and_invalid_names(warehouse, columns):
    with pytest.raises(ValueError):
        add_columns(warehouse, columns)
    assert warehouse.snapshot().version == 0
