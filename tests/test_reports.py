"""Report tests on a small dataset with hand-calculated expected results. All timestamps are in March 2025."""

from datetime import date, timedelta

import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import make_deliveries, stock, utc, write_export
from tillstream.plans.monitors import load_gaps
from tillstream.queries import QUERIES

pytestmark = pytest.mark.side_by_side


def march_time(day, hour=0, minute=0):
    return utc(2025, 3, day, hour, minute)


def march_date(day):
    return date(2025, 3, day)


FIRST_ORDER_ITEMS = [("p1", 2, 10.0), ("p2", 1, 10.0)]
QUAY_ADDRESS = ("1 Quay", "Norport", "Aldland")
# batch ID, order ID, customer ID, order day, status, total, load timestamp, line items, address
ORDER_EVENTS = [
    (
        "b1",
        "o1",
        "c1",
        3,
        "pending",
        30.0,
        march_time(3, 10),
        FIRST_ORDER_ITEMS,
        QUAY_ADDRESS,
    ),
    (
        "b2",
        "o1",
        "c1",
        3,
        "shipped",
        30.0,
        march_time(4, 10),
        FIRST_ORDER_ITEMS,
        QUAY_ADDRESS,
    ),
    (
        "b3",
        "o1",
        "c1",
        3,
        "delivered",
        30.0,
        march_time(6, 10),
        FIRST_ORDER_ITEMS,
        QUAY_ADDRESS,
    ),
    (
        "b4",
        "o2",
        "c2",
        10,
        "pending",
        25.0,
        march_time(10, 12),
        [("p1", 1, 12.0), ("p2", 1, 10.0)],
        (" 1  QUAY", "norport", "Aldland"),
    ),
    (
        "b5",
        "o3",
        "c1",
        17,
        "pending",
        108.0,
        march_time(17, 9),
        [("p1", 9, 12.0)],
        None,
    ),
]
# inventory ID, product ID, quantity change, reason, timestamp. The last row has the wrong sign and reuses an ID.
STOCK_MOVEMENTS = [
    ("i1", "p1", 10, "restock", march_time(1, 8)),
    ("i2", "p1", -2, "sale", march_time(3, 11)),
    ("i3", "p1", -8, "sale", march_time(10, 13)),
    ("i4", "p1", 5, "restock", march_time(20, 8)),
    ("i1", "p2", 3, "sale", march_time(2, 8)),
]
# user ID, session ID, platform, user agent, activity type, minutes after 09:00 on March 3
CLICKS = [
    ("u1", "s1", "web", "Browser/1", "login", 40),
    ("u1", "s1", "web", "Browser/1", "view_product", 45),
    ("u1", "s1", "web", "", "add_to_cart", 50),
    ("u2", "s2", "mobile", None, "view_product", 48),
    ("u2", "s2", "mobile", None, "add_to_cart", 55),
]

# Expected rows per report. An optional leading string is a SQL filter applied to the report before comparing.
EXPECTED = {
    "audit_stock_movements": [
        ("i1", "p1", "w1", 10, "restock", march_time(1, 8), "reused_id"),
        ("i1", "p2", "w1", 3, "sale", march_time(2, 8), "reused_id"),
        ("i1", "p2", "w1", 3, "sale", march_time(2, 8), "wrong_sign"),
    ],
    "topic_duplicates": [("inventory", 4, 1, 1, 1, 1)],
    "profile_columns": [
        "column_name = 'user_agent'",
        ("user_activity", march_date(3), 5, "user_agent", 2, 1, 9),
    ],
    "audit_order_loads": [
        ("b4", "repeated_rows", 2, 1, 2, 2, march_time(10, 12)),
        ("b5", "no_address", 1, 0, 1, 1, march_time(17, 9)),
    ],
    "audit_order_totals": [("o2", "mismatch", 2, 25, 22, 3)],
    "order_lines": [
        "batch_id = 'b5'",
        (
            "b5",
            "b5-0",
            "o3",
            "c1",
            march_date(17),
            "pending",
            "p1",
            None,
            9,
            12.0,
            108.0,
        ),
    ],
    "order_addresses": [
        ("o1", "c1", "delivered", True, *QUAY_ADDRESS, 1, 1),
        ("o2", "c2", "pending", True, " 1  QUAY", "norport", "Aldland", 1, 1),
        ("o3", "c1", "pending", False, None, None, None, 0, 0),
    ],
    "sales_rollup": [
        "level < 2 OR city = 'norport'",
        (0, None, None, None, 3, 2, 14, 160.0),
        (1, None, None, None, 1, 1, 9, 108.0),
        (1, "Aldland", None, None, 2, 2, 5, 52.0),
        (2, "Aldland", "norport", None, 1, 1, 2, 22.0),
        (3, "Aldland", "norport", march_date(10), 1, 1, 2, 22.0),
    ],
    "fulfilment_times": [
        ("Aldland", "to_ship", 1, 24.0, 24.0, 24.0),
        ("Aldland", "to_deliver", 1, 48.0, 48.0, 48.0),
    ],
    "order_backlog_daily": [
        "dayofmonth(day) IN (4, 17)",
        (march_date(4), "shipped", 1, 1),
        (march_date(17), "delivered", 1, 0),
        (march_date(17), "pending", 2, 1),
    ],
    "shared_addresses": [("1 quay", "norport", "aldland", 2, 2, 2)],
    "customer_rfm": [("c1", 14, 2, 138, 3, 3, 3), ("c2", 21, 1, 25, 1, 1, 1)],
    "cohort_retention": [
        (march_date(3), 0, 1, 1, 1.0, 1, 30.0),
        (march_date(3), 2, 1, 1, 1.0, 1, 108.0),
        (march_date(10), 0, 1, 1, 1.0, 1, 25.0),
    ],
    "user_orders": [
        ("u1", 1, 2, 1, 138.0, march_date(3), march_date(17)),
        ("u2", 1, 1, 1, 25.0, march_date(10), march_date(10)),
        ("u3", 1, 1, 1, 25.0, march_date(10), march_date(10)),
    ],
    "customer_activity": [
        ("c1", 1, 3, 1, 1, march_time(3, 9, 50), "web"),
        ("c2", 2, 2, 1, 1, march_time(3, 9, 55), "mobile"),
    ],
    "identity_clusters": [
        ("user", "u1", "c1", 1, 1),
        ("customer", "c1", "c1", 1, 1),
        *(("user", user, "c2", 2, 2) for user in ("u2", "u3")),
        *(("customer", customer, "c2", 2, 2) for customer in ("c2", "c3")),
    ],
    "top_products_by_country": [
        ("Aldland", 1, "p1", 3, 2, 0.6),
        ("Aldland", 2, "p2", 2, 2, 0.4),
        (None, 1, "p1", 9, 1, 1.0),
    ],
    "product_price_history": [
        ("p1", march_date(3), march_date(3), 10.0, None, 1, 2),
        ("p1", march_date(10), march_date(17), 12.0, 10.0, 2, 10),
        ("p2", march_date(3), march_date(10), 10.0, None, 2, 2),
    ],
    "product_orders_vs_stock": [
        ("p1", 3, 12, 15, 0, 10, 0, 5, 2, 0.0),
        ("p2", 2, 2, 0, 0, -3, 0, 3, 5, None),
    ],
    "products_bought_together": [
        ("p1", 1, "p2", 2, 2 / 3, 1.0),
        ("p2", 1, "p1", 2, 1.0, 1.0),
    ],
    "product_centrality": [("p1", 1, 2, 0.5), ("p2", 1, 2, 0.5)],
    "stock_on_hand": [
        ("p1", "w1", 4, 5, march_time(20, 8), 10, 14.0, False),
        ("p2", "w1", 1, 3, march_time(2, 8), 0, None, False),
    ],
    "stock_daily_ledger": [
        ("p1", "w1", march_date(1), 0, 10, 0, 10),
        ("p1", "w1", march_date(3), 10, 0, 2, 8),
        ("p1", "w1", march_date(10), 8, 0, 8, 0),
        ("p1", "w1", march_date(20), 0, 5, 0, 5),
        ("p2", "w1", march_date(2), 0, 3, 0, 3),
    ],
    "stockout_periods": [("p1", "w1", march_time(10, 13), march_time(20, 8), 0, 0)],
    "stock_age_fifo": [
        ("p1", "w1", march_date(20), 5, 5, 11),
        ("p2", "w1", march_date(2), 3, 3, 29),
    ],
    "oversold_orders": [("o3", "p1", march_time(17, 9), 9, 0, 9)],
    "session_summary": [
        (
            "u1",
            "s1",
            march_time(3, 9, 40),
            march_time(3, 9, 50),
            3,
            1,
            1,
            0,
            "login",
            "add_to_cart",
            "web",
            1,
        ),
        (
            "u2",
            "s2",
            march_time(3, 9, 48),
            march_time(3, 9, 55),
            2,
            1,
            1,
            0,
            "view_product",
            "add_to_cart",
            "mobile",
            1,
        ),
    ],
    "purchase_funnel": [
        (march_date(3), "web", 1, 1, 1, 1, 1),
        (march_date(3), "mobile", 1, 0, 0, 0, 0),
    ],
    "abandoned_carts": [("u2", "s2", 1, march_time(3, 9, 55), march_time(10, 12))],
    "order_attribution": [
        ("o1", "c1", march_time(3, 10), "u1", "s1", "web", march_time(3, 9, 50)),
        ("o2", "c2", march_time(10, 12), None, None, None, None),
        ("o3", "c1", march_time(17, 9), None, None, None, None),
    ],
    "active_users_rolling": [
        "day IN ('2025-03-03', '2025-03-09', '2025-03-10')",
        (march_date(3), 2, 2, 2, 2, 1.0),
        (march_date(9), 0, 2, 2, 0, 0.0),
        (march_date(10), 0, 0, 2, 0, 0.0),
    ],
    "peak_concurrent_sessions": [(march_date(3), 2, 2, march_time(3, 9, 48))],
    "order_status_history": [
        "order_id = 'o1'",
        ("o1", 1, "pending", march_time(3, 10), march_time(4, 10), 1, False),
        ("o1", 2, "shipped", march_time(4, 10), march_time(6, 10), 1, False),
        ("o1", 3, "delivered", march_time(6, 10), None, 1, False),
    ],
}


def write_shop_data(output_dir):
    headers, items, addresses = [], [], []
    for (
        batch_id,
        order_id,
        customer_id,
        day,
        status,
        total,
        load_timestamp,
        line_items,
        address,
    ) in ORDER_EVENTS:
        common_fields = {
            "batch_id": batch_id,
            "order_id": order_id,
            "load_timestamp": load_timestamp,
        }
        headers.append(
            common_fields
            | {
                "customer_id": customer_id,
                "order_date": march_date(day),
                "status": status,
                "total_amount": total,
            }
        )
        for index, (product_id, quantity, price) in enumerate(line_items):
            items.append(
                common_fields
                | {
                    "item_id": f"{batch_id}-{index}",
                    "product_id": product_id,
                    "quantity": quantity,
                    "price": price,
                }
            )
        if address:
            addresses.append(
                common_fields
                | dict(zip(("street", "city", "country"), address, strict=True))
            )
    movements = [
        dict(
            zip(
                (
                    "inventory_id",
                    "product_id",
                    "quantity_change",
                    "reason",
                    "timestamp",
                ),
                movement,
                strict=True,
            )
        )
        | {"warehouse_id": "w1", "load_timestamp": movement[-1]}
        for movement in STOCK_MOVEMENTS
    ]
    clicks = [
        dict(
            zip(
                ("user_id", "session_id", "platform", "user_agent", "activity_type"),
                click,
                strict=False,
            )
        )
        | {
            "timestamp": march_time(3, 9, click[-1]),
            "ip_address": "192.0.2.1",
            "load_timestamp": march_time(3, 10),
        }
        for click in CLICKS
    ]
    messages = make_deliveries(
        stock(),
        stock(),
        stock(inventory_id="i2", quantity_change=-2, timestamp="2025-03-03 11:00:00"),
    )
    return write_export(
        output_dir,
        order_header=[*headers, headers[3]],
        item=items,
        shipping_address=addresses,
        inventory=[*movements, movements[1]],
        user_activity=clicks,
        user_customer_bridge=[
            {"user_id": user_id, "customer_id": customer_id}
            for user_id, customer_id in [("u1", "c1"), ("u2", "c2"), ("u3", "c2")]
        ],
        user_customer_link=[{"user_id": "u3", "customer_id": "c3"}],
        topic_message=[*messages, messages[0]],
    )


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_shop_data(tmp_path_factory.mktemp("shop"))


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, shop_dir, name):
    first, *rest = EXPECTED[name]
    condition, expected = (
        (first, rest) if isinstance(first, str) else ("true", EXPECTED[name])
    )
    assert_same_rows(
        collect_sorted_rows(QUERIES[name](spark, shop_dir).filter(condition)), expected
    )


def test_load_gaps_reports_ongoing_gap_when_event_type_stops_loading(spark, tmp_path):
    def make_load_rows(hours):
        return [
            {"load_timestamp": march_time(1) + timedelta(hours=hour)} for hour in hours
        ] * 10

    # On March 2, orders have a one-hour gap and inventory events stop at noon.
    data_dir = write_export(
        tmp_path,
        order_header=make_load_rows(set(range(40)) - {30}),
        inventory=make_load_rows(range(36)),
    )
    assert collect_sorted_rows(
        load_gaps(spark, data_dir, now=march_time(2, 16, 30))
    ) == [
        ("inventory", march_time(2, 12), march_time(2, 16), 4, 20.0, True),
        ("order", march_time(2, 6), march_time(2, 7), 1, 5.0, False),
    ]
