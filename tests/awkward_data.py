"""Generate a small synthetic dataset covering the edge cases that the tables allow.

Values are drawn from narrow ranges, so ties, boundary values, duplicate keys, nulls and empty strings
are common. Keys are skewed: one hot key of each type accounts for about a third of the rows. Some
payloads and archive objects are deliberately corrupted.
"""

import json
import random
from datetime import timedelta

from tests.samples import (
    ABSENT,
    activity,
    line_item,
    order,
    payload,
    stock,
    utc,
    write_export,
)

_LOAD_TIMES = [
    utc(2025, 1, 2),
    utc(2025, 2, 14, 18),
    utc(2025, 2, 17, 6),
    utc(2025, 3, 3),
    utc(2025, 3, 12),
]
_LOAD_TIMES += [utc(2025, 3, day) for day in (24, 25, 26, 27, 29, 30, 31)]
_TOPIC_DAYS = [utc(2025, 4, day) for day in (1, 2, 4, 7)]
_MINUTE_OFFSETS = (-60, -30, 0, 0, 0, 1, 5, 30, 31, 60, 120, 121, 720)
_STATUSES = ("pending", "pending", "processing", "shipped", "delivered", "Pending", "")
_ACTIVITIES = (
    "login",
    "view_product",
    "view_product",
    "add_to_cart",
    "add_to_cart",
    "remove_from_cart",
    "logout",
    "",
)
_STREETS = (
    "1 Caf\u00e9 Row",
    " 1  CAFE\u0301\trow\n",
    "1 caf\u00e9 row",
    '2 "Old" Lane',
    " ",
    "",
)
_PRICES = (0.0, 1.005, 2.675, 9.99, 9.99, -0.125, 20.0)


class _RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.06 else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def key(self, prefix, count):
        if self.random() < 0.33:
            return f"{prefix}-hot"
        return self.pick(
            [
                "",
                "0f8fad5b-d9cb-469f-a165-70867728950E",
                *(f"{prefix}{n}" for n in range(count)),
            ]
        )

    def moment(self, days):
        jitter = timedelta(microseconds=self.choice((0, 0, 0, 0, 1, -1)))
        return (
            self.choice(days) + timedelta(minutes=self.choice(_MINUTE_OFFSETS)) + jitter
        )

    def event_time(self, days):
        return self.maybe(
            self.moment(
                days if self.random() < 0.95 else [utc(1970, 1, 1), utc(2035, 1, 1)]
            )
        )

    def lineage(self):
        return {
            "source_file": "made_up",
            "batch_id": f"{self.getrandbits(48):x}",
            "load_timestamp": self.moment(_LOAD_TIMES),
        }

    def header(self, days):
        order_time = self.event_time(days)
        return {
            "order_id": self.key("o", 90),
            "customer_id": self.key("c", 12),
            "order_date": order_time and order_time.date(),
            "status": self.pick(_STATUSES),
            "total_amount": self.pick(_PRICES),
        }

    def lines(self):
        return [
            {
                "product_id": self.key("p", 14),
                "product_name": self.pick(("Mat", "mat", "")),
                "quantity": self.pick((1, 1, 2, 7, 0, -1)),
                "price": self.pick(_PRICES),
            }
            for _ in range(self.choice((0, 1, 1, 2, 3, 5, 25)))
        ]

    def address(self):
        return {
            "street": self.pick(_STREETS),
            "city": self.pick(("Norport", "NORPORT")),
            "country": self.pick(("A", "a", "B")),
        }

    def movement(self, days):
        return {
            "inventory_id": self.key("i", 40),
            "product_id": self.key("p", 6),
            "warehouse_id": self.key("w", 0),
            "quantity_change": self.pick((-101, -6, -5, -2, -1, 0, 1, 3, 5, 6, 100)),
            "reason": self.pick(
                ("restock", "sale", "sale", "return", "damage", "Sale")
            ),
            "timestamp": self.event_time(days),
        }

    def click(self, days):
        return {
            "user_id": self.key("u", 12),
            "activity_type": self.pick(_ACTIVITIES),
            "ip_address": self.pick(("192.0.2.1", "192.0.2.2", "")),
            "user_agent": self.pick(("Browser/1", "null")),
            "timestamp": self.event_time(days),
            "session_id": self.key("s", 3),
            "platform": self.pick(("web", "mobile", "tablet", "tv")),
        }

    def with_copies(self, rows):
        rows = rows + [self.choice(rows) for _ in range(len(rows) // 10)]
        self.shuffle(rows)
        return rows


def _generate_loaded_tables(gen):
    tables = {
        name: []
        for name in (
            "order_header",
            "item",
            "shipping_address",
            "inventory",
            "user_activity",
        )
    }
    for _ in range(300):
        header = gen.header(_LOAD_TIMES)
        lineage = gen.lineage()
        if header["status"] == "Pending" and header["customer_id"] in (
            "c-hot",
            "c1",
            "c2",
            "c3",
            "",
            None,
        ):
            header["status"] = "cancelled"
        child_fields = {"order_id": header["order_id"], **lineage}
        rows_by_table = {
            "order_header": [header | lineage],
            "item": [
                {"item_id": f"{gen.getrandbits(48):x}", **item, **child_fields}
                for item in gen.lines()
            ],
            "shipping_address": [
                {
                    "shipping_address_id": f"{gen.getrandbits(48):x}",
                    **gen.address(),
                    **child_fields,
                }
            ],
        }
        for name, rows in rows_by_table.items():
            tables[name] += rows if gen.random() < 0.93 else []
    tables["inventory"] = [
        row | gen.lineage()
        for row in gen.with_copies([gen.movement(_LOAD_TIMES) for _ in range(400)])
    ]
    tables["user_activity"] = [
        {"user_activity_id": f"a{i}", **row, **gen.lineage()}
        for i, row in enumerate(
            gen.with_copies([gen.click(_LOAD_TIMES) for _ in range(900)])
        )
    ]
    return {name: gen.with_copies(rows) for name, rows in tables.items()}


def _generate_archive(gen, tables):
    """Build archive objects from a sample of rows, deleting some of those rows from `tables` in place."""
    objects = []
    for name, rows in tables.items():
        prefix = "order" if name == "order_header" else name
        for row in gen.sample(rows, 40):
            if gen.random() < 0.3:
                rows[:] = [other for other in rows if other != row]
            for _ in range(gen.choice((1, 1, 2))):
                record = {
                    key: value
                    for key, value in row.items()
                    if key != "load_timestamp" or gen.random() < 0.7
                }
                content = json.dumps(record, indent=4, sort_keys=True, default=str)
                corrupt_variants = (
                    content[:-5],
                    "",
                    content.replace("batch_id", "batch"),
                    content.replace("item_id", "id"),
                    f"{content} x",
                )
                objects.append(
                    {
                        "path": (
                            gen.choice((f"{prefix}/a.json", f"{prefix}/b.json"))
                            if gen.random() < 0.95
                            else prefix
                        ),
                        "written_at": gen.moment(_LOAD_TIMES[-3:]),
                        "content": (
                            content
                            if gen.random() < 0.85
                            else gen.choice(corrupt_variants)
                        ),
                    }
                )
    return gen.with_copies(objects)


def _generate_topic_messages(gen, inventory):
    events = [
        order(
            **gen.header(_TOPIC_DAYS), items=gen.lines(), shipping_address=gen.address()
        )
        for _ in range(250)
    ]
    events += [stock(**gen.movement(_TOPIC_DAYS)) for _ in range(300)]
    events += [
        stock(**{key: row[key] for key in gen.movement(_TOPIC_DAYS)})
        for row in gen.sample(inventory, 20)
    ]
    for _ in range(600):
        click = gen.click(_TOPIC_DAYS)
        events.append(
            activity(
                metadata={key: click.pop(key) for key in ("session_id", "platform")},
                **click,
            )
        )
    burst_start = utc(2025, 4, 2, 8)
    events += [
        activity(
            user_id=f"b{n % 13}", timestamp=burst_start + timedelta(seconds=30 * n)
        )
        for n in range(40)
    ]
    events += [
        activity(
            user_id="marathon", timestamp=utc(2025, 4, 1, 9) + timedelta(minutes=30 * n)
        )
        for n in range(130)
    ]
    events += [
        order(
            status=ABSENT,
            items=[line_item(price=ABSENT), line_item(price=ABSENT, quantity=ABSENT)],
        ),
        order(items=ABSENT, shipping_address=ABSENT),
        order(customer_id=ABSENT, total_amount="n/a"),
        order(items=[5, line_item(quantity=2.5)], coupon={"code": None}),
        stock(reason=ABSENT, items=[{"gift": True}, 7]),
        activity(metadata={"platform": "web", "build": 4}),
        activity(metadata="web", timestamp=17),
        order(event_type="Order"),
    ]
    payloads = [
        json.dumps(event, default=str, indent=gen.choice((None, 2)))
        for event in gen.with_copies(events)
    ]
    payloads += [
        "",
        "null",
        "[{}]",
        payloads[0][:-1],
        f"{payloads[0]} x",
        b'{"event_type": "order\xff"}',
    ]
    message_ids = gen.sample(range(10**6), len(payloads))
    return gen.with_copies(
        [
            {
                "message_id": message_id,
                "publish_time": gen.moment([*_TOPIC_DAYS, _LOAD_TIMES[-1]]),
                "ordering_key": gen.key("k", 300),
                "payload": payload(text),
            }
            for message_id, text in zip(message_ids, payloads, strict=True)
        ]
    )


def write_edge_case_data(output_dir, seed=7):
    gen = _RandomDataGenerator(seed)
    tables = _generate_loaded_tables(gen)
    archive = _generate_archive(gen, tables)
    chain_edges = [
        {"user_id": f"x{n // 2}", "customer_id": f"x{(n + 1) // 2}"} for n in range(60)
    ]
    bridge_rows = [
        {
            "user_customer_bridge_id": gen.key("b", 60),
            "user_id": gen.key("u", 16),
            "customer_id": gen.key("c", 16),
        }
        for _ in range(40)
    ]
    link_rows = [
        {"user_id": gen.key("u", 60), "customer_id": gen.key("c", 60)}
        for _ in range(30)
    ]
    return write_export(
        output_dir,
        **tables,
        archive_object=archive,
        topic_message=_generate_topic_messages(gen, tables["inventory"]),
        user_customer_bridge=gen.with_copies(bridge_rows + chain_edges[::2]),
        user_customer_link=gen.with_copies(link_rows + chain_edges[1::2]),
    )
