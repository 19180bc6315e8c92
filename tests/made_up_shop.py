"""Small edge-case shop dataset. All data is synthetic, including ID numbers and malformed logs."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfpick.sources.shop import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}

# IDs that differ only in case or padding, sort differently as text, or use non-BMP characters.
EDGE_CASE_IDS = [
    "100",
    "99",
    "Z",
    "a",
    "A",
    "a ",
    "",
    "-",
    "é",
    "Ａ",
    "\U0001f600",
    "it's",
    "x\ny",
]
BOUNDARY_TIMES = [
    datetime(2024, month, day) + timedelta(seconds=seconds)
    for month, day in ((1, 1), (3, 1), (5, 4), (5, 18), (6, 1))
    for seconds in (-1, 0)
]
IDNOS = [
    None,
    "",
    "00010119",
    "000101********001X",
    "000101１９９００６０１001X",
    "000101 9900601001X",
    "000101199013450010",
    "000101203001010010",
    "000101900601001",
    *(
        f"000101{2024 - age}060{day}001X"
        for age in (10, 18, 23, 35, 50, 70)
        for day in (1, 2)
    ),
]
EDGE_CASE_TIMES = [
    "1713607475000",
    "2024-05-01",
    "2024-02-30T10:00:00",
    "2024-05-01T24:00:00",
    "2024-05-01T10:00:60",
    "2024-5-01T10:00:00",
    "2024-05-01T10:00:00Z",
    "2024-05-01T10:00:00.5",
    "2024-05-01T10:00:00 ",
    "0000-01-01T00:00:00",
    "1500-03-01T00:10:00",
    "1970-01-01T00:00:33",
    "2024-03-10T02:30:00",
    "2031-01-01T23:47:19",
    "",
]
EDGE_CASE_LINES = [
    "",
    "     ",
    "BROWSE 2024-05-01T10:00:00 c1 g1",
    "BROWSE 2024-05-01T10:00:00 c1 g1    ",
    "BROWSE 2024-05-01T10:00:00 c1 g1 \t",
    "BROWSE\t2024-05-01T10:00:00\tc1\tg1\tapp",
    " 2024-05-01T10:00:00 c1 g1 app",
    "BROWSE  2024-05-01T10:00:00 c1 g1 app",
    'BUY 2024-05-01T10:00:00 c1 g1 "app one" from="banner,2"',
    "﻿BROWSE 2024-05-01T10:00:00 c1 g1 app",
    "BROWSE 2024-05-01T10:00:00 c1 g1 " + "x" * 5000,
]


def write_shop(output_dir: Path, **tables: list[tuple]) -> str:
    """Write each shop table to Parquet. Omitted tables are written with no rows."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        fields = [field.split() for field in schema.split(", ")]
        schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_log_rows(lines: list[str], log_date: date = date(2024, 5, 1)) -> list[tuple]:
    return [(f"web-{log_date}.log", log_date, line) for line in lines]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, orphaned foreign keys and boundary values.

    Each fact table is skewed, with one hot key in about a third of its rows.
    """
    rng = random.Random(11)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def sample_skewed(values):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def sample_timestamp(start: datetime) -> datetime:
        span_seconds = int((datetime(2024, 6, 1) - start).total_seconds())
        timestamp = start + timedelta(seconds=rng.randrange(span_seconds))
        return rng.choice(BOUNDARY_TIMES) if rng.random() < 0.15 else timestamp

    good_ids = [f"g{i}" for i in range(150)] + EDGE_CASE_IDS
    cust_ids = [f"c{i}" for i in range(90)] + EDGE_CASE_IDS
    goods = [
        (
            good_id,
            maybe_null(
                Decimal(rng.choice([0, 5, 1999, 250_00, 999_999_999_999])) / 100
            ),
            1 if good_id in ("g0", "g1") else rng.choice([1] * 12 + [0, 2, None]),
            rng.choice([None, "", " padded ", 'a, "b"\nc', "茶壺", "n" * 3000]),
        )
        for good_id in good_ids
    ]

    def generate_profile() -> tuple:
        values = (
            rng.choice([1] * 8 + [0, -1, 2]),
            sample_skewed(
                [
                    "Acme",
                    "acme",
                    "Acme ",
                    "",
                    "Café",
                    "Café",
                    "Zed",
                    "\U0001f600",
                    "Ａ",
                ]
            ),
            sample_skewed([1, 2, 0]),
            sample_skewed([10, 20]),
            sample_skewed([100, 200, 300, 400]),
            rng.choice([-5, 99, 100, 499, 500, 999, 1000]),
            sample_timestamp(datetime(2023, 1, 1)),
            sample_timestamp(datetime(2023, 6, 1)),
            rng.choice(IDNOS),
            rng.choice([-1, 99, 100, 499, 500]),
            *(rng.randrange(3) for _ in range(3)),
            rng.choice([0, 499, 500]),
            *(rng.randrange(6) for _ in range(2)),
        )
        return tuple(map(maybe_null, values))

    identical_profiles = [(f"twin{i}", 1) for i in range(14)]
    customers = [
        (cust_id, *generate_profile()) for cust_id in cust_ids
    ] + identical_profiles

    ord_ids = [7_300_000_000_000 + i for i in range(300)]
    shop_orders = [(ord_ids[0], "c0", datetime(2024, 4, 1))] + [
        (
            ord_id,
            maybe_null(sample_skewed([*cust_ids, "deleted"])),
            maybe_null(sample_timestamp(datetime(2024, 4, 1))),
        )
        for ord_id in ord_ids[1:]
    ]
    order_items = [
        (
            maybe_null(sample_skewed([*ord_ids[:-20], 5])),
            maybe_null(sample_skewed([*good_ids, "deleted"])),
            maybe_null(rng.choice([1, 1, 1, 2, 3, 0, -2])),
        )
        for _ in range(1500)
    ]
    order_items += order_items[:60]
    order_items += [(ord_ids[1], "no amounts", None), (ord_ids[2], "g2", 2**31 - 1)]

    buyer_by_order = dict(order[:2] for order in shop_orders)
    pairs = [
        (buyer_by_order.get(ord_id), good_id)
        for ord_id, good_id, _ in order_items[:400]
    ]
    pairs += [
        (sample_skewed([*cust_ids, "C1"]), sample_skewed([*good_ids, "null"]))
        for _ in range(900)
    ]
    action_log, interactions = make_log_rows(EDGE_CASE_LINES), []
    for cust_id, good_id in pairs:
        time = sample_timestamp(datetime(2024, 4, 20))
        for _ in range(rng.randrange(1, 5)):
            action = rng.choice(
                ["BROWSE", "BROWSE", "COLLECT", "BUYCAR", "BUY", "SHARE", "browse"]
            )
            raw_time = (
                rng.choice(EDGE_CASE_TIMES) if rng.random() < 0.04 else time.isoformat()
            )
            line = f"{action} {raw_time} {cust_id} {good_id} app".replace("\n", "")
            log_date = max(
                time.date() + timedelta(rng.choice([0, 0, 3])), date(2024, 4, 20)
            )
            action_log += make_log_rows([line], min(log_date, date(2024, 5, 31)))
            interactions.append((cust_id, good_id, time))
            time += timedelta(seconds=rng.choice([0, 60, 1800, 1801, 86400, 86401]))
    action_log += action_log[:80]
    action_log += make_log_rows(
        [row[2] for row in action_log[60:120]], date(2024, 5, 30)
    )

    ordered_at = {ord_id: time for ord_id, _, time in shop_orders}
    events = [
        (buyer_by_order.get(o), good_id, ordered_at.get(o))
        for o, good_id, _ in order_items[:300]
    ]
    events += interactions[::5] + interactions[:1] * 250
    impressions = [
        (
            9_000_000_000 + i,
            *map(
                maybe_null,
                (cust_id, good_id, sample_skewed(["hot", "group", "als", "ALS", ""])),
            ),
            maybe_null(rng.randint(-1, 12)),
            time
            and time
            - timedelta(seconds=rng.choice([-1e-6, 0, 1800, 1800.5, 86400, 86401])),
        )
        for i, (cust_id, good_id, time) in enumerate(events)
    ]
    return {
        "impressions": impressions,
        "goods": goods,
        "customs": customers,
        "shop_orders": shop_orders,
        "order_items": order_items,
        "action_log": action_log,
    }
