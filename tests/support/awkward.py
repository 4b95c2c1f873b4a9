"""Small edge-case input tables. All rows, including the malformed CSV, are synthetic.

Timestamps fall on and around every window boundary, strings cover many special cases, and one shared
account skews the data with a third of the rows, many of them exact duplicates.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.churn.trees import Node
from holdfast.sources import schemas
from holdfast.vocabulary import CHANNELS, EVENT_TYPES, NUMERIC_FEATURES, PROMO_TYPES

SHARED_ACCOUNT_ID = 7
USER_IDS = (-(2**63), -3, -2, 0, *range(1, 120), 2**63 - 1)
# These two characters sort in opposite orders by code point and by UTF-16 code unit.
_HIGH_CODE_POINT_CHARS = ("\uffee", "\U0001f600")
EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    'a,"b"',
    "two\nlines\r\n",
    "\r",
    "back\\",
    "it's",
    *_HIGH_CODE_POINT_CHARS,
)
REGIONS = (*["EU", "APAC"] * 4, "eu", "EU ", *EDGE_CASE_STRINGS)
PLANS = (*["free", "pro", "enterprise"] * 3, "Enterprise", "enterprise ", "", None)
ACQUISITION_CHANNELS = ("organic", "organic", "paid", "paid_social", "null", None)

_ONE_MICROSECOND = timedelta(microseconds=1)
_BOUNDARY_INTERVALS = [
    timedelta(minutes=30),
    timedelta(days=7),
    timedelta(days=30),
    timedelta(days=45),
]
_BOUNDARY_DATES = [
    datetime(2024, month, day) + timedelta(days=offset_days)
    for month, day in ((3, 31), (5, 15), (5, 30), (6, 29))
    for offset_days in (-90, -45, -44, -30, 0, 1, 45, 46)
]
# One timestamp in the US daylight saving gap, followed by three outliers.
_EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(1969, 12, 31, 23, 45),
    datetime(2000, 1, 1),
    datetime(2031, 1, 1),
]

_NODE_ARROW_TYPE = pa.struct(
    zip(
        Node._fields,
        [pa.string(), pa.float64(), *[pa.int32()] * 3, pa.float64(), pa.int64()],
    )
)

DELIVERIES = [
    (
        "users",
        'ACQ_channel,user_id,note,region,plan_at_signup,"signup_date"\r\n'
        "paid,1,,EU,free,2024-07-01\r\n"
        'paid,1,"x,y","say ""hi""", pro ,2024-07-02 10:00:00\r\n'
        "\r\n"
        ',2,,"",,\r\n'
        "paid,,,EU,free,2024-07-01\r\n"
        "paid,1000,,Zürich,pro,2024-03-10 02:30:00",
    ),
    (
        "users",
        "user_id,signup_date,region,plan_at_signup,acq_channel\n2,,APAC,pro,\n9,,,,\n",
    ),
    ("users", "user_id,signup_date,region,plan_at_signup\n3,2024-07-01,EU,free\n"),
    (
        "events",
        "user_id,event_time,channel,event_type,event_value\n"
        "1,2024-07-02,web,view,1.5\n1,2024-07-02,web,view,1.5\n1000,2024-06-04,web,view,-2\n"
        "user_id,event_time,channel,event_type,event_value\n"
        ',,,,\n \n"5","2024-07-01 23:59:59","""","a,b","007.50"\n'
        '1,2024-07-02,"open,view,1\n1,2024-07-02,"web"x,view,1\n1,2024-07-02,we"b,view,1\n'
        "1,2024-07-02,web,view\n1,2024-07-02,web,view,1,\n"
        "1,2024-02-30,web,view,1\n1,2024-07-02 24:00:00,web,view,1\n1,2024-7-2,web,view,1\n"
        "1,2024-07-02 23:59:60,web,view,1\n1,2024-07-02T10:00:00,web,view,1\n"
        "+1,2024-07-02,web,view,1\n 1,2024-07-02,web,view,1\n1.0,2024-07-02,web,view,1\n"
        "9223372036854775808,2024-07-02,web,view,1\n\u0661,2024-07-02,web,view,1\n"
        "1,2024-07-02,web,view,1e3\n1,2024-07-02,web,view,.5\n1,2024-07-02,web,view,NaN\n"
        "1,2024-07-02,w\reb\u2028,view,1\n1,2024-07-02,web,view,1\u2028\n",
    ),
    ("events", "event_value,event_type,channel,event_time,user_id"),
    ("events", "\nuser_id,event_time,channel,event_type,event_value\n1,,,,\n"),
    ("events", ""),
    (
        "orders",
        "order_amount,USER_ID,order_time\n-0.25,1,2024-04-05\n3,1,2024-04-04 23:59:59\n",
    ),
    (
        "campaigns",
        "user_id,campaign_time,promo_type,treatment\n4,,discount,0\n4,,push,2147483648",
    ),
    ("returns", "user_id\n1\n"),
]

SCENARIOS = [
    (None, None, None, None),
    ([], [None], [], [None]),
    (["EU", "EU", None], ["free", "pro"], None, [0.25, 0.25, None]),
    (["", "eu", "nowhere"], None, ["organic", "null"], [0.25, 0.5]),
    (["nowhere"], None, None, [0.5]),
]


def write_raw_tables(folder: Path, **rows_by_feed: list[tuple]) -> str:
    """Write the five raw tables from tuples. Omitted feeds are written as empty tables."""
    folder.mkdir(exist_ok=True)
    for feed in schemas.FEEDS:
        write_raw_parquet_file(
            folder / f"{feed.table_name}.parquet", feed, rows_by_feed.get(feed.name, [])
        )
    return str(folder)


def write_raw_parquet_file(path: Path, feed: schemas.Feed, rows: list[tuple]) -> None:
    """Write one Parquet file of a raw table, filling missing trailing columns with nulls."""
    schema = to_arrow_schema(feed.table_schema)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    write_raw_tables(folder, **_generate_raw_rows(rng))
    feeds, csv_texts = zip(*DELIVERIES)
    regions, plans, channels, reductions = zip(*SCENARIOS)
    trees = [generate_random_tree(rng, depth % 6) for depth in range(12)]
    extra_tables = {
        "landing_files": {
            "file_id": range(-1, len(csv_texts) - 1),
            "target_table": feeds,
            "delivered_at": [
                datetime(2024, 3, 10, 2, 30) - n * _ONE_MICROSECOND
                for n in range(len(csv_texts))
            ],
            "csv_text": csv_texts,
        },
        "model_trees": {
            "tree_id": range(len(trees)),
            "nodes": pa.array(trees, pa.list_(_NODE_ARROW_TYPE)),
        },
        "whatif_rates": {"churn_reduction": [0.0, 0.05, 0.5]},
        "whatif_scenarios": {
            "scenario_id": range(len(SCENARIOS)),
            "regions": regions,
            "plans": plans,
            "acq_channels": channels,
            "reductions": reductions,
        },
    }
    for name, columns in extra_tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    """Write the edge-case model and what-if settings, with empty raw and landing file tables."""
    write_edge_case_tables(folder)
    landing_path = folder / "landing_files.parquet"
    pq.write_table(pq.read_table(landing_path).slice(0, 0), landing_path)
    return write_raw_tables(folder)


def generate_random_tree(
    rng: random.Random, max_depth: int, numeric_features=NUMERIC_FEATURES
) -> list[Node]:
    """Generate a random tree with few enough features that paths split on some more than once."""
    indicators = [
        "cat__region_EU",
        "cat__plan_at_signup_",
        "cat__acq_channel_paid_social",
    ]
    features = [
        rng.choice(indicators),
        *(f"num__{name}" for name in rng.sample(numeric_features, 3)),
    ]
    nodes = []

    def build_subtree(depth: int) -> int:
        node_index = len(nodes)
        nodes.append(
            Node.leaf(rng.randint(-40_000, 40_000) / 65_536, rng.randint(1, 50))
        )
        if depth and (node_index == 0 or rng.random() < 0.8):
            left = build_subtree(depth - 1)
            right = build_subtree(depth - 1)
            feature = rng.choice(features)
            threshold = (
                0.5
                if feature in indicators
                else float(rng.choice([0, 1, 1, 2, 30, 90]))
            )
            default_child = rng.choice([left, right])
            cover = nodes[left].cover + nodes[right].cover
            nodes[node_index] = Node(
                feature, threshold, left, right, default_child, None, cover
            )
        return node_index

    build_subtree(max_depth)
    return nodes


def _generate_raw_rows(rng: random.Random) -> dict[str, list[tuple]]:
    last_timestamps = {}

    def generate_timestamp(user_id: int | None) -> datetime | None:
        """Generate a timestamp, usually on a boundary or one boundary interval from the user's previous row."""
        base_time = rng.choice(
            _BOUNDARY_DATES
            + _EDGE_CASE_TIMESTAMPS[: 1 if user_id and user_id % 4 else None]
        )
        if user_id in last_timestamps and rng.random() < 0.7:
            base_time = last_timestamps[user_id] + rng.choice(
                [-1, -1, 0, 1]
            ) * rng.choice(_BOUNDARY_INTERVALS)
        last_timestamps[user_id] = (
            base_time + rng.choice([-1, 0, 0, 0, 1]) * _ONE_MICROSECOND
        )
        return None if rng.random() < 0.04 else last_timestamps[user_id]

    def generate_amount() -> float | None:
        return rng.choice(
            [None, 0.0, -2.5, *(rng.randint(1, 400) / 8 for _ in range(5))]
        )

    activity = {"events": [], "orders": [], "campaigns": []}
    for _ in range(1_500):
        user_id = (
            SHARED_ACCOUNT_ID
            if rng.random() < 0.2
            else rng.choice((*USER_IDS[:100], None, 1000))
        )
        feed = rng.choice(["events", "events", "events", "orders", "campaigns"])
        values_by_feed = {
            "events": (
                rng.choice((*CHANNELS * 4, "start", "converted", *EDGE_CASE_STRINGS)),
                rng.choice(
                    (*EVENT_TYPES * 2, *EVENT_TYPES[:4] * 2, "View", "view ", "", None)
                ),
                generate_amount(),
            ),
            "orders": (generate_amount(),),
            "campaigns": (
                rng.choice((*PROMO_TYPES, "Discount", None)),
                rng.choice([1, 0, None]),
            ),
        }
        if feed != "campaigns" or user_id is None or user_id % 3:
            load_date = date(2024, 6, 26) + timedelta(days=rng.randint(0, 3))
            activity[feed].append(
                (user_id, generate_timestamp(user_id), *values_by_feed[feed], load_date)
            )

    duplicate_time = datetime(2024, 6, 20, 12)
    duplicate_load_date = date(2024, 6, 21)
    activity["events"] += [
        (
            SHARED_ACCOUNT_ID,
            duplicate_time,
            "web",
            "support_ticket",
            1.0,
            duplicate_load_date,
        )
    ] * 500
    activity["events"] += [(None, None, None, None, None, duplicate_load_date)] * 2
    activity["orders"] += [
        (SHARED_ACCOUNT_ID, duplicate_time, 10.0, duplicate_load_date)
    ] * 150
    activity["campaigns"] += [
        (SHARED_ACCOUNT_ID, duplicate_time, "push", 1, duplicate_load_date)
    ] * 40
    users = [
        (
            user_id,
            generate_timestamp(None),
            *map(rng.choice, (REGIONS, PLANS, ACQUISITION_CHANNELS)),
        )
        for user_id in USER_IDS
        if user_id != 9
    ]
    label_values = (*[0] * 9, *[1] * 5, None, 2)
    labels = [
        (user_id, rng.choice(label_values))
        for user_id in (*USER_IDS, 1000)
        if user_id % 11
    ]
    return {"users": [*users, (9,)], "labels": labels, **activity}
