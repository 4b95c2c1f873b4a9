"""Test the output of the data quality checks and the error bounds of the heavy-hitter sketch."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast.quality import queries
from holdfast.quality.accounts import find_heavy_hitters
from holdfast.quality.checks import check_raw_data
from holdfast.sources.raw import RawData
from holdfast.sources.schemas import SchemaError
from tests.support.awkward import write_raw_tables


def assert_finds_heavy_hitters(heavy_hitters, events):
    true_counts = (
        events.select("user_id").dropna().toArrow().to_pandas().user_id.value_counts()
    )
    total = true_counts.sum()
    rows = heavy_hitters.collect()
    assert set(true_counts.index[true_counts * 1000 >= total]) <= {
        row.user_id for row in rows
    }
    for user_id, estimate, reported_total in rows:
        assert reported_total == total and true_counts[user_id] >= 0.0005 * total
        assert 0 <= estimate - true_counts[user_id] <= 0.0005 * total


def test_invalid_rows_are_stored_with_failed_check_names(spark, table, tmp_path):
    valid_order = (1, datetime(2024, 2, 1, 23), 5.0, date(2024, 2, 2))
    orders = [
        valid_order,
        valid_order,
        valid_order,
        (1, datetime(2024, 1, 1), None, date(2024, 1, 3)),
    ]
    folder = write_raw_tables(
        tmp_path, users=[(1, datetime(2024, 1, 2))], orders=orders
    )
    check_raw_data(RawData(spark, folder), table)
    failures = table.read().select("table_name", "checks", "copies", "order_time")
    assert sorted(failures.collect()) == [
        (
            "raw_orders",
            ["before_signup", "late", "null_value"],
            1,
            datetime(2024, 1, 1),
        ),
        ("raw_orders", ["surplus_copies"], 2, datetime(2024, 2, 1, 23)),
    ]


def test_schema_mismatch_aborts_checks_before_writing(spark, table, tmp_path):
    folder = write_raw_tables(tmp_path)
    pq.write_table(pa.table({"user_id": ["1"]}), tmp_path / "raw_orders.parquet")
    with pytest.raises(SchemaError, match="raw_orders: user_id should be bigint"):
        check_raw_data(RawData(spark, folder), table)
    assert not table.exists()


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir", "empty_dir"])
def test_heavy_users_finds_all_heavy_hitters(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_finds_heavy_hitters(
        queries.heavy_users(spark, folder), RawData(spark, folder).events
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    hot_user_cases = "CASE WHEN id % 1000 = 1 THEN -1 WHEN id % 2500 = 2 THEN -2 WHEN id % 3 = 0 THEN -3"
    events = spark.range(600_000).selectExpr(f"{hot_user_cases} ELSE id END AS user_id")
    assert_finds_heavy_hitters(find_heavy_hitters(events), events)
