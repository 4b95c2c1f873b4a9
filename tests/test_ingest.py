"""Tests for loading, merging and exporting CSV files. All file contents are synthetic."""

import gzip
import re
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

from holdfast.features.incremental import update_facts_incrementally
from holdfast.ingest.deliveries import Deliveries
from holdfast.ingest.export import export_tables
from holdfast.ingest.intake import ingest_new_files
from holdfast.ingest.load import load_deliveries
from holdfast.ingest.sql import LOAD_RAW_TABLES
from holdfast.ingest.users import merge_users
from holdfast.sources import published
from holdfast.sources.landing import LandingFolder
from holdfast.sources.raw import RawData, open_raw
from holdfast.sources.schemas import EVENTS, FEEDS, LABELS, USERS
from holdfast.sources.tables import CsvTable
from tests.support.awkward import EDGE_CASE_STRINGS, write_raw_tables
from tests.support.compare import assert_same_rows, run_sql
from tests.support.failures import stopped_at_publish

USER_HEADER = "user_id,signup_date,region,plan_at_signup,acq_channel\n"
LABEL_CSV = "user_id,is_churn\n1,0\n"


def create_deliveries(spark, landing_dir: Path, files: dict[str, str]) -> Deliveries:
    landing_dir.mkdir(exist_ok=True)
    for name, text in files.items():
        (landing_dir / name).write_text(text, newline="")
    return Deliveries.read(LandingFolder(spark, str(landing_dir)))


def test_rejected_records_include_source_location_and_reason(awkward):
    rejected = Deliveries.read(awkward.landing()).rejected(FEEDS).collect()
    reasons = {row.text: row.reason for row in rejected}
    assert reasons['1,2024-07-02,"open,view,1'] == "broken quoting"
    assert reasons["1,2024-07-02,web,view"] == "wrong number of fields"
    assert reasons["1,2024-02-30,web,view,1"] == "unreadable event_time"
    assert reasons["4,,push,2147483648"] == "unreadable treatment"
    assert (
        "users",
        1,
        2,
        "header lacks acq_channel",
        "3,2024-07-01,EU,free",
    ) in rejected


def test_file_split_across_partitions_preserves_header_and_line_numbers(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    text = "IS_CHURN,user_id\r\n" + "".join(f"1,{line}\r\n" for line in range(2, 2_000))
    name = "labels_20240704T010000_5.csv"
    deliveries = create_deliveries(session, tmp_path, {name: text, "log.txt": "x"})
    assert (
        LandingFolder(session, str(tmp_path)).lines().select("block").distinct().count()
        > 10
    )
    records = deliveries.accepted(LABELS).select("line", "user_id").collect()
    assert sorted(records) == [(line, line) for line in range(2, 2_000)]
    assert deliveries.files().collect() == [
        ("labels", 5, datetime(2024, 7, 4, 1), name)
    ]


def test_extracts_without_filename_timestamps_load_as_raw_tables(
    spark, warehouse, tmp_path
):
    orders_csv = "order_amount,user_id,order_time\n9.5,1,2024-02-03\n"
    create_deliveries(
        spark,
        tmp_path,
        {"users.csv": USER_HEADER + "1,,EU,,\n", "orders.csv": orders_csv},
    )
    report = load_deliveries(LandingFolder(spark, str(tmp_path)), warehouse)
    assert sorted(row[:4] for row in report.collect()) == [
        ("orders", 1, 1, 0),
        ("users", 1, 1, 0),
    ]
    order = open_raw(spark, warehouse.location).orders.first()
    assert order[:3] == (1, datetime(2024, 2, 3), 9.5) and order.load_date is not None


def test_load_accepts_uppercase_and_date_only_filenames(spark, warehouse, tmp_path):
    names = ("labels.csv", "labels_20240704.csv", "LABELS_20240704T010000_3.CSV")
    files = (
        create_deliveries(spark, tmp_path, dict.fromkeys(names, LABEL_CSV))
        .files()
        .collect()
    )
    assert {row.file_name: row.delivered_at for row in files}[names[1]] == datetime(
        2024, 7, 4
    )
    (tmp_path / "labels.csv.gz").write_bytes(gzip.compress(LABEL_CSV.encode()))
    report = load_deliveries(LandingFolder(spark, str(tmp_path)), warehouse)
    assert report.first()[:4] == ("labels", 4, 4, 0)


@pytest.mark.parametrize(
    "name", ["labels_final_v2.csv", "Labelsold.csv", "labels_20241399.csv"]
)
def test_invalid_filename_with_feed_prefix_raises(spark, tmp_path, name):
    with pytest.raises(Exception, match=f"badly named delivery: {name}"):
        create_deliveries(spark, tmp_path, {name: LABEL_CSV})


def test_ingest_handles_reused_filenames_and_skips_processed_files(
    spark, warehouse, tmp_path
):
    raw = RawData(spark, write_raw_tables(tmp_path / "raw"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    header = "user_id,order_time,order_amount\n"
    numbered_file = landing_dir / "orders_20240704_1.csv.gz"

    def ingest_and_get_user_ids() -> list[int]:
        return sorted(
            row.user_id
            for row in ingest_new_files(
                raw, str(landing_dir), warehouse
            ).orders.collect()
        )

    assert ingest_and_get_user_ids() == []
    numbered_file.write_bytes(gzip.compress(f"{header}1,,\n".encode()))
    (landing_dir / "orders.csv").write_text(f"{header}2,,\n")
    assert ingest_and_get_user_ids() == [1, 2]
    # Corrupt the already ingested file so that reading it again would fail the job.
    numbered_file.write_bytes(b"no longer compressed")
    (landing_dir / "orders.csv").write_text(f"{header}3,,\n4,,\n")
    assert ingest_and_get_user_ids() == ingest_and_get_user_ids() == [1, 2, 3, 4]


def test_load_validates_once_and_downstream_jobs_prune_by_load_date(
    awkward, warehouse, stored_plans
):
    load_deliveries(awkward.landing(), warehouse)
    assert sum("unreadable" in plan for plan in stored_plans) == 1
    stored_plans.clear()
    events = open_raw(awkward.spark, warehouse.location).events
    update_facts_incrementally(events, date(2024, 1, 1), warehouse.table("facts"))
    assert re.search(
        r"PartitionFilters: [^\]]*load_date#\d+ = 2024-03-10", "".join(stored_plans)
    )


def test_load_retry_after_failure_is_idempotent(spark, awkward, warehouse):
    landing = awkward.landing()
    with stopped_at_publish("raw_orders"):
        load_deliveries(landing, warehouse)
    landing.restore(awkward.table("landing_files"))
    assert_same_rows(
        load_deliveries(landing, warehouse), run_sql(awkward.folder, LOAD_RAW_TABLES)
    )
    open_raw(spark, warehouse.location).check_schemas()


def test_user_upsert_keeps_latest_record_regardless_of_merge_order(
    spark, awkward, warehouse, tmp_path
):
    def upsert(suffix: str, records: str) -> dict:
        deliveries = create_deliveries(
            spark, tmp_path / suffix, {f"users_{suffix}.csv": USER_HEADER + records}
        )
        merged = merge_users(awkward.users, deliveries, warehouse)
        return dict(merged.select("user_id", "region").collect())

    latest_regions = upsert(
        "20240705T000000_1", "1,,first,,\n1,,second,,\n,,nobody,,\nx,,,,\n"
    )
    assert latest_regions[1] == "second"
    with stopped_at_publish(published.CURRENT_USERS):
        upsert("20240704T000000_2", "1,,older,,\n5000,,added,,\n")
    assert warehouse.read(published.CURRENT_USERS).count() == len(latest_regions)
    assert upsert(
        "20240704T000000_2", "1,,older,,\n5000,,added,,\n"
    ) == latest_regions | {5000: "added"}
    assert (
        upsert("20240705T000000_1", "1,,first,,\n1,,second,,\n,,nobody,,\nx,,,,\n")[1]
        == "second"
    )
    reasons = [
        row.reason for row in warehouse.read(published.QUARANTINED_USERS).collect()
    ]
    assert sorted(reasons) == ["no user_id", "unreadable user_id"]


def test_csv_export_round_trips_edge_case_values(spark, awkward, warehouse, tmp_path):
    strings = [
        *EDGE_CASE_STRINGS,
        "\t",
        '"',
        '""',
        "#",
        "\\n",
        "null",
        "a\0b",
        "\ufeff",
        "x" * 100_000,
    ]
    numbers = [5e-324, -1.7976931348623157e308, 0.1 + 0.2, 1e23, None]
    timestamps = [
        datetime(1, 1, 1),
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime.max,
        None,
    ]
    events = [
        (-(2**63), timestamps[n % 4], text, text, numbers[n % 5], date(2024, 1, 1))
        for n, text in enumerate(strings * 2)
    ]
    raw = RawData(spark, write_raw_tables(tmp_path / "raw", events=[*events, (None,)]))
    export_tables(awkward, warehouse)
    export_tables(raw, warehouse)

    exported = CsvTable(spark, warehouse.path(EVENTS.table_name))
    expected = raw.events.drop("load_date").replace("", None)
    assert Counter(exported.read().collect()) == Counter(expected.collect())
    assert CsvTable(spark, warehouse.path(USERS.table_name)).read().isEmpty()
    for file in Path(*exported.current_folders()).glob("*.csv"):
        assert file.read_text().startswith(",".join(EVENTS.columns) + "\n")
