"""End-to-end tests for the multi-stage jobs and the CLI."""

import shutil
from dataclasses import replace

import pytest

from holdfast import cli
from holdfast.churn.sql import NIGHTLY_SCORE
from holdfast.plans.nightly import refresh_scores
from holdfast.plans.queries import publish_warehouse
from holdfast.plans.sql import NIGHTLY_REFRESH
from holdfast.sources import published
from holdfast.sources.landing import LandingFolder
from holdfast.sources.schemas import ORDERS
from holdfast.vocabulary import DELIVERY_DATE
from tests.support.compare import assert_same_rows, run_sql
from tests.support.failures import stopped_at_publish


def test_republishing_exposes_late_data_under_same_table_names(spark, sample_dir):
    report = {row[:2]: row for row in publish_warehouse(spark, sample_dir).collect()}
    assert len(report) == 18
    assert report[1, "fact_user_day"].row_count < report[2, "fact_user_day"].row_count
    assert report[2, "shap_global"].column_names == ["feature", "abs_mean_shap"]
    expected = run_sql(sample_dir, NIGHTLY_SCORE)
    assert report[2, "predictions"].value_sum == pytest.approx(
        sum(expected[1].to_pylist())
    )
    assert_same_rows(spark.newSession().table("clean.predictions"), expected)


def test_nightly_job_ingests_each_file_exactly_once_across_failures_and_runs(
    awkward, warehouse
):
    archive = awkward.table("landing_files")
    landing = LandingFolder.scratch(awkward.spark)

    def run_nightly_job():
        return refresh_scores(
            awkward, landing.location, awkward.model, DELIVERY_DATE, warehouse
        )

    landing.restore(archive.filter("file_id % 2 = 0"))
    with stopped_at_publish("delivered_events", after=True):
        run_nightly_job()
    landing.restore(archive)
    expected = run_sql(awkward.folder, NIGHTLY_REFRESH)
    assert_same_rows(run_nightly_job().select(*expected.column_names), expected)
    assert warehouse.read(published.DIM_USERS).count() == expected.num_rows
    rejected_keys = (
        warehouse.read(published.REJECTED_RECORDS).select("file_id", "line").collect()
    )
    assert len(rejected_keys) == len(set(rejected_keys)) > 0


def test_jobs_can_be_chained_from_cli(awkward, warehouse, capsys):
    def run_cli(command: str) -> str:
        cli.main(command.format(raw=awkward.folder, out=warehouse.location).split())
        return capsys.readouterr().out

    input_args = "--snapshot {out}/customer_snapshot --model"
    run_cli("features --raw {raw} --warehouse {out} --as-of 2024-06-29")
    assert "roc_auc" in run_cli("train --raw {raw} --warehouse {out} --trees 5")
    run_cli(
        f"explain {input_args} {{out}}/churn_model --drivers {{out}}/a --importance {{out}}/b"
    )
    run_cli("uplift --raw {raw} --warehouse {out} --trees 5")
    run_cli(
        f"score {input_args} {{raw}}/model_trees.parquet --target {{out}}/predictions"
    )
    assert_same_rows(
        warehouse.read("predictions"), run_sql(awkward.folder, NIGHTLY_SCORE)
    )
    assert "Very High" in run_cli(
        "dashboard --warehouse {out} --churn-reduction 0.1 --by risk_bucket"
    )
    run_cli(
        "backfill --raw {raw} --target {out}/history --dates 2024-03-31 2024-04-30 --rebuild"
    )
    assert len(warehouse.table("history").current_folders()) == 2
    statement = (
        "SELECT count(uplift) FROM dim_users JOIN uplift_effects USING (user_id)"
    )
    cli.main(["sql", "--warehouse", warehouse.location, "--statement", statement])
    assert f" {awkward.users.count()}|" in capsys.readouterr().out
    run_cli("query --name features.dim_users --data {raw} --target {out}/copy")
    assert_same_rows(
        warehouse.read("copy"), warehouse.read(published.DIM_USERS).toArrow()
    )


def test_loaded_tables_feed_downstream_jobs(awkward, warehouse):
    def run_cli(command: str) -> None:
        cli.main(command.format(landing=landing, out=warehouse.location).split())

    landing = awkward.landing().location
    run_cli("load --landing {landing} --target {out}")
    run_cli("check --raw {out} --target {out}/failed")
    run_cli(
        "label --raw {out} --target {out}/labels --as-of 2024-07-04 --silence-days 10"
    )
    run_cli("export --raw {out} --target {out}/csv")
    run_cli("merge-facts --raw {out} --target {out}/merged --first-load 2024-01-01")
    run_cli(
        "stream-load --landing {landing} --target {out}/landed --rejected {out}/unreadable"
    )
    assert warehouse.read("landed").count() == warehouse.read("raw_events").count()
    stream_command = (
        "stream --keep facts --raw {out} --target {out}/live --as-of 2024-07-04"
    )
    run_cli(stream_command)
    merged = warehouse.read("merged").drop("last_load_date").toArrow()
    assert merged.num_rows > 0
    assert_same_rows(warehouse.read("live"), merged)
    warehouse.table("raw_events").replace(warehouse.read("raw_events"), "load_date")
    with pytest.raises(ValueError, match="would count twice"):
        run_cli(stream_command)


def test_missing_arguments_are_reported_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["nightly", "--raw", "somewhere"])
    assert "--landing, --model, --warehouse, --as-of" in capsys.readouterr().err
