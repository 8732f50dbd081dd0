"""Tests for the command-line interface."""

import inspect
from datetime import date
from unittest.mock import create_autospec

import pytest

from footfall import cli
from footfall.catalog import JOBS, PLANS
from footfall.jobs.backfills import BUYER_SKETCHES, approx_lifetime_buyers_query
from footfall.plans.estimates import estimate_buyers_from_sketches
from footfall.sinks.archive import Archive, Shelf
from footfall.sinks.store import Dataset, Store
from footfall.streaming.landing import LANDED_SALES
from tests.support.compare import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("spark")


def run(*words) -> int:
    return cli.main([str(arg) for arg in words])


def test_publishes_reports_from_snapshot(spark, example_folder, tmp_path):
    snapshots_dir = tmp_path / "snapshots"
    reports_dir = tmp_path / "reports"
    extract_args = [
        "--source",
        example_folder,
        "--output",
        snapshots_dir,
        "--run-date",
        "2016-3-5",
        "--buckets",
        2,
    ]
    assert run("extract_snapshot", *extract_args) == 0
    publish_args = [
        "--end",
        "2016-2-10",
        "--days",
        2,
        "--run-date",
        "2016-03-06",
        "--non-shops",
        10,
        12,
    ]
    publish_args += [
        "--register",
        tmp_path / "buyers",
        "--ledger",
        tmp_path / "spend",
        "--locale",
        "zh",
    ]
    assert (
        run(
            "publish_weekly_reports",
            "--snapshot",
            snapshots_dir,
            "2016-03-05",
            "--output",
            reports_dir,
            *publish_args,
        )
        == 0
    )
    published = Archive(spark, str(reports_dir))[date(2016, 3, 6)]
    assert published.notes == {"period": "[2016-02-08, 2016-02-10)"}
    spend_df = published.read(Dataset("sales_report")).select(
        "mall_name", "total_purchase"
    )
    assert collect_rows(spend_df) == [("Alpha", 999), ("Beta", 0)]
    assert Store(spark, str(tmp_path / "buyers")).notes["sold_before"] == "2016-02-10"


def test_plan_accepts_options_and_writes_dataset_named_after_plan(
    spark, example_folder, tmp_path
):
    options = ["--end", "2016-02-13", "--places", 1, "--format", "csv"]
    assert (
        run("top_tenants", "--source", example_folder, "--output", tmp_path, *options)
        == 0
    )
    output_df = Shelf(spark, str(tmp_path)).read(Dataset("top_tenants"))
    assert all(path.endswith(".csv") for path in output_df.inputFiles())
    assert sorted(collect_rows(output_df.select("mall_id", "shop_id"))) == [
        (1, 10),
        (3, 12),
        (4, 11),
    ]


def test_correction_option_appends_to_default_correction(
    spark, example_folder, tmp_path
):
    options = [
        "--end",
        "2016-02-13",
        "--trading-only",
        "--correction",
        10,
        "2016-02-09",
        "2016-02-10",
    ]
    assert (
        run("tenant_report", "--source", example_folder, "--output", tmp_path, *options)
        == 0
    )
    output_df = Shelf(spark, str(tmp_path)).read(Dataset("tenant_report"))
    assert dict(collect_rows(output_df.select("shop_id", "cum_amount"))) == {
        10: 650,
        11: 60,
        144: 280,
    }


def test_saved_model_requires_matching_target_and_horizon(
    spark, example_folder, tmp_path, caplog
):
    model_dir = tmp_path / "model"
    scores_dir = tmp_path / "scores"
    assert (
        run(
            "train_value_model",
            "--source",
            example_folder,
            "--output",
            model_dir,
            "--end",
            "2016-02-20",
        )
        == 0
    )
    assert (
        run(
            "predict_values",
            "--source",
            example_folder,
            "--output",
            scores_dir,
            "--model",
            model_dir,
        )
        == 0
    )
    assert Shelf(spark, str(scores_dir)).read(Dataset("predict_values")).count() == 4
    assert (
        run(
            "predict_values",
            "--source",
            example_folder,
            "--output",
            scores_dir,
            "--model",
            model_dir,
            "--days",
            7,
        )
        == 1
    )
    assert (
        caplog.messages[-1]
        == "the model was trained to predict amounts over 56 days, not amounts over 7 days"
    )
    assert (
        run(
            "predict_lapses",
            "--source",
            example_folder,
            "--output",
            scores_dir,
            "--model",
            model_dir,
        )
        == 1
    )


@pytest.mark.parametrize(
    "ends", [[None], ["2016-02-20"], ["2015-11-28", "2016-02-20", "2015-11-21"]]
)
def test_lifetime_buyers_cover_full_history_regardless_of_requested_weeks(
    spark, example_folder, tmp_path, ends
):
    for end in ends:
        options = ["--end", end, "--weeks", 1] if end else []
        assert (
            run(
                "update_buyer_estimates",
                "--source",
                example_folder,
                "--output",
                tmp_path,
                *options,
            )
            == 0
        )
    estimates_df = estimate_buyers_from_sketches(
        Store(spark, str(tmp_path)).read(BUYER_SKETCHES)
    )
    assert_same_rows(estimates_df, approx_lifetime_buyers_query(spark, example_folder))


def test_idle_tenant_spells_defaults_to_one_year_and_rejects_short_periods(
    spark, example_folder, tmp_path, caplog
):
    command = [
        "idle_tenant_spells",
        "--source",
        example_folder,
        "--output",
        tmp_path,
        "--end",
        "2016-02-13",
    ]
    assert run(*command, "--days", 13) == 1
    assert (
        caplog.messages == ["no spell of 14 days fits in a period of 13"]
        and list(tmp_path.iterdir()) == []
    )
    assert run(*command) == 0
    idle_periods_df = Shelf(spark, str(tmp_path)).read(Dataset("idle_tenant_spells"))
    assert dict(
        collect_rows(idle_periods_df.filter("ongoing").select("shop_id", "n_days"))
    ) == {13: 364, 144: 28}


def test_stream_processes_available_data_and_exits(spark, example_folder, tmp_path):
    assert run("follow_sales", "--source", example_folder, "--output", tmp_path) == 0
    assert Store(spark, str(tmp_path)).read(LANDED_SALES).count() == 14


@pytest.mark.parametrize(
    "options",
    [["--end", "2016-02-30"], ["--days", "0"], ["--days", "1.5"], ["--non-shops", "x"]],
)
def test_invalid_options_exit_with_usage_error(example_folder, tmp_path, options):
    with pytest.raises(SystemExit) as exc_info:
        run(
            "publish_weekly_reports",
            "--source",
            example_folder,
            "--output",
            tmp_path,
            *options,
        )
    assert exc_info.value.code == 2
    assert list(tmp_path.iterdir()) == []


def test_schema_error_is_logged_without_traceback(example, tmp_path, caplog):
    example["members"].drop("member_source").write.parquet(
        str(tmp_path / "members.parquet")
    )
    assert run("member_report", "--source", tmp_path, "--output", tmp_path / "out") == 1
    assert "table members: column member_source is missing" in caplog.messages


def test_missing_source_is_logged_without_traceback(tmp_path, caplog):
    assert (
        run(
            "member_report",
            "--source",
            tmp_path / "nowhere",
            "--output",
            tmp_path / "out",
        )
        == 1
    )
    assert caplog.messages == [f"{tmp_path / 'nowhere'} does not exist"]


def test_every_command_receives_required_arguments(
    spark, example_folder, tmp_path, monkeypatch
):
    functions = [*JOBS, *PLANS]
    mocks = [create_autospec(function) for function in functions]
    for function, mock in zip(functions, mocks):
        mock.__doc__ = function.__doc__
    monkeypatch.setattr(cli, "JOBS", mocks)
    monkeypatch.setattr(cli, "PLANS", [])
    monkeypatch.setattr(cli, "load_model", lambda store: None)
    required = {"cutoffs": "--cutoffs=2016-02-06", "model": f"--model={tmp_path}"}
    for mock in mocks:
        options = [
            required[name]
            for name in inspect.signature(mock).parameters
            if name in required
        ]
        assert (
            run(
                mock.__name__,
                "--source",
                example_folder,
                "--output",
                tmp_path,
                *options,
            )
            == 0
        )
        mock.assert_called_once()
