"""End-to-end tests for the CLI, from argument parsing to output tables."""

import pytest

from orderlens import cli
from orderlens.settings import Settings
from orderlens.sources.outputs import OutputFolder
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_shows_reports_jobs_and_streams(capsys):
    assert cli.main(["list"]) == 0
    names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {"abc_categories", "run_all_jobs", "stream_late_risk"} < names


def test_analyse_reads_fact_table_from_parquet_and_csv(
    spark, seven_orders_dir, tmp_path
):
    build_args = ["--input", seven_orders_dir, "--output", str(tmp_path)]
    assert cli.main(["build", *build_args, "--output-format", "csv"]) == 0
    for file_format in ("parquet", "csv"):
        analyse_args = [
            "--fact",
            f"{tmp_path}/fact_orders.{file_format}",
            "--output",
            f"{tmp_path}/{file_format}",
        ]
        assert cli.main(["analyse", "kpis", *analyse_args]) == 0
        kpis_df = OutputFolder(spark, f"{tmp_path}/{file_format}").read(
            "kpis_eda", "csv"
        )
        assert {("gmv", "200.0"), ("on_time_rate", "0.4")} < set(
            collect_sorted_rows(kpis_df)
        )
        assert len(list(tmp_path.glob(f"{file_format}/charts/*.csv/_SUCCESS"))) == 7


def test_report_uses_its_settings_section(spark, seven_orders_dir, tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("[kpis]\npareto_categories = 2\n")
    run_args = [
        "--input",
        seven_orders_dir,
        "--output",
        str(tmp_path),
        "--settings",
        str(settings_path),
    ]
    assert cli.main(["run", "category_pareto", *run_args]) == 0
    pareto_df = OutputFolder(spark, str(tmp_path)).read("category_pareto", "parquet")
    assert collect_sorted_rows(pareto_df, "gmv_rank", "category") == [
        (1, "x"),
        (2, "y"),
    ]


def test_export_header_check_validates_landed_files(spark, tmp_path):
    (tmp_path / "raw" / "north").mkdir(parents=True)
    (tmp_path / "raw" / "north" / "Payments.csv").write_text("Order ID\n1\n")
    landing_dir = str(tmp_path / "landed")
    assert (
        cli.main(["land", "--input", str(tmp_path / "raw"), "--output", landing_dir])
        == 0
    )
    assert (
        cli.main(
            [
                "run",
                "export_header_check",
                "--input",
                landing_dir,
                "--output",
                landing_dir,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        OutputFolder(spark, landing_dir).read("export_header_check", "parquet")
    ) == [("north", "payments", "Payments.csv", ["order_id"], ["payment_value"])]


def test_missing_input_is_reported_without_a_traceback(tmp_path, capsys):
    assert cli.main(["all", "--input", str(tmp_path)]) == 1
    assert "lacks tables" in capsys.readouterr().err


@pytest.mark.parametrize("sections", [{"segment": {}}, {"segments": {"cluster": 3}}])
def test_unknown_settings_are_rejected(sections):
    with pytest.raises(ValueError, match="Unknown settings"):
        Settings.from_sections(sections)
