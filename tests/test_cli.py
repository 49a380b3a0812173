"""End-to-end CLI tests, from an empty warehouse through to exports."""

import json

import pytest

from skyledger import cli
from tests.support import timestamp_at, day, raw_file_path, make_payload, write_snapshot


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    response_rows = [
        (
            day_number,
            "cluj",
            day(day_number),
            timestamp_at(4, 0),
            200,
            make_payload(day(day_number)),
        )
        for day_number in (1, 2, 3)
    ]
    responses_path = f"{write_snapshot(tmp_path, fetch_responses=response_rows)}/fetch_responses.parquet"

    def run_cli(command, *extra_args, status=0):
        options = [
            "--warehouse",
            str(tmp_path / "warehouse"),
            "--responses",
            responses_path,
        ]
        assert cli.main([*options, *command.split(), *extra_args]) == status
        return capsys.readouterr().out

    return run_cli


def test_end_to_end_from_landing_to_exports(run):
    assert json.loads(run("land --start 2024-04-01 --end 2024-04-02"))["landed"] == 2
    assert "file not found" in run("validate --date 2024-04-01")
    assert '"rows_out": 48' in run("load")
    assert (
        json.loads(run("run --date 2024-04-03 --cities cluj"))["status"] == "SUCCEEDED"
    )
    assert "|72 " in run("catalog")
    query = "SELECT count(*) FROM weather_hourly WHERE date > ? AND hour < ?"
    assert "|10 " in run("sql", query, "--values", "2024-04-01", "5")
    assert "|temperature_trend|3 " in run(
        "report temperature_trend extreme_events --params as_of=2024-04-03"
    )
    assert (
        json.loads(
            run("export full_export --format json --params city=cluj year=2024")
        )["rows"]
        == 72
    )
    download = json.loads(run("explore daily --season Spring --preset last_7"))
    assert download["rows"] == 3 and "daily_2024-04-01_2024-04-03" in download["path"]
    assert "|cluj|Spring|72 " in run("analyse percentiles")
    assert "SUCCEEDED" in run("runs metrics")
    assert "RefreshCatalog" in run("runs steps")
    assert "cluj" not in run("recover")
    assert run("month cluj --date 2024-04-20").count("|cluj") == 3 + 1
    assert run("day cluj --date 2024-04-02").count("|cluj") == 24 + 6
    assert "old_avg" in run("repair --date 2024-04-02")
    assert json.loads(run("resample"))["rows"] == 72
    assert "|weather_hourly|2024|4    |true  |72 " in run("compact")
    assert run("screen").count("|cluj") == 3
    assert "day=03" in run("retention")
    assert "cluj" not in run("quarantine")


def test_streaming_from_loose_files(run, tmp_path):
    for day_number in (1, 2):
        file = tmp_path / "warehouse" / raw_file_path("cluj", day(day_number))
        file.parent.mkdir(parents=True)
        file.write_text(make_payload(day(day_number)))
        run("--loose-files stream load")
        assert f"|{24 * day_number} " in run("catalog")


def test_failed_run_returns_nonzero_exit_status(run):
    assert json.loads(run("run --skip-ingest", status=1))["metrics"]["failure"] == 1


@pytest.mark.parametrize(
    "command",
    [
        "backfill --start 2024-04-02 --end 2024-04-01",
        "backfill",
        "load --start 2024-04-02",
        "export sunshine",
        "export extreme_events --format pdf",
        "report extreme_events --params colour=red",
    ],
)
def test_rejects_invalid_arguments(run, command):
    with pytest.raises(SystemExit, match="2"):
        run(command)
