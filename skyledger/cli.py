"""Command-line interface with one subcommand per job, all operating on a single warehouse folder."""

import argparse
import datetime as dt
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from skyledger.functions.calendar import (
    ALL_SEASONS,
    SEASONS,
    Period,
    utc_now,
    yesterday,
)
from skyledger.operators.days import with_feels_like
from skyledger.operators.hours import HISTORY_ORDER, PAYLOAD_ORDER
from skyledger.operators.payloads import flatten_payloads
from skyledger.plans import compaction, housekeeping, loading, publishing
from skyledger.plans.analyses import ANALYSES, run_analysis
from skyledger.plans.backfill import backfill, import_runs, recover
from skyledger.plans.bootstrap import bootstrap
from skyledger.plans.daily_run import run_daily
from skyledger.plans.landing import land_payloads
from skyledger.plans.rolling_repair import RollingMeanStore
from skyledger.plans.screening import ScreeningStore
from skyledger.plans.validation import validate_raw_files
from skyledger.reports import activities, calendar, explorer, runs
from skyledger.reports.filters import Selection, date_bounds
from skyledger.reports.registry import find_report, report_names
from skyledger.reports.selections import PRESET_DAYS
from skyledger.schemas import FETCH_RESPONSES, JOB_RUNS, READINGS
from skyledger.session import build_session
from skyledger.sources import exports
from skyledger.sources.catalog import refresh_catalog, run_select
from skyledger.sources.dimensions import read_stations, read_weather_codes
from skyledger.sources.folders import Folder, unique_name
from skyledger.sources.scratch import materialize
from skyledger.sources.service import RecordedResponses, ResponseSource, WeatherService
from skyledger.sources.warehouse import (
    BY_CITY_AND_MONTH,
    BY_DATE,
    BY_MONTH,
    DAILY,
    HOURLY,
    Warehouse,
)
from skyledger.streaming.registry import STREAM_NAMES, open_stream

Arguments = argparse.Namespace
Command = Callable[[Warehouse, Arguments], int | None]

_LAYOUTS = {"city": BY_CITY_AND_MONTH, "month": BY_MONTH, "date": BY_DATE}
_RUN_REPORTS = {
    "metrics": runs.run_metrics,
    "health": runs.daily_health,
    "reruns": runs.rerun_plan,
    "steps": runs.audit_trail,
}
_DATE = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected key=value, got {text!r}")
    return key, value


_COMMON_OPTIONS = {
    "--warehouse": {
        "required": True,
        "help": "the folder that holds the raw zone, tables and reports",
    },
    "--stations": {"help": "Parquet table of stations (default: five Romanian cities)"},
    "--weather-codes": {
        "help": "Parquet table of weather codes (default: the WMO codes)"
    },
    "--layout": {
        "choices": _LAYOUTS,
        "help": "how a new warehouse's tables are partitioned (default: city)",
    },
    "--buckets": {
        "type": int,
        "help": "buckets of cities in new tables (default: by the number of stations)",
    },
    "--reports": {"help": "a folder of further reports, each a <name>.sql file"},
    "--loose-files": {
        "action": "store_true",
        "help": "the raw zone has one file per payload",
    },
    "--responses": {
        "help": "Parquet table of recorded responses, to land instead of calling the service"
    },
    "--forecast-url": {"help": "the service's endpoint for recent dates"},
    "--archive-url": {"help": "the service's endpoint for older dates"},
    "--time-zone": {
        "default": WeatherService.time_zone,
        "help": "the zone in which the service gives its times",
    },
    "--connections": {
        "type": int,
        "default": WeatherService.connections,
        "help": "requests in flight at once",
    },
    "--cores": {"type": int, "help": "run locally on this many threads"},
    "--show": {
        "type": int,
        "default": 40,
        "help": "how many rows of a result to print",
    },
}
_COMMAND_OPTIONS = {
    "--date": {**_DATE, "help": "one date"},
    "--start": {**_DATE, "help": "the first date of a range"},
    "--end": {**_DATE, "help": "the last date of a range"},
    "--days": {"type": int, "default": 30, "help": "how many days to land"},
    "--lifetime-days": {
        "type": int,
        "default": 90,
        "help": "how long raw files are kept",
    },
    "--cities": {"nargs": "+", "help": "city keys (default: all)"},
    "--preset": {
        "choices": PRESET_DAYS,
        "help": "the latest days with data, unless dates are given",
    },
    "--season": {"choices": (ALL_SEASONS, *SEASONS), "default": ALL_SEASONS},
    "--skip-ingest": {
        "action": "store_true",
        "help": "use the files that have already landed",
    },
    "--resume": {
        "action": "store_true",
        "help": "skip the dates that this backfill has finished",
    },
    "--format": {"choices": exports.FORMATS, "default": "csv"},
    "--params": {
        "nargs": "+",
        "type": _parse_key_value,
        "default": [],
        "metavar": "KEY=VALUE",
    },
    "--values": {
        "nargs": "+",
        "default": [],
        "help": "values for the ? markers, in order",
    },
    "--every": {
        "help": "keep running with this interval, such as '5 minutes' (default: catch up and stop)"
    },
    "--rows-per-file": {"type": int, "default": compaction.ROWS_PER_FILE},
    "--history": {"help": "Parquet table of flattened readings to start from"},
    "analysis": {"choices": ANALYSES},
    "city": {"help": "a city key"},
    "job_runs": {"help": "Parquet table of run records"},
    "job": {"choices": STREAM_NAMES},
    "granularity": {"choices": ("daily", "hourly")},
    "name": {"help": "the report's name"},
    "names": {"nargs": "*", "help": "report names (default: all)"},
    "query": {"help": "one SELECT over weather_hourly and daily_summary"},
    "readings": {"help": "Parquet table of flattened readings"},
    "view": {"choices": _RUN_REPORTS},
}
_DATES = ("--date", "--start", "--end")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    spark = build_session(arguments.cores)
    warehouse = Warehouse(
        Folder(spark, arguments.warehouse),
        read_stations(spark, arguments.stations),
        read_weather_codes(spark, arguments.weather_codes),
        partition_by=_LAYOUTS.get(arguments.layout),
        loose_files=arguments.loose_files,
        buckets=arguments.buckets,
    )
    try:
        return arguments.command(warehouse, arguments) or 0
    except ValueError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "skyledger", description="Weather-station analytics on Apache Spark."
    )
    for option, definition in _COMMON_OPTIONS.items():
        parser.add_argument(option, **definition)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_COMMAND_OPTIONS[option])
    return parser


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, options
        return command

    return register


@_register_command("land", *_DATES, "--cities")
def _land(warehouse: Warehouse, arguments: Arguments) -> None:
    """Fetch payloads into the raw zone (default: yesterday's)."""
    period = _get_period(arguments) or Period.ending(yesterday())
    _print_json(
        land_payloads(
            warehouse, _source(warehouse, arguments), period, arguments.cities
        ).counts
    )


@_register_command("validate", *_DATES, "--cities")
def _validate(warehouse: Warehouse, arguments: Arguments) -> None:
    """Validate the landed files (default: yesterday's)."""
    validation = validate_raw_files(
        warehouse,
        _get_period(arguments) or Period.ending(yesterday()),
        arguments.cities,
    )
    _show_rows(validation.gate.orderBy("date"), arguments)
    _show_rows(validation.verdicts.orderBy("valid", "date", "city"), arguments)


@_register_command("load", *_DATES)
def _load(warehouse: Warehouse, arguments: Arguments) -> None:
    """Load raw files into the hourly and daily tables (default: all)."""
    result = loading.load(warehouse, _get_period(arguments))
    _show_rows(result.partitions.orderBy(*result.partitions.columns), arguments)
    _print_json(result.totals())


@_register_command("run", "--date", "--cities", "--skip-ingest")
def _run(warehouse: Warehouse, arguments: Arguments) -> int:
    """Land, validate, load and publish one date (default: yesterday)."""
    source = None if arguments.skip_ingest else _source(warehouse, arguments)
    [run] = run_daily(
        warehouse, source, arguments.date, arguments.cities, arguments.skip_ingest
    ).runs
    steps = [step._asdict() for step in run.steps]
    _print_json(
        {
            "date": run.processing_date,
            "status": run.status,
            "steps": steps,
            "metrics": run.metrics,
        }
    )
    return int(run.status != runs.SUCCEEDED)


@_register_command("backfill", *_DATES, "--cities", "--skip-ingest", "--resume")
def _backfill(warehouse: Warehouse, arguments: Arguments) -> None:
    """Land, validate and load a range of dates."""
    period = _get_period(arguments)
    if period is None:
        raise ValueError("a backfill needs --start and --end")
    source = None if arguments.skip_ingest else _source(warehouse, arguments)
    results_df = backfill(warehouse, period, arguments.cities, source, arguments.resume)
    _show_rows(results_df.orderBy("processing_date"), arguments)


@_register_command("recover")
def _recover(warehouse: Warehouse, arguments: Arguments) -> None:
    """Rerun the city-days whose latest run failed or was interrupted."""
    _show_rows(
        recover(warehouse, _source(warehouse, arguments)).orderBy(
            "processing_date", "city"
        ),
        arguments,
    )


@_register_command("import-runs", "job_runs")
def _import_runs(warehouse: Warehouse, arguments: Arguments) -> None:
    """Import external run records into the run history."""
    import_runs(
        warehouse, warehouse.spark.read.schema(JOB_RUNS).parquet(arguments.job_runs)
    )


@_register_command("bootstrap", "--days", "--end")
def _bootstrap(warehouse: Warehouse, arguments: Arguments) -> None:
    """Land the most recent days, load all raw files and publish the tables."""
    cities_df = bootstrap(
        warehouse, _source(warehouse, arguments), arguments.end, arguments.days
    )
    _show_rows(cities_df.orderBy("city"), arguments)


@_register_command("import-history", "readings")
def _import_history(warehouse: Warehouse, arguments: Arguments) -> None:
    """Populate the tables from already flattened readings."""
    loading.import_history(
        warehouse, warehouse.spark.read.schema(READINGS).parquet(arguments.readings)
    )
    _catalog(warehouse, arguments)


@_register_command("repair", *_DATES, "--history")
def _repair(warehouse: Warehouse, arguments: Arguments) -> None:
    """Merge raw files (default: all) into rolling_means/, and list the later hours whose mean changes."""
    store = RollingMeanStore(warehouse.root / "rolling_means", warehouse.sharding)
    if arguments.history:
        store.build(
            warehouse.spark.read.schema(READINGS).parquet(arguments.history),
            HISTORY_ORDER,
        )
    late_readings_df = materialize(
        flatten_payloads(warehouse.raw.read(_get_period(arguments)))
    )
    _show_rows(
        store.repair(late_readings_df, PAYLOAD_ORDER).orderBy("city", "ts"), arguments
    )


@_register_command("screen")
def _screen(warehouse: Warehouse, arguments: Arguments) -> None:
    """Publish the tables to screened/ with stuck and drifting values removed, and list the affected days."""
    daily_df = ScreeningStore(warehouse).run(warehouse.hourly.read())
    _show_rows(
        daily_df.filter("stuck_values + drifting_values > 0").orderBy("date", "city"),
        arguments,
    )


@_register_command("resample")
def _resample(warehouse: Warehouse, arguments: Arguments) -> None:
    """Write regular_hourly/, with 24 rows per city-day and short gaps filled."""
    _print_json(
        {
            "rows": publishing.publish_regular_hours(
                warehouse.root, warehouse.hourly.read()
            ).count()
        }
    )


@_register_command("compact", "--date", "--rows-per-file")
def _compact(warehouse: Warehouse, arguments: Arguments) -> None:
    """Compact small files in the months that ended before a date (default: today)."""
    compaction_args = arguments.date or utc_now().date(), arguments.rows_per_file
    for table_spec in (
        (HOURLY, warehouse.hourly, "temperature_c"),
        (DAILY, warehouse.daily, "avg_temp"),
    ):
        _show_rows(
            compaction.compact_and_report(*table_spec, *compaction_args).orderBy(
                "year", "month"
            ),
            arguments,
        )


@_register_command("stream", "job", "--every")
def _stream(warehouse: Warehouse, arguments: Arguments) -> None:
    """Run a streaming job over new files in inbox/, or over new loose files in raw/."""
    job, source = open_stream(warehouse, arguments.job)
    if arguments.every:
        job.start(source, arguments.every).awaitTermination()
    else:
        job.catch_up(source)
    _show_rows(job.result(), arguments)


@_register_command("catalog")
def _catalog(warehouse: Warehouse, arguments: Arguments) -> None:
    """List the tables with a summary of their contents."""
    _show_rows(refresh_catalog(warehouse), arguments)


@_register_command("sql", "query", "--values")
def _sql(warehouse: Warehouse, arguments: Arguments) -> None:
    """Run a read-only SQL query."""
    refresh_catalog(warehouse)
    _show_rows(
        run_select(
            warehouse.spark,
            arguments.query,
            list(map(_parse_param_value, arguments.values)),
        ),
        arguments,
    )


@_register_command("list-reports")
def _list_reports(warehouse: Warehouse, arguments: Arguments) -> None:
    """List the named reports and their parameters."""
    folder = _get_sql_folder(warehouse, arguments)
    _print_json(
        {
            name: list(find_report(name, folder).parameters)
            for name in report_names(folder)
        }
    )


@_register_command("report", "names", "--params")
def _report(warehouse: Warehouse, arguments: Arguments) -> None:
    """Run named reports and store their results. Each report receives only the parameters it declares."""
    folder = _get_sql_folder(warehouse, arguments)
    params_by_report = {
        name: {
            key: value
            for key, value in arguments.params
            if key in find_report(name, folder).parameters
        }
        for name in arguments.names or report_names(folder)
    }
    if unused := set(dict(arguments.params)).difference(*params_by_report.values()):
        raise ValueError(
            f"no chosen report has the parameter {', '.join(sorted(unused))}"
        )
    refresh_catalog(warehouse)
    _show_rows(
        publishing.run_reports(warehouse.root, params_by_report, folder), arguments
    )


@_register_command("export", "name", "--format", "--params")
def _export(warehouse: Warehouse, arguments: Arguments) -> None:
    """Export a named report."""
    refresh_catalog(warehouse)
    params = dict(arguments.params)
    folder = _get_sql_folder(warehouse, arguments)
    export = publishing.export_report(
        warehouse.root, arguments.name, arguments.format, params, folder
    )
    _print_json({"path": export.path, "rows": export.row_count})


@_register_command(
    "explore", "granularity", *_DATES, "--preset", "--cities", "--season", "--format"
)
def _explore(warehouse: Warehouse, arguments: Arguments) -> None:
    """Export the daily or hourly rows of a selection (default: all)."""
    selection = _build_selection(warehouse, arguments)
    if arguments.granularity == "daily":
        rows = explorer.daily_rows(
            warehouse.daily.read(), warehouse.stations, selection
        ).orderBy("date", "city")
    else:
        rows = explorer.hourly_rows(
            warehouse.hourly.read(), warehouse.stations, selection
        ).orderBy("ts", "city")
    export = publishing.export_explorer_rows(
        warehouse.root, rows, arguments.granularity, selection.period, arguments.format
    )
    _print_json({"path": export.path, "rows": export.row_count})


@_register_command("dashboard", *_DATES, "--preset", "--cities", "--season")
def _dashboard(warehouse: Warehouse, arguments: Arguments) -> None:
    """Rebuild the dashboard's datasets for a selection (default: all)."""
    _show_rows(
        publishing.Dashboard(warehouse).refresh(_build_selection(warehouse, arguments)),
        arguments,
    )


@_register_command("month", "city", "--date")
def _month(warehouse: Warehouse, arguments: Arguments) -> None:
    """Show a city's calendar and KPIs for the month containing a date (default: yesterday)."""
    selection = Selection(
        Period.of_month(arguments.date or yesterday()), [arguments.city]
    )
    daily_df = selection.days(
        with_feels_like(warehouse.daily.read(), warehouse.hourly.read())
    )
    _show_rows(calendar.calendar_days(daily_df).orderBy("date"), arguments)
    _show_rows(calendar.month_kpis(daily_df), arguments)


@_register_command("day", "city", "--date")
def _day(warehouse: Warehouse, arguments: Arguments) -> None:
    """Show a city's hourly readings, summary and activity scores for a date (default: yesterday)."""
    date = arguments.date or yesterday()
    selection = Selection(Period.ending(date), [arguments.city])
    daily_df = selection.days(warehouse.daily.read())
    hourly_df = selection.hours(warehouse.hourly.read())
    _show_rows(
        calendar.day_sheets(
            daily_df, hourly_df, warehouse.cities(selection.cities), date
        ).orderBy("ts"),
        arguments,
    )
    _show_rows(activities.scores(daily_df), arguments)


@_register_command("analyse", "analysis", "--date")
def _analyse(warehouse: Warehouse, arguments: Arguments) -> None:
    """Run an analysis or fit a model as of a date (default: yesterday), and store the result."""
    _show_rows(
        run_analysis(warehouse, arguments.analysis, arguments.date or yesterday()),
        arguments,
    )


@_register_command("runs", "view")
def _runs(warehouse: Warehouse, arguments: Arguments) -> None:
    """Report on the recorded daily runs."""
    _show_rows(_RUN_REPORTS[arguments.view](warehouse.runs.read()), arguments)


@_register_command("quarantine", *_DATES)
def _quarantine(warehouse: Warehouse, arguments: Arguments) -> None:
    """Copy invalid raw files to a new folder under quarantine/."""
    folder = warehouse.root / "quarantine" / unique_name()
    _show_rows(
        housekeeping.quarantine(warehouse.raw.read(_get_period(arguments)), folder),
        arguments,
    )


@_register_command("retention", "--lifetime-days")
def _retention(warehouse: Warehouse, arguments: Arguments) -> None:
    """Remove expired files from the raw zone, and list them in a new folder under retention/."""
    folder = warehouse.root / "retention" / unique_name()
    folders_df = housekeeping.apply_retention(
        warehouse.raw, folder, utc_now(), arguments.lifetime_days
    )
    _show_rows(folders_df.orderBy("folder"), arguments)


def _get_period(arguments: Arguments) -> Period | None:
    if bool(arguments.start) != bool(arguments.end) or (
        arguments.date and arguments.start
    ):
        raise ValueError("give either --date, or both --start and --end")
    if arguments.start:
        return Period(arguments.start, arguments.end)
    return Period.ending(arguments.date) if arguments.date else None


def _build_selection(warehouse: Warehouse, arguments: Arguments) -> Selection:
    period = _get_period(arguments)
    if period is None:
        bounds = date_bounds(warehouse.daily.read()).first()
        period = Period(bounds.min_date or yesterday(), bounds.max_date or yesterday())
        if arguments.preset:
            period = Period.ending(
                period.end, min(period.days, PRESET_DAYS[arguments.preset])
            )
    return Selection(period, arguments.cities, arguments.season)


def _source(warehouse: Warehouse, arguments: Arguments) -> ResponseSource:
    if arguments.responses:
        return RecordedResponses(
            warehouse.spark.read.schema(FETCH_RESPONSES).parquet(arguments.responses)
        )
    if not (arguments.forecast_url and arguments.archive_url):
        raise ValueError(
            "landing needs --responses, or both --forecast-url and --archive-url"
        )
    return WeatherService(
        arguments.forecast_url,
        arguments.archive_url,
        arguments.time_zone,
        connections=arguments.connections,
    )


def _get_sql_folder(warehouse: Warehouse, arguments: Arguments) -> Folder | None:
    return Folder(warehouse.spark, arguments.reports) if arguments.reports else None


def _parse_param_value(text: str) -> object:
    """Parse ``text`` as a JSON value such as a number. Anything else, including dates, stays a string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _show_rows(rows: DataFrame, arguments: Arguments) -> None:
    rows.show(arguments.show, truncate=False)


def _print_json(summary: dict) -> None:
    print(json.dumps(summary, indent=2, default=str))
