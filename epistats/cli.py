"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from epistats import catalogue
from epistats.jobs import (
    global_table,
    in_database,
    ingest,
    ledger,
    publish,
    retraction,
    runs,
)
from epistats.plans.rates import with_row_ids
from epistats.quality.register import country_register
from epistats.reports import countries, duplicates, regions
from epistats.runtime import session_builder
from epistats.sinks.database import Database
from epistats.sinks.warehouse import Warehouse
from epistats.sources.inputs import Inputs
from epistats.streaming import matching
from epistats.streaming import rates as rate_streams
from epistats.streaming import vaccinations as vaccination_streams

MAX_DISPLAY_ROWS = 50

REPORTS = {
    "highest-cases": countries.highest_cases,
    "lowest-cases": countries.lowest_cases,
    "top-cases-gdp": countries.top_cases_with_gdp,
    "region-share": regions.summed_share,
    "duplicate-keys": duplicates.duplicate_keys,
}
REPORT_PARAMETERS = ("cutoff", "indicator", "excluded", "limit")

OPTIONS = {
    "--inputs": {"required": True, "help": "folder of inputs"},
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "stamp for the rows; default now, UTC",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "take only files fetched after this",
    },
    "--namespace": {"help": "catalog namespace to publish in"},
    "--checkpoint": {
        "help": "folder for the stream's progress; default inside the warehouse"
    },
    "--database": {
        "required": True,
        "help": "JSON file with the JDBC url and properties",
    },
    "--output": {"help": "folder to write to"},
    "--cutoff": {"type": date.fromisoformat, "help": "last date to report on"},
    "--indicator": {"help": "cases or deaths"},
    "--excluded": {"help": "name of the aggregate row to leave out"},
    "--limit": {"type": int, "help": "number of countries to list"},
    "day": {"type": date.fromisoformat, "help": "day on which the files were fetched"},
    "report": {"choices": REPORTS},
    "query": {
        "choices": catalogue.queries(),
        "metavar": "query",
        "help": "one of list-queries",
    },
    "table": {"help": "name of a table in the warehouse"},
    "statement": {"help": "Spark SQL that reads global_view"},
}
LOAD_OPTIONS = ("--inputs", "--warehouse")
TIMESTAMPED_LOAD_OPTIONS = (*LOAD_OPTIONS, "--run-time")
STREAM_OPTIONS = (*LOAD_OPTIONS, "--checkpoint")


@dataclass
class Call:
    """Parsed options and lazily initialised resources for a command. Spark starts on first use."""

    options: dict

    @cached_property
    def spark(self) -> SparkSession:
        return session_builder(f"epistats {self.options['command']}").getOrCreate()

    @cached_property
    def inputs(self) -> Inputs:
        return Inputs(
            self.spark,
            self.options["inputs"],
            delivered_after=self.options.get("since"),
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        root = self.options["warehouse"]
        namespace = self.options.get("namespace")
        return Warehouse(self.spark, root, namespace=namespace)

    @cached_property
    def namespace(self) -> str:
        return self.options.get("namespace", "epistats")

    @cached_property
    def run_time(self) -> datetime:
        return self.options.get("run_time") or datetime.now(UTC).replace(tzinfo=None)

    @cached_property
    def checkpoint(self) -> str:
        return self.options.get("checkpoint") or self.warehouse.checkpoint(
            self.options["command"]
        )

    @cached_property
    def database(self) -> Database:
        return Database.from_settings(self.spark, self.options["database"])

    @cached_property
    def rates(self) -> DataFrame:
        return with_row_ids(self.warehouse.rates.read())

    def arriving_reports(self) -> DataFrame:
        """Quarantine CSV lines with the wrong field count, then open the vaccination stream."""
        if name := self.inputs.streamed_csv():
            files = self.inputs.documents_stream(name)
            checkpoint = self.warehouse.checkpoint(name)
            vaccination_streams.quarantine_lines(files, self.warehouse, checkpoint)
        return self.inputs.vaccinations_stream()

    def deliver(self, result: DataFrame) -> None:
        """Write a result to a new Parquet directory, or show its first rows if no ``--output``."""
        if "output" in self.options:
            result.write.parquet(self.options["output"])
        else:
            result.show(MAX_DISPLAY_ROWS, truncate=False)


CommandHandler = Callable[[Call], None]
COMMANDS: dict[str, tuple[CommandHandler, Sequence[str]]] = {}


def command(*options: str) -> Callable[[CommandHandler], CommandHandler]:
    """Register a function as a subcommand named after it, using its docstring as help text."""

    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS[handler.__name__.replace("_", "-")] = handler, options
        return handler

    return register


@command(*TIMESTAMPED_LOAD_OPTIONS, "--namespace")
def first_load(call: Call) -> None:
    """Initialise the warehouse from landed files."""
    runs.first_load(call.inputs, call.warehouse, call.run_time)


@command(*TIMESTAMPED_LOAD_OPTIONS, "--namespace")
def import_history(call: Call) -> None:
    """Initialise the warehouse from externally stored tables."""
    runs.import_history(call.inputs, call.warehouse, call.run_time)


@command(*TIMESTAMPED_LOAD_OPTIONS, "--since", "--namespace")
def daily_refresh(call: Call) -> None:
    """Ingest both feeds, then refresh the wide table and its view."""
    runs.daily_refresh(call.inputs, call.warehouse, call.run_time)


@command(*LOAD_OPTIONS, "--since")
def validate_feed(call: Call) -> None:
    """Validate the landed JSON and quarantine all failures without loading any data."""
    ingest.validate_feed(call.inputs.rates_files(), call.warehouse)


@command(*TIMESTAMPED_LOAD_OPTIONS)
def load_rates(call: Call) -> None:
    """Overwrite the rates table from the landed JSON."""
    ingest.load_rates(call.inputs.rates_files(), call.warehouse, call.run_time)


@command(*TIMESTAMPED_LOAD_OPTIONS, "--since")
def refresh_rates(call: Call) -> None:
    """Upsert the landed deliveries into the rates table."""
    ingest.refresh_rates(call.inputs.rates_files(), call.warehouse, call.run_time)


@command(*TIMESTAMPED_LOAD_OPTIONS, "--since")
def refresh_reporter_rates(call: Call) -> None:
    """Upsert deliveries into the table covering all indicators and countries without a code."""
    files = call.inputs.rates_files()
    ingest.refresh_reporter_rates(call.rates, files, call.warehouse, call.run_time)


@command("day", *TIMESTAMPED_LOAD_OPTIONS)
def retract_delivery(call: Call) -> None:
    """Roll back one day's deliveries from the rates table."""
    stored_rates = call.inputs.rates_stored()
    history = stored_rates if call.inputs.has("rates_stored") else stored_rates.limit(0)
    files = call.inputs.rates_files()
    day = call.options["day"]
    retraction.retract_delivery(history, files, call.warehouse, day, call.run_time)


@command(*LOAD_OPTIONS)
def write_ledger(call: Call) -> None:
    """Record every landed file and country shape in the ledger as accepted or quarantined."""
    ledger.write_ledger(call.inputs, call.warehouse)


@command(*LOAD_OPTIONS)
def build_register(call: Call) -> None:
    """Rebuild the reference table of country names, codes and prefixes."""
    sources = (
        call.warehouse.profiles.read(),
        call.inputs.iso_codes(),
        call.inputs.country_shapes(),
    )
    call.warehouse.table("country_register").replace(
        country_register(call.rates, *sources)
    )


@command(*LOAD_OPTIONS)
def load_countries(call: Call) -> None:
    """Overwrite the profile table from the landed ZIP archives."""
    ingest.load_countries(call.inputs.profile_archives(), call.warehouse)


@command(*LOAD_OPTIONS)
def load_vaccinations(call: Call) -> None:
    """Overwrite the vaccination reports table from the landed CSV."""
    ingest.load_vaccination_files(call.inputs.vaccination_files(), call.warehouse)


@command(*TIMESTAMPED_LOAD_OPTIONS, "--since")
def log_changes(call: Call) -> None:
    """Log the change that the next refresh will apply to each key of the rates table."""
    ingest.log_changes(
        call.rates, call.inputs.feed_records(), call.warehouse, call.run_time
    )


@command(*LOAD_OPTIONS)
def keep_revisions(call: Call) -> None:
    """Store the full revision history of each weekly value."""
    ingest.keep_revisions(call.inputs.feed_records(), call.warehouse)


@command(*TIMESTAMPED_LOAD_OPTIONS, "--namespace")
def build_global_table(call: Call) -> None:
    """Rebuild the wide table from the stored tables."""
    context = runs.warehouse_context(call.inputs, call.warehouse)
    global_table.build(
        call.warehouse.rates.read(), context, call.warehouse, call.run_time
    )


@command(*TIMESTAMPED_LOAD_OPTIONS, "--namespace")
def refresh_global_table(call: Call) -> None:
    """Upsert into the wide table from the stored tables."""
    context = runs.warehouse_context(call.inputs, call.warehouse)
    global_table.refresh(
        call.warehouse.rates.read(), context, call.warehouse, call.run_time
    )


@command("--warehouse", "--namespace")
def publish_view(call: Call) -> None:
    """Create or replace the view over the wide table in the catalog."""
    replace(call.warehouse, namespace=call.namespace).publish_view()


@command(*TIMESTAMPED_LOAD_OPTIONS)
def build_typed_table(call: Call) -> None:
    """Rebuild the typed wide table for analysts from the stored tables."""
    context = runs.warehouse_context(call.inputs, call.warehouse)
    global_table.build_for_analysis(call.rates, context, call.warehouse, call.run_time)


@command(*STREAM_OPTIONS, "--run-time")
def stream_rates(call: Call) -> None:
    """Upsert the feed files landed since the last run into the rates table."""
    files = call.inputs.rates_files_stream()
    rate_streams.refresh_rates(files, call.warehouse, call.checkpoint, call.run_time)


@command(*STREAM_OPTIONS, "--namespace")
def stream_global_table(call: Call) -> None:
    """Enrich the newly landed records and upsert them into the wide table."""
    files = call.inputs.rates_files_stream()
    context = runs.warehouse_context(call.inputs, call.warehouse)
    rate_streams.refresh_global_table(files, context, call.warehouse, call.checkpoint)


@command(*STREAM_OPTIONS)
def stream_revision_alerts(call: Call) -> None:
    """Open and close alerts on revised weekly values."""
    rate_streams.track_revisions(
        call.inputs.rates_files_stream(), call.warehouse, call.checkpoint
    )


@command(*STREAM_OPTIONS)
def stream_vaccination_files(call: Call) -> None:
    """Ingest reports from newly landed CSV files and update their daily totals."""
    files = call.inputs.documents_stream("vaccination_files")
    iso_codes = call.inputs.iso_codes()
    vaccination_streams.ingest_files(files, iso_codes, call.warehouse, call.checkpoint)


@command(*STREAM_OPTIONS)
def stream_vaccination_rollup(call: Call) -> None:
    """Add new reports to the totals per country and day."""
    reports = call.arriving_reports()
    iso_codes = call.inputs.iso_codes()
    vaccination_streams.maintain_rollup(
        reports, iso_codes, call.warehouse, call.checkpoint
    )


@command(*STREAM_OPTIONS)
def stream_distinct_reports(call: Call) -> None:
    """Deduplicate incoming vaccination reports and append only the new ones."""
    reports = call.arriving_reports()
    vaccination_streams.deduplicate_reports(reports, call.warehouse, call.checkpoint)


@command(*STREAM_OPTIONS)
def stream_weekly_doses(call: Call) -> None:
    """Add new national reports to the dose totals per calendar week."""
    reports = call.arriving_reports()
    vaccination_streams.maintain_weekly_doses(reports, call.warehouse, call.checkpoint)


@command(*STREAM_OPTIONS)
def stream_latest_vaccinations(call: Call) -> None:
    """Update the latest vaccination count for each location."""
    reports = call.arriving_reports()
    vaccination_streams.maintain_latest_per_location(
        reports, call.warehouse, call.checkpoint
    )


@command(*STREAM_OPTIONS)
def stream_matches(call: Call) -> None:
    """Join case records with same-day national reports and append the new matches."""
    files = call.inputs.rates_files_stream()
    reports = call.arriving_reports()
    matching.join_feeds(
        files, reports, call.inputs.iso_codes(), call.warehouse, call.checkpoint
    )


@command("--warehouse", "--output")
def export_csv(call: Call) -> None:
    """Export the rates table as CSV partitioned by year and print the output path."""
    path = call.options.get("output", f"{call.warehouse.root}/rates_by_year")
    print(publish.export_by_year(call.rates, path).location())


@command("--warehouse", "--namespace")
def declare_table(call: Call) -> None:
    """Load the rates into a catalog table with length constraints and a primary key."""
    publish.load_declared_table(call.rates, call.warehouse, call.namespace)


@command("--warehouse", "--database")
def load_database(call: Call) -> None:
    """Overwrite the rates table in a relational database with the warehouse rates."""
    publish.load_database(call.rates, call.database)


@command(*TIMESTAMPED_LOAD_OPTIONS, "--since", "--database")
def refresh_database(call: Call) -> None:
    """Upsert the landed deliveries into the database's rates table."""
    files = call.inputs.rates_files()
    publish.refresh_database(files, call.database, call.warehouse, call.run_time)


@command("--warehouse", "--database")
def mirror_global_table(call: Call) -> None:
    """Sync the wide table and its view to the database."""
    publish.mirror_global_table(call.warehouse, call.database)


@command("--warehouse", "--database")
def import_database(call: Call) -> None:
    """Append the rates that another application has written to a database since the last run."""
    in_database.import_rates(call.database, call.warehouse)


@command(*TIMESTAMPED_LOAD_OPTIONS, "--database")
def rebuild_database(call: Call) -> None:
    """Overwrite a database's profiles and rebuild its wide table from its own rates table."""
    in_database.rebuild_global_table(
        call.inputs, call.database, call.warehouse, call.run_time
    )


@command("table", "--warehouse")
def list_unused(call: Call) -> None:
    """Print the directories and files not referenced by a table's latest version."""
    for path in call.warehouse.table(call.options["table"]).unused_paths():
        print(path)


@command(
    "report", "--warehouse", "--output", *(f"--{name}" for name in REPORT_PARAMETERS)
)
def report(call: Call) -> None:
    """Run a report against the wide view."""
    name = call.options["report"]
    params = {
        key: value for key, value in call.options.items() if key in REPORT_PARAMETERS
    }
    if (
        unsupported := params.keys()
        - inspect.signature(REPORTS[name]).parameters.keys()
    ):
        raise SystemExit(
            f"The report {name} takes no {' or '.join(sorted(unsupported))}"
        )
    call.warehouse.publish_view()
    call.deliver(REPORTS[name](call.warehouse.view(), **params))


@command("statement", "--warehouse", "--output")
def sql(call: Call) -> None:
    """Run SQL against the wide view."""
    call.warehouse.publish_view()
    call.deliver(call.spark.sql(call.options["statement"]))


@command("query", "--inputs", "--output")
def query(call: Call) -> None:
    """Run a predefined query against an input directory."""
    call.deliver(
        catalogue.queries()[call.options["query"]](call.spark, call.options["inputs"])
    )


@command()
def list_queries(_call: Call) -> None:
    """List the predefined queries."""
    for name, function in catalogue.queries().items():
        print(f"{name:32}{function.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="epistats", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        help_kwargs = {"help": handler.__doc__, "description": handler.__doc__}
        subparser = subparsers.add_parser(
            name, argument_default=argparse.SUPPRESS, **help_kwargs
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command; on failure the process exits with a non-zero status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("epistats").setLevel(logging.INFO)
    handler, _ = COMMANDS[options["command"]]
    handler(Call(options))
