"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators.sampling import DEFAULT_SEED
from doorstep.period import ALL_DATES, Period
from doorstep.plans.archive import publish_months
from doorstep.plans.audit import draw_audit_sample
from doorstep.plans.daily import STAGES, DailyRun
from doorstep.plans.decide import decide_period
from doorstep.plans.ingest import read_daily_attempts, ingest_files, initialize_store
from doorstep.plans.report import summarize_outputs, run_report
from doorstep.plans.stock import take_stock
from doorstep.plans.training import train_model
from doorstep.plans.workspace import Workspace
from doorstep.queries.catalog import all_queries
from doorstep.runtime.session import build_session
from doorstep.sources.exports import SAMPLE_EXPORT
from doorstep.sources.inputs import InputTables, scan_table
from doorstep.sources.tables import SnapshotTable
from doorstep.streaming.watch import FeedWatcher


class _Commands:
    """Subcommand handlers. Each public method returns an exit code, or None for success."""

    def __init__(self, spark: SparkSession, options: Namespace) -> None:
        self._spark, self._options = spark, options

    @property
    def _workspace(self) -> Workspace:
        return Workspace(self._spark, self._options.workspace, self._options.keep)

    @property
    def _inputs(self) -> InputTables:
        return InputTables(self._spark, self._options.data)

    @property
    def _read(self) -> Period:
        return Period(self._options.first, self._options.last)

    @property
    def _write_back(self) -> Period:
        return Period(self._options.write_from, self._options.write_to)

    @property
    def _model(self) -> SnapshotTable:
        path = self._options.model
        return SnapshotTable(self._spark, path) if path else self._workspace.model

    def _report_options(self) -> dict[str, Any]:
        path = self._options.volume_extract
        return {
            "volume_extract": (
                scan_table(self._spark, path, "hub_volume") if path else None
            ),
            "by_channel": self._options.by_channel,
            "lists": not self._options.evidence_rows,
        }

    def _attempts(self, period: Period) -> DataFrame:
        if folder := self._options.daily_files:
            return read_daily_attempts(folder, self._workspace, period)
        store = self._workspace.attempts
        return store.read(period) if store.exists() else self._inputs["attempts"]

    def ingest(self) -> None:
        """Load CSV feeds into the raw store, overwriting the dates they cover."""
        if path := self._options.start_from:
            initialize_store(scan_table(self._spark, path, "attempts"), self._workspace)
        ingest_files(self._options.feeds, self._workspace)
        self._workspace.quarantine.read().groupBy("rejection").count().show()

    def watch(self) -> None:
        """Ingest the CSV feeds in a folder that were added or overwritten since the last poll."""
        options = self._options
        watcher = FeedWatcher(
            options.folder,
            self._workspace,
            quiet_seconds=options.quiet,
            trust_times=options.trust_times,
        )
        if options.every:
            watcher.watch(options.every)
        else:
            print("Ingested:", ", ".join(watcher.poll()) or "nothing")

    def report(self) -> None:
        """Compute decisions for a period and publish its reports."""
        inputs = self._inputs.using(attempts=self._attempts(self._read))
        workspace = self._workspace
        outputs = run_report(
            inputs, workspace, self._read, self._write_back, **self._report_options()
        )
        summarize_outputs(outputs).show(truncate=False)
        workspace.volume_gap.read().show()

    def archive(self) -> None:
        """Publish reports for each calendar month, using only that month's attempts."""
        inputs = self._inputs.using(attempts=self._attempts(ALL_DATES))
        labels = publish_months(
            inputs, self._workspace.exports, self._options.first, self._options.last
        )
        print("Months published:", ", ".join(labels) or "none")

    def rerun(self) -> None:
        """Recompute decisions for a period and write back the selected dates, without reports."""
        evidence = self._inputs.evidence()
        store = self._workspace.decided
        decide_period(
            self._attempts(self._read), evidence, store, self._read, self._write_back
        )

    def train(self) -> int:
        """Train the classifier on the decided attempts and save it."""
        decided = self._workspace.decided.read(self._read)
        reason_codes = self._inputs["reason_codes"]
        saved = train_model(
            decided, reason_codes, self._model, train_rows=self._options.train_rows
        )
        return 0 if saved else 1

    def sample(self) -> None:
        """Draw the audit sample with the saved classifier and export it."""
        inputs, workspace = self._inputs, self._workspace
        draw_audit_sample(
            workspace.decided.read(self._read),
            inputs["reason_codes"],
            inputs["route_stats"],
            self._model,
            workspace,
            seed=self._options.seed,
        )
        print(workspace.exports.find(SAMPLE_EXPORT).path)

    def daily(self) -> None:
        """Run ingest, report, train and sample, resuming the run if it was interrupted."""
        options = self._options
        run = DailyRun(
            self._inputs,
            self._workspace,
            options.run_id,
            self._read,
            self._write_back,
            seed=options.seed,
            feeds=options.feeds or (),
            daily_files=options.daily_files,
            train_rows=options.train_rows,
            **self._report_options(),
        )
        print("Stages run:", ", ".join(run.resume(options.stop_after)) or "none")

    def exports(self) -> None:
        """List the folders that hold the current CSV exports."""
        for path in self._workspace.exports.paths():
            print(path)

    def recover(self) -> None:
        """Complete export replacements left pending by an interrupted job."""
        self._workspace.recover()

    def stock(self) -> None:
        """Show the current and on-disk row counts of each output."""
        totals = (
            take_stock(self._workspace)
            .groupBy("output")
            .sum("row_count", "rows_on_disk")
        )
        totals.toDF("output", "row_count", "rows_on_disk").orderBy("output").show(
            100, truncate=False
        )

    def superseded(self) -> None:
        """List superseded and orphaned folders from earlier runs, for use by a retention policy."""
        for path in self._workspace.superseded():
            print(path)

    def query(self) -> None:
        """Run a predefined query and show its first rows, or write the full result to a new folder."""
        result = all_queries()[self._options.name](self._spark, self._options.data)
        if self._options.output:
            result.write.parquet(self._options.output)
        else:
            result.show()


def _build_parser() -> ArgumentParser:
    data, workspace, read, write_back, model, seed, files, reporting, training = (
        ArgumentParser(add_help=False) for _ in range(9)
    )
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    data.add_argument("--data", required=True, help="folder of input tables")
    workspace.add_argument(
        "--workspace", required=True, help="folder of stores and exports"
    )
    workspace.add_argument(
        "--keep",
        type=int,
        default=0,
        metavar="N",
        help="replaced versions that stay whole",
    )
    read.add_argument("--from", dest="first", help="first day to read", **date_kwargs)
    read.add_argument("--to", dest="last", help="last day to read", **date_kwargs)
    write_back.add_argument(
        "--write-from", help="first day to write back", **date_kwargs
    )
    write_back.add_argument("--write-to", help="last day to write back", **date_kwargs)
    model.add_argument(
        "--model", help="model location, if not the one in the workspace"
    )
    seed.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="seed of the sample"
    )
    files.add_argument(
        "--daily-files",
        help="folder of CSV files named for their days, to read attempts from",
    )
    reporting.add_argument(
        "--volume-extract", help="hub volumes to merge, if not those in --data"
    )
    reporting.add_argument(
        "--by-channel", action="store_true", help="add the channel report"
    )
    reporting.add_argument(
        "--evidence-rows", action="store_true", help="export ids one per row"
    )
    training.add_argument(
        "--train-rows", type=int, help="hold out all but the earliest rows"
    )

    parser = ArgumentParser(
        prog="doorstep", description="Audit failed parcel deliveries."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, *parents: ArgumentParser) -> ArgumentParser:
        help_text = getattr(_Commands, name).__doc__
        return subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )

    ingest = add_command("ingest", workspace)
    ingest.add_argument("feeds", nargs="+", help="CSV files, folders or glob patterns")
    ingest.add_argument(
        "--start-from", help="attempts table that a new store starts with"
    )
    watch = add_command("watch", workspace)
    watch.add_argument("folder", help="where the feed files are")
    watch.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep watching at this interval"
    )
    watch.add_argument(
        "--quiet",
        type=float,
        default=0,
        metavar="SECONDS",
        help="let changed files rest this long",
    )
    watch.add_argument(
        "--trust-times",
        action="store_true",
        help="skip files with a known length and time",
    )
    add_command("report", data, workspace, read, write_back, files, reporting)
    add_command("archive", data, workspace, read, files)
    add_command("rerun", data, workspace, read, write_back, files)
    add_command("train", data, workspace, read, model, training)
    add_command("sample", data, workspace, read, model, seed)
    daily = add_command(
        "daily", data, workspace, read, write_back, seed, files, reporting, training
    )
    daily.add_argument("--run-id", required=True, help="the same id resumes a run")
    daily.add_argument(
        "--feeds", nargs="+", help="CSV feeds, if not feed_lines in --data"
    )
    daily.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    add_command("exports", workspace)
    add_command("recover", workspace)
    add_command("stock", workspace)
    add_command("superseded", workspace)
    query = add_command("query", data)
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("--output", help="new folder for the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("doorstep").setLevel(logging.INFO)
    return getattr(_Commands(build_session(), options), options.command)() or 0
