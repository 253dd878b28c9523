"""Run the jobs and reports from a shell or a scheduler. Cluster settings come from ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from plaudit.jobs.approval import open_review_table, run_approval_job
from plaudit.jobs.backlog import list_complete_dumps, load_pending_dumps
from plaudit.jobs.convert import consolidate_dumps, convert_dump
from plaudit.jobs.publish import publish_table
from plaudit.jobs.sentiment import label_dump, run_sentiment_job
from plaudit.jobs.training import train_word_weights
from plaudit.jobs.upkeep import recompute_approval
from plaudit.operators.sentiment import SentimentModel
from plaudit.plans import (
    approval,
    audience,
    changes,
    estimates,
    learning,
    quality,
    sentiment,
    text,
)
from plaudit.schema import REVIEW_UPDATE_SCHEMA, REVIEW_SCHEMA
from plaudit.sources.exports import export_csv
from plaudit.sources.files import require_disjoint_paths
from plaudit.sources.inputs import read_reviews, register_inputs
from plaudit.sources.tables import Table
from plaudit.streaming.approval import AppApproval, DailyApproval
from plaudit.streaming.base import (
    BATCH_BYTES,
    CHECKPOINT_CLEANUP_SETTING,
    stream_lines,
    stream_parquet,
)
from plaudit.streaming.enrichment import ReviewEnrichment
from plaudit.streaming.flips import VerdictFlips
from plaudit.streaming.ingest import DumpIngest
from plaudit.streaming.upsert import ReviewUpsert

Report = Callable[[SparkSession, str], DataFrame]


def discover_reports() -> dict[str, Report]:
    """Return the public report functions defined in the ``plaudit.plans`` modules, keyed by name."""
    return {
        name: function
        for module in (
            quality,
            changes,
            approval,
            text,
            sentiment,
            audience,
            estimates,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_report(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a report on a data directory, and show the result or write it as Parquet."""
    _write_or_show(discover_reports()[name](spark, data_dir), output)


def run_sql(
    spark: SparkSession, statement: str, data_dir: str, output: str | None = None
) -> None:
    """Run SQL against the tables in a data directory, and show the result or write it as Parquet."""
    register_inputs(spark, data_dir)
    _write_or_show(spark.sql(statement), output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show()


def run_labelling(
    spark: SparkSession,
    dump_path: str,
    model_dir: str,
    quoted: bool = False,
    output: str | None = None,
) -> None:
    """Preview sentiment predictions for a dump's reviews, and optionally write the full result as Parquet."""
    labelled_df = label_dump(spark, dump_path, model_dir, quoted)
    if output:
        labelled_df.write.parquet(output)


def run_backlog(
    spark: SparkSession, inbox: str, table_path: str, ledger_path: str
) -> None:
    """Load all unprocessed dump_no=<n> directories from an inbox into the approval table."""
    load_pending_dumps(
        spark, inbox, open_review_table(spark, table_path), Table(spark, ledger_path)
    )


def run_consolidation(spark: SparkSession, inbox: str, data_dir: str) -> None:
    """Write the latest record per review from an inbox's dump_no=<n> directories to a new data directory."""
    consolidate_dumps(spark, list(list_complete_dumps(spark, inbox).values()), data_dir)


def run_training(spark: SparkSession, table_path: str, model_dir: str) -> None:
    """Train a model for the sentiment jobs on a review table."""
    train_word_weights(open_review_table(spark, table_path).read(), model_dir)


def run_repair(spark: SparkSession, table_path: str) -> None:
    """Recompute approval metrics in a merged table so that all rows of an app have the same current values."""
    recompute_approval(open_review_table(spark, table_path))


def run_compaction(spark: SparkSession, table_path: str) -> None:
    """Compact a review table into a single plain Parquet directory, and print its path."""
    table = open_review_table(spark, table_path)
    table.compact()
    print(*table.live_paths())


def run_export(spark: SparkSession, table_path: str, export_path: str) -> None:
    """Export a review table as CSV, and print the output directory."""
    require_disjoint_paths(spark, table_path, export_path)
    print(export_csv(open_review_table(spark, table_path).read(), export_path))


def run_publication(
    spark: SparkSession, table_path: str, parquet_path: str, csv_path: str
) -> None:
    """Publish a review table as plain Parquet and CSV, and print both output directories."""
    print(
        *publish_table(
            open_review_table(spark, table_path), "reviews", parquet_path, csv_path
        ),
        sep="\n",
    )


def stream_ingest(
    spark: SparkSession, inbox: str, folder: str, interval: str | None = None
) -> None:
    """Parse raw dump files into typed records as they arrive, and quarantine invalid lines."""
    DumpIngest(spark, folder).start(
        stream_lines(spark, inbox), interval
    ).awaitTermination()


def stream_daily(
    spark: SparkSession, inbox: str, folder: str, interval: str | None = None
) -> None:
    """Update daily approval metrics per app as Parquet review files arrive."""
    DailyApproval(spark, folder).start(
        stream_parquet(spark, inbox, REVIEW_SCHEMA), interval
    ).awaitTermination()


UPDATE_JOBS = {
    "upsert": ReviewUpsert,
    "approval": AppApproval,
    "flips": VerdictFlips,
    "enrichment": ReviewEnrichment,
}


def stream_deliveries(
    spark: SparkSession,
    job: str,
    data_dir: str,
    inbox: str,
    folder: str,
    interval: str | None = None,
) -> None:
    """Initialize a streaming job from a data directory's reviews, then process Parquet updates as they arrive."""
    model_kwargs = (
        {"model": SentimentModel.load(spark, data_dir)} if job == "enrichment" else {}
    )
    streaming_job = UPDATE_JOBS[job](
        read_reviews(spark, data_dir), folder=folder, **model_kwargs
    )
    # The flips job needs updates in order, and splitting a backlog into batches by file age could reorder them.
    batch_bytes = None if job == "flips" else BATCH_BYTES
    streaming_job.start(
        stream_parquet(spark, inbox, REVIEW_UPDATE_SCHEMA, batch_bytes), interval
    ).awaitTermination()


COMMANDS = {
    "approval": run_approval_job,
    "sentiment": run_sentiment_job,
    "label": run_labelling,
    "backlog": run_backlog,
    "convert": convert_dump,
    "consolidate": run_consolidation,
    "train": run_training,
    "repair": run_repair,
    "compact": run_compaction,
    "export": run_export,
    "publish": run_publication,
    "report": run_report,
    "sql": run_sql,
    "stream-ingest": stream_ingest,
    "stream-daily": stream_daily,
    "stream-deliveries": stream_deliveries,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per ``COMMANDS`` entry, deriving arguments from the function signature."""
    parser = argparse.ArgumentParser(
        prog="plaudit", description=__doc__.replace("`", "")
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    choices = {"name": sorted(discover_reports()), "job": list(UPDATE_JOBS)}
    for command, function in COMMANDS.items():
        summary = inspect.getdoc(function).replace("`", "").partition("\n\n")[0]
        subparser = subparsers.add_parser(command, help=summary, description=summary)
        for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
            if name in choices:
                subparser.add_argument(
                    name,
                    choices=choices[name],
                    metavar=name,
                    help="one of: %(choices)s",
                )
            elif parameter.default is False:
                subparser.add_argument(f"--{name}", action="store_true")
            else:
                subparser.add_argument(
                    name if parameter.default is parameter.empty else f"--{name}"
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("plaudit").setLevel(logging.INFO)
    # Enable cleanup so that long-running streams do not accumulate checkpoints from every micro-batch.
    builder = SparkSession.builder.config(CHECKPOINT_CLEANUP_SETTING, "true")
    COMMANDS[command](builder.appName(f"plaudit {command}").getOrCreate(), **arguments)
