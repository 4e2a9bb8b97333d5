"""Run queries and streaming jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from keyloom.jobs import (
    delivery,
    families,
    key_sketches,
    live,
    membership,
    products,
    sums,
    text_joins,
)
from keyloom.operators.products import PRODUCT_SCHEMA
from keyloom.queries import all_queries
from keyloom.session import get_session
from keyloom.sources.offsets import EARLIEST, LATEST, StartPosition
from keyloom.sources.topics import FolderTopic, Topic
from keyloom.streaming.settings import JobSettings

DEFAULT_QUERY = "latest_event_product"


class _JobSpec(NamedTuple):
    """A job's entry point and I/O. If ``n_inputs`` is ``None``, it takes any number of topics, keyed by name."""

    start: Callable[..., StreamingQuery]
    n_inputs: int | None
    writes_topic: bool


_JOBS = {
    "computed-column": _JobSpec(sums.start_computed_column_job, 1, True),
    "latest-product": _JobSpec(products.start_latest_product_job, 2, True),
    "mirrored-join": _JobSpec(text_joins.start_mirrored_join_job, 2, True),
    "membership": _JobSpec(membership.start_membership_job, 1, True),
    "membership-changes": _JobSpec(
        partial(membership.start_membership_job, only_changes=True), 1, True
    ),
    "fresh-value-join": _JobSpec(text_joins.start_fresh_value_join_job, 2, True),
    "expiring-join": _JobSpec(text_joins.start_expiring_join_job, 2, True),
    "copy": _JobSpec(delivery.start_copy_job, None, True),
    "fan-in": _JobSpec(delivery.start_fan_in_job, None, True),
    "resend-filter": _JobSpec(delivery.start_resend_filter_job, 1, True),
    "watermark": _JobSpec(delivery.start_watermark_job, 1, True),
    "archive": _JobSpec(delivery.start_archive_job, 1, False),
    "product-table": _JobSpec(
        partial(delivery.start_upsert_sink_job, schema=PRODUCT_SCHEMA), 1, False
    ),
    "product-counts": _JobSpec(
        partial(delivery.start_counting_sink_job, schema=PRODUCT_SCHEMA), 1, False
    ),
    "hourly-totals": _JobSpec(sums.start_hourly_totals_job, 1, False),
    "product-totals": _JobSpec(products.start_product_totals_job, 2, False),
    "join-timeouts": _JobSpec(products.start_join_timeouts_job, 2, False),
    "family-table": _JobSpec(families.start_family_table_job, 1, False),
    "family-sizes": _JobSpec(families.start_size_counts_job, 1, False),
    "edit-sessions": _JobSpec(families.start_edit_sessions_job, 1, False),
    "kinship": _JobSpec(families.start_kinship_job, 1, False),
    "distinct-keys": _JobSpec(key_sketches.start_distinct_keys_job, None, False),
    "hot-keys": _JobSpec(key_sketches.start_hot_keys_job, None, False),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="keyloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="describe the queries").set_defaults(
        run=_list_queries
    )

    query_parser = subparsers.add_parser(
        "query", help="run a query over a folder of captured topics"
    )
    query_parser.add_argument(
        "name", nargs="?", default=DEFAULT_QUERY, choices=all_queries(), metavar="name"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder of <table>.parquet files"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    query_parser.set_defaults(run=_run_query)

    job_parser = subparsers.add_parser("job", help="run one streaming job")
    job_parser.add_argument("name", choices=_JOBS)
    job_parser.add_argument(
        "--input",
        required=True,
        nargs="+",
        help="topic folders, or topic names with --brokers",
    )
    job_parser.add_argument(
        "--output",
        required=True,
        help="the output topic, or the folder of the output table",
    )
    job_parser.add_argument(
        "--checkpoint", required=True, help="the job's own folder on shared storage"
    )
    job_parser.add_argument(
        "--brokers", help="bootstrap servers, to use broker topics instead of folders"
    )
    job_parser.add_argument(
        "--start",
        default="earliest",
        help="earliest, latest, or a Parquet table of saved offsets",
    )
    job_parser.add_argument(
        "--group",
        help="the consumer group to read as, whose positions are used and saved",
    )
    job_parser.add_argument(
        "--interval", help="keep running with this trigger interval, such as '1 minute'"
    )
    job_parser.add_argument("--quarantine", help="a folder for unusable records")
    job_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop on an unusable record or an overflow",
    )
    job_parser.add_argument(
        "--step-rows",
        type=int,
        help="work through a backlog in steps of about this many records",
    )
    job_parser.add_argument(
        "--state-store",
        action="store_true",
        help="keep the state in Spark's state store, not in tables",
    )
    job_parser.set_defaults(run=_run_job)

    live_parser = subparsers.add_parser(
        "live", help="run the four main jobs between broker topics"
    )
    live_parser.add_argument("--brokers", required=True, help="bootstrap servers")
    live_parser.add_argument(
        "--checkpoints",
        required=True,
        help="a folder on shared storage for the jobs' checkpoints",
    )
    live_parser.add_argument(
        "--interval", default="1 minute", help="the trigger interval"
    )
    live_parser.add_argument(
        "--offsets",
        help="a Parquet table of saved offsets, to take in place of the latest ones",
    )
    live_parser.set_defaults(run=_run_live)

    for subparser in (job_parser, live_parser):
        repeatable = {"action": "append", "default": [], "type": _parse_assignment}
        subparser.add_argument(
            "--partitions",
            metavar="TOPIC=N",
            help="a broker topic's partition count",
            **repeatable,
        )
        subparser.add_argument(
            "--option",
            metavar="NAME=VALUE",
            help="an option for the broker connector",
            **repeatable,
        )
    return parser


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form NAME=VALUE")
    return name, value


def _make_broker_topic_opener(
    arguments: argparse.Namespace, resumed_topics: Sequence[str]
) -> live.OpenTopic:
    """Return a function that opens broker topics.

    Topics resumed from saved offsets need a partition count, as the connector requires an offset per partition.
    """
    partition_counts = {topic: int(count) for topic, count in arguments.partitions}
    missing_topics = [
        topic for topic in resumed_topics if topic not in partition_counts
    ]
    if missing_topics:
        raise SystemExit(
            f"Starting at saved offsets needs --partitions for {', '.join(missing_topics)}"
        )
    return live.on_broker(arguments.brokers, partition_counts, dict(arguments.option))


def _list_queries(arguments: argparse.Namespace) -> None:
    for name, query in sorted(all_queries().items()):
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(arguments: argparse.Namespace) -> None:
    result = all_queries()[arguments.name](get_session(), arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=80)


def _run_job(arguments: argparse.Namespace) -> None:
    job = _JOBS[arguments.name]
    if job.n_inputs not in (None, len(arguments.input)):
        raise SystemExit(
            f"{arguments.name} takes {job.n_inputs} input(s), not {len(arguments.input)}"
        )

    def open_topic(name: str, group: str | None) -> Topic:
        resumed_topics = (
            () if arguments.start in ("earliest", "latest") else arguments.input
        )
        return (
            _make_broker_topic_opener(arguments, resumed_topics)(name, group)
            if arguments.brokers
            else FolderTopic(name)
        )

    spark = get_session()
    topics = [open_topic(name, arguments.group) for name in arguments.input]
    inputs = [dict(zip(arguments.input, topics))] if job.n_inputs is None else topics
    output = (
        open_topic(arguments.output, None) if job.writes_topic else arguments.output
    )
    start = _resolve_start_position(spark, arguments.start, arguments.group)
    options = ("interval", "strict", "quarantine", "group", "step_rows", "state_store")
    settings = JobSettings(
        arguments.checkpoint,
        start,
        **{name: getattr(arguments, name) for name in options},
    )
    job.start(spark, *inputs, output, settings).awaitTermination()


def _resolve_start_position(
    spark: SparkSession, start: str, group: str | None
) -> StartPosition:
    if start in ("earliest", "latest"):
        return EARLIEST if start == "earliest" else LATEST
    offsets = spark.read.parquet(start)
    return (
        StartPosition.at_offsets(offsets)
        if group is None
        else StartPosition.of_group(offsets, group)
    )


def _run_live(arguments: argparse.Namespace) -> None:
    resumable_topics = [
        name for job in live.DEPLOYMENTS if job.start is LATEST for name in job.inputs
    ]
    open_topic = _make_broker_topic_opener(
        arguments, resumable_topics if arguments.offsets else ()
    )
    spark = get_session()
    offsets = spark.read.parquet(arguments.offsets) if arguments.offsets else None
    jobs = live.start_all(
        spark,
        open_topic,
        arguments.checkpoints,
        interval=arguments.interval,
        consumer_offsets=offsets,
    )
    live.await_all(jobs)
