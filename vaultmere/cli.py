"""Command-line interface. Cluster settings come from `spark-submit` or the Spark configuration."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import UTC, datetime
from itertools import chain

from vaultmere.plans.governance.policies import POLICY_BINDINGS, NoPolicyError
from vaultmere.plans.governance.serving import (
    QueryRefusedError,
    publish_role_views,
    run_query,
)
from vaultmere.plans.medallion.batch import (
    ALL_TABLES,
    DATA_TABLES,
    STAGES,
    BatchJob,
    table_inventory,
)
from vaultmere.plans.medallion.silver import get_stored_fraud_rule
from vaultmere.plans.privacy.jobs import MissingSecretError
from vaultmere.plans.quality.gate import LoadBlockedError
from vaultmere.registry import JOBS
from vaultmere.session import build_session
from vaultmere.settings import CATALOG, RUN_TIME
from vaultmere.sources import synthetic
from vaultmere.sources.catalog import LAYERS
from vaultmere.sources.extracts import LoadedSource, SchemaMismatchError
from vaultmere.sources.run_log import OutputInUseError
from vaultmere.sources.warehouse import Warehouse
from vaultmere.streaming.runner import Schedule


class UsageError(ValueError):
    """Raised when a command is given unsupported options."""


_EXPECTED_ERRORS = (
    FileNotFoundError,
    LoadBlockedError,
    MissingSecretError,
    NoPolicyError,
    OutputInUseError,
    QueryRefusedError,
    SchemaMismatchError,
    UsageError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("vaultmere").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except _EXPECTED_ERRORS as error:
        print(f"vaultmere: {error}", file=sys.stderr)
        return 1
    return 0


def _list_jobs(_: Namespace) -> None:
    """List the available jobs."""
    for name, job in JOBS.items():
        print(f"{name:<31}{inspect.getdoc(job).splitlines()[0]}")


def _generate_extracts(arguments: Namespace) -> None:
    """Write synthetic source extracts to a new directory."""
    synthetic.write_extracts(
        build_session(), arguments.source, arguments.scale, arguments.run_time
    )


def _run_batch(arguments: Namespace) -> None:
    """Run the full batch pipeline, from extracts to gold, data quality results and reports."""
    warehouse = Warehouse(build_session(), arguments.output)
    rule = get_stored_fraud_rule(warehouse)
    overrides = {name: getattr(arguments, name) for name in asdict(rule)}
    rule = replace(
        rule, **{name: value for name, value in overrides.items() if value is not None}
    )
    job = BatchJob(
        warehouse,
        arguments.source,
        run_time=arguments.run_time,
        catalog=arguments.catalog,
        fraud_rule=rule,
        strict=arguments.strict,
        owner=arguments.owner,
        schema_prefix=arguments.schema_prefix,
    )
    run = job.run(
        arguments.stages, resume=arguments.resume, take_over=arguments.take_over
    )
    _publish_role_views(warehouse)
    if run.finished_stages().keys() >= DATA_TABLES.keys():
        table_inventory(warehouse, run).show(truncate=False)


def _run_job(arguments: Namespace) -> None:
    """Run a single job, and show or save its result."""
    job = JOBS[arguments.job]
    options = {
        "output_dir": arguments.output,
        "run_time": arguments.run_time,
        "catalog": arguments.catalog,
        "seed": arguments.seed,
        "schedule": arguments.every and Schedule(every=arguments.every),
    }
    job_kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise UsageError(f"{arguments.job} takes no {', '.join(sorted(unsupported))}")
    source = (
        LoadedSource(arguments.source, arguments.silver)
        if arguments.silver
        else arguments.source
    )
    result_df = job(build_session(), source, **job_kwargs)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.rows)


def _run_query(arguments: Namespace) -> None:
    """Run SQL on the warehouse as a member of the given groups, applying their grants and masks."""
    warehouse = Warehouse(build_session(), arguments.output)
    groups = arguments.groups
    result_df = run_query(
        warehouse, arguments.statement, ALL_TABLES, groups, arguments.catalog
    )
    result_df.show(arguments.rows, truncate=False)


def _publish(arguments: Namespace) -> None:
    """Register tables and role views in the SQL catalog, and list superseded directories."""
    warehouse = Warehouse(build_session(), arguments.output)
    warehouse.set_up(arguments.schema_prefix)
    for table in warehouse.tables():
        if table.layer in LAYERS:
            warehouse.publish(table)
        for directory in warehouse.superseded(table):
            print(directory)
    _publish_role_views(warehouse)


def _publish_role_views(warehouse: Warehouse) -> None:
    if warehouse.exists(POLICY_BINDINGS):
        publish_role_views(warehouse, [*chain(*DATA_TABLES.values())])


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="vaultmere", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    run_time_help = (
        "the moment to take for now, in ISO 8601; UTC unless it names a zone"
    )
    schema_prefix_help = "name the SQL schemas PREFIX_bronze and so on"

    def add_command(name: str, handler) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", _list_jobs)

    generate = add_command("generate", _generate_extracts)
    generate.add_argument("source", help="folder to write the extracts to")
    generate.add_argument(
        "--scale", type=int, default=1, help="multiples of 80,000 transactions"
    )
    generate.add_argument(
        "--run-time", type=_parse_timestamp, default=RUN_TIME, help=run_time_help
    )

    batch = add_command("batch", _run_batch)
    batch.add_argument("source", help="folder of the source extracts")
    batch.add_argument("output", help="folder of the warehouse")
    batch.add_argument(
        "--run-time", type=_parse_timestamp, required=True, help=run_time_help
    )
    batch.add_argument(
        "--resume", action="store_true", help="skip what the last run finished"
    )
    batch.add_argument(
        "--take-over", action="store_true", help="the last run died; go ahead"
    )
    batch.add_argument(
        "--strict", action="store_true", help="fail on any broken constraint"
    )
    batch.add_argument("--catalog", default=CATALOG, help="the bank's catalog")
    batch.add_argument(
        "--owner", help="a user who is granted full access besides the roles"
    )
    batch.add_argument("--schema-prefix", help=schema_prefix_help)
    batch.add_argument(
        "--stages", nargs="+", choices=STAGES, default=STAGES, help="run only these"
    )
    batch.add_argument(
        "--high-limit", type=int, help="flag any amount above this from now on"
    )
    batch.add_argument(
        "--foreign-limit", type=int, help="flag foreign amounts above this"
    )
    batch.add_argument("--home-country", help="the country that is not foreign")

    run = add_command("run", _run_job)
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from `vaultmere jobs`"
    )
    run.add_argument("source", help="folder of the source extracts")
    run.add_argument(
        "--silver", help="read silver from this warehouse, not from the extracts"
    )
    run.add_argument(
        "--output", help="folder of the warehouse, for jobs that store tables"
    )
    run.add_argument("--run-time", type=_parse_timestamp, help=run_time_help)
    run.add_argument("--catalog", help="the bank's catalog")
    run.add_argument("--seed", type=int, help="for jobs that draw at random")
    run.add_argument(
        "--every", help='keep a stream running at this interval, such as "1 minute"'
    )
    run.add_argument("--save", help="write the result to this new folder as Parquet")
    run.add_argument("--rows", type=int, default=20, help="rows to show")

    publish = add_command("publish", _publish)
    publish.add_argument("output", help="folder of the warehouse")
    publish.add_argument("--schema-prefix", help=schema_prefix_help)

    query = add_command("query", _run_query)
    query.add_argument("output", help="folder of the warehouse")
    query.add_argument(
        "statement", help="SQL on tables such as customer_360 or dq_results"
    )
    query.add_argument("--groups", nargs="+", required=True, help="the reader's groups")
    query.add_argument("--catalog", default=CATALOG, help="the bank's catalog")
    query.add_argument("--rows", type=int, default=20, help="rows to show")
    return parser
