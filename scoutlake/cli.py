"""Command-line interface. Run ``python -m scoutlake``, or pass ``scoutlake/__main__.py`` to ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from scoutlake import plans, streaming
from scoutlake.domain.target import DEFAULT_TARGET, Target
from scoutlake.plans.ingestion import ingest_live
from scoutlake.plans.refresh import refresh_all
from scoutlake.session import get_session, create_local_df
from scoutlake.sources.dataset import LakeSource
from scoutlake.sources.lakehouse import Lakehouse
from scoutlake.sources.service import Pace, http_fetch

log = logging.getLogger(__name__)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions that take ``spark`` and ``data_dir`` first, excluding readers."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and not name.startswith(("_", "read_"))
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Exceptions propagate and terminate the process."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scoutlake").setLevel(logging.INFO)
    options.command(options)


def _list(_options: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:32}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in sorted(discover_jobs().items())
        )
    )


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = _target_settings(options)
    if "target" in job_params:
        job_kwargs = {"target": Target(**job_kwargs)}
    if unsupported := [name for name in job_kwargs if name not in job_params]:
        raise SystemExit(f"{options.job} has no setting {unsupported[0]}.")
    if not (options.data or options.root):
        raise SystemExit("Give a data folder with --data or a lakehouse with --root.")
    spark = get_session()
    if options.root and "lake" in job_params:
        job_kwargs["lake"] = Lakehouse(spark, options.root, options.prefix)
    result = job(
        spark,
        options.data or LakeSource(options.root, options.stored_silver),
        **job_kwargs,
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _ingest(options: argparse.Namespace) -> None:
    headers = {
        name: os.environ[env_var]
        for name, env_var in (pair.split("=", 1) for pair in options.header)
    }
    spark = get_session()
    run_id = options.resume or int(datetime.now(UTC).timestamp())
    log.info(
        "This is run %d. If it stops, continue it with --resume %d.", run_id, run_id
    )
    run_ts = datetime.fromtimestamp(run_id, UTC).replace(tzinfo=None)
    run_row = (run_id, run_ts, options.league, options.country, options.season)
    schema = "run_id bigint, run_ts timestamp_ntz, league_name string, country string, season string"
    ingest_live(
        Lakehouse(spark, options.root, options.prefix),
        create_local_df(spark, [run_row], schema),
        http_fetch(options.service_url, headers),
        Pace(
            options.seconds_per_request,
            workers=options.workers,
            requests_per_day=options.requests_per_day,
        ),
    )


def _refresh(options: argparse.Namespace) -> None:
    result = refresh_all(
        Lakehouse(get_session(), options.root, options.prefix),
        Target(**_target_settings(options)),
    )
    for layer, status in result.statuses.items():
        print(f"{layer}: {status}")
    result.raise_if_failed()


def _target_settings(options: argparse.Namespace) -> dict[str, object]:
    settings = {
        name: getattr(options, name)
        for name in ("league_id", "nationality", "min_minutes")
    }
    return {name: value for name, value in settings.items() if value is not None}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scoutlake", description="Football statistics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="show all jobs").set_defaults(command=_list)

    run = subparsers.add_parser("run", help="run one job on a data folder")
    run.set_defaults(command=_run)
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    source = run.add_mutually_exclusive_group()
    source.add_argument(
        "--data",
        help="folder with the input tables; without it, the lakehouse's bronze is read",
    )
    source.add_argument(
        "--stored-silver",
        action="store_true",
        help="start from the lakehouse's silver table",
    )
    run.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )

    ingest = subparsers.add_parser(
        "ingest", help="fetch one league and season from the service into bronze"
    )
    ingest.set_defaults(command=_ingest)
    for name in ("--service-url", "--league", "--country", "--season"):
        ingest.add_argument(name, required=True)
    ingest.add_argument(
        "--header",
        action="append",
        default=[],
        metavar="NAME=VARIABLE",
        help="send header NAME with the value of that environment variable, as for an access key",
    )
    ingest.add_argument(
        "--seconds-per-request", type=float, default=Pace.seconds_per_request
    )
    ingest.add_argument("--workers", type=int, default=Pace.workers)
    ingest.add_argument("--requests-per-day", type=int, default=Pace.requests_per_day)
    ingest.add_argument(
        "--resume",
        type=int,
        metavar="RUN",
        help="continue a run from its stored answers",
    )

    refresh = subparsers.add_parser(
        "refresh", help="load new files into bronze, then rebuild silver and gold"
    )
    refresh.set_defaults(command=_refresh)

    for subparser in (run, ingest, refresh):
        subparser.add_argument(
            "--root", required=subparser is not run, help="folder of the lakehouse"
        )
        subparser.add_argument(
            "--prefix", default="scoutlake", help="first part of the namespaces' names"
        )
    for subparser in (run, refresh):
        subparser.add_argument(
            "--league-id", type=int, help=f"default: {DEFAULT_TARGET.league_id}"
        )
        subparser.add_argument(
            "--nationality", help=f"default: {DEFAULT_TARGET.nationality}"
        )
        subparser.add_argument(
            "--min-minutes", type=int, help=f"default: {DEFAULT_TARGET.min_minutes}"
        )
    return parser
