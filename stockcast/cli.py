"""Run a job from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from stockcast.plans import (
    backtests,
    demand,
    estimates,
    forecasts,
    incremental,
    quality,
    reports,
    sales,
    stock,
    streams,
    workbooks,
)
from stockcast.session import build_session
from stockcast.settings import DEFAULTS, Settings

_JOB_MODULES = (
    reports,
    workbooks,
    quality,
    sales,
    stock,
    demand,
    forecasts,
    backtests,
    estimates,
    incremental,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public plan functions that take a ``spark`` parameter, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the job, and save or show its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = discover_jobs()[args.job]
    try:
        settings = Settings(**{f.name: getattr(args, f.name) for f in fields(Settings)})
        options = {
            "out_dir": args.out,
            "interval": args.interval,
            "settings": None if settings == DEFAULTS else settings,
        }
        job_kwargs = {
            name: value for name, value in options.items() if value is not None
        }
        signature = inspect.signature(job)
        source = (
            _parse_sources(args.input)
            if "sources" in signature.parameters
            else args.input
        )
        signature.bind(None, source, **job_kwargs)
        if settings.legacy and job.__module__ == streams.__name__:
            raise ValueError("a stream cannot use legacy weeks")
    except (TypeError, ValueError) as exc:
        parser.error(f"{args.job}: {exc}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stockcast").setLevel(logging.INFO)
    result = job(build_session(), source, **job_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _parse_sources(spec: str) -> list[tuple[str, str]]:
    entries = [entry.partition("=") for entry in spec.split(",")]
    if not all(kind and path for kind, _, path in entries):
        raise ValueError("name the input as KIND=PATH,KIND=PATH")
    return [(kind, path) for kind, _, path in entries]


def _build_parser() -> argparse.ArgumentParser:
    job_help = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in discover_jobs().items()
    ]
    parser = argparse.ArgumentParser(
        prog="stockcast",
        description="Inventory rotation analysis and demand forecasting on Spark.",
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "input", metavar="INPUT", help="folder of inputs, or KIND=PATH,..."
    )
    parser.add_argument(
        "--out", metavar="DIR", help="folder for the files that the job writes"
    )
    parser.add_argument(
        "--save", metavar="DIR", help="new folder for the result, as Parquet"
    )
    parser.add_argument(
        "--interval", help='keep a streaming job running, as in "5 minutes"'
    )
    rules_group = parser.add_argument_group("business rules")
    for field in fields(Settings):
        flag = f"--{field.name.replace('_', '-')}"
        if field.type is bool:
            rules_group.add_argument(flag, action="store_true")
        else:
            rules_group.add_argument(
                flag,
                type=field.type,
                default=field.default,
                metavar="N",
                help="default %(default)s",
            )
    return parser
