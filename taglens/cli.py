"""Run a job from the command line: `python -m taglens tags_by_class DATA_DIR --out OUT_DIR`."""

import argparse
import ast
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from taglens import plans
from taglens.session import build_session
from taglens.sources.store import Store

Jobs = dict[str, Callable[..., DataFrame]]


def find_jobs() -> Jobs:
    """Discover the jobs in `taglens.plans`, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return collect_jobs(*(importlib.import_module(module.name) for module in modules))


def collect_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in `modules` with a `spark` parameter, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _format_settings(job: Callable[..., DataFrame]) -> str | None:
    extra_params = list(inspect.signature(job).parameters.values())[2:]
    formatted = [
        str(p.replace(annotation=p.empty)) for p in extra_params if p.name != "out_dir"
    ]
    return f"Settings: {', '.join(formatted)}" if formatted else None


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="taglens")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=job.__doc__, epilog=_format_settings(job)
        )
        subparser.add_argument("data_dir", help="folder that holds the input")
        subparser.add_argument(
            "--out", help="folder for the outputs; without it, rows are shown"
        )
        subparser.add_argument(
            "--set",
            type=_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a further argument of the job, such as vocab_size=500 or targets=[5,59]",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the named job. With `--out`, a job that takes no `out_dir` is saved under its name."""
    jobs = jobs or find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job, settings = jobs[args.job], dict(args.set)
    if args.out and "out_dir" in inspect.signature(job).parameters:
        settings["out_dir"] = args.out
    try:
        inspect.signature(job).bind("spark", args.data_dir, **settings)
    except TypeError as exc:
        parser.error(f"{args.job}: {exc}")
    spark = build_session()
    result = job(spark, args.data_dir, **settings)
    if args.out and "out_dir" not in settings:
        Store(spark, args.out).write(args.job, result)
    else:
        result.show()
