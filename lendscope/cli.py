"""Command-line interface. Run with `python -m lendscope JOB DATA_DIR [options]` or through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from decimal import Decimal
from types import ModuleType

from pyspark.sql import DataFrame

from lendscope.functions.markup import Pick
from lendscope.plans import (
    announcements,
    crawl,
    exports,
    market,
    models,
    network,
    rate_index,
    series,
    site_loans,
    study,
    tenders,
    web_pages,
)
from lendscope.session import build_session
from lendscope.sources.folders import new_run_folder
from lendscope.sources.outputs import JobOutput
from lendscope.streaming import jobs as streams

_JOB_MODULES = (
    study,
    site_loans,
    crawl,
    exports,
    rate_index,
    market,
    series,
    models,
    tenders,
    announcements,
    network,
    web_pages,
    streams,
)


def _picks(text: str) -> dict[str, Pick]:
    return {name: Pick(**spec) for name, spec in json.loads(text).items()}


# Maps a job parameter's type annotation to its `add_argument` options.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "str": {},
    "str | None": {},
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "Decimal": {"type": Decimal},
    "tuple[str, ...]": {"nargs": "+"},
    "tuple[int, ...]": {"nargs": "+", "type": int},
    "tuple[Decimal, ...]": {"nargs": "+", "type": Decimal},
    "Mapping[str, Pick]": {"type": _picks, "metavar": "JSON"},
    **dict.fromkeys(
        ["Decoder | None", "PdfDecoder", "SheetDecoder"],
        {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"},
    ),
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions defined in `modules` whose first parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each keyword-only job parameter."""
    parser = argparse.ArgumentParser(
        prog="lendscope", description="Lending-market analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--out-dir",
            help="where to write; by default a new folder under spark.checkpoint.dir",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="N",
            help="print the first N rows of the result",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = "--" + parameter.name.replace("_", "-")
                options = _ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation]
                if parameter.default is parameter.empty:
                    subparser.add_argument(flag, required=True, **options)
                else:
                    subparser.add_argument(
                        flag,
                        default=parameter.default,
                        help="default: %(default)s",
                        **options,
                    )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the selected job. If it does not write its own output, publish its DataFrame as the `result` table."""
    args = vars(build_parser(modules).parse_args(argv))
    name = args.pop("job")
    rows_to_show = args.pop("show")
    job = discover_jobs(modules)[name]
    spark = build_session()
    out_dir = args.pop("out_dir") or new_run_folder(spark, name)
    if "out_dir" in inspect.signature(job).parameters:
        result_df = job(spark, out_dir=out_dir, **args)
    else:
        result_df = JobOutput(spark, name, out_dir).publish(
            "result", job(spark, **args)
        )
    if rows_to_show:
        result_df.show(rows_to_show, truncate=40)
    print(f"{name} wrote to {out_dir}")
