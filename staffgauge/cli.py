"""Run any job from the command line. A job's options are the parameters of its function."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Iterator, Sequence
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from staffgauge.domain import PROFESSIONS, STATUSES
from staffgauge.models.norm_model import FAMILIES
from staffgauge.operators.augment import METHODS
from staffgauge.plans import (
    augmentation,
    end_to_end,
    estimates,
    features,
    importing,
    intake,
    preparation,
    release,
    reports,
    results,
    studies,
    training,
    updates,
)
from staffgauge.session import start_session
from staffgauge.streaming import answers, arrivals, monitoring, totals

_BUILD_MODULES = (
    importing,
    features,
    intake,
    preparation,
    augmentation,
    training,
    studies,
    end_to_end,
)
_REPORTING_MODULES = (release, updates, reports, estimates, results)
_STREAMING_MODULES = (totals, arrivals, monitoring, answers)
STAFFING_MODULES = _BUILD_MODULES + _REPORTING_MODULES + _STREAMING_MODULES

_OPTION_HELP = {
    "output_dir": "where to write; without it, a new folder within spark.checkpoint.dir",
    "folder": "read the files in this folder instead of the raw table",
    "analysis_dir": "read the analysis tables published here instead of the raw tables",
    "model_dir": "the folder of the saved models",
    "models": "the model names whose result files count",
    "shards": "the fewest parts that each data set is trained in, one per task",
    "shard_rows": "train rows per part, beyond which there are more parts",
    **dict.fromkeys(("profession", "professions"), ", ".join(PROFESSIONS)),
    **dict.fromkeys(("family", "families"), ", ".join(FAMILIES)),
    "status": ", ".join(STATUSES.values()),
    "start_at": ", ".join(end_to_end.STAGES),
    "augmentation": ", ".join(METHODS),
    "factor": "synthetic rows per train row",
    "patience": "rounds without improvement after which training stops",
    "strict": "clean by the train rows alone and drop features that give the headcount away",
    "as_text": "take the pattern literally",
    "interval": "keep running and look for new files this often, as in '1 minute'",
}


def discover_jobs(
    modules: Sequence[ModuleType] = STAFFING_MODULES,
) -> dict[str, Callable]:
    """Map command names to public functions that take ``spark, data_dir`` and return DataFrames."""
    jobs = {}
    for module in modules:
        for name, function in vars(module).items():
            if inspect.isfunction(function) and function.__module__ == module.__name__:
                signature = inspect.signature(function)
                has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
                returns_dataframes = signature.return_annotation in (
                    DataFrame,
                    dict[str, DataFrame],
                )
                if has_job_params and returns_dataframes and not name.startswith("_"):
                    jobs[name.replace("_", "-")] = function
    return jobs


def build_parser(
    modules: Sequence[ModuleType] = STAFFING_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="staffgauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="the folder of the raw tables")
        for parameter in _iter_options(job):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argparse_kwargs(parameter)
            )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--save-as", help="a new folder for the whole result as Parquet"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = STAFFING_MODULES
) -> None:
    """Parse the arguments, run the selected job and show the first rows of its result."""
    parser = build_parser(modules)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = start_session(dict(s.split("=", 1) for s in args.conf))
    job = discover_jobs(modules)[args.job]
    try:
        result = job(spark, args.data_dir, **_build_kwargs(job, vars(args)))
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    for name, df in ({"": result} if isinstance(result, DataFrame) else result).items():
        if args.save_as:
            df.write.parquet(f"{args.save_as}/{name}")
        if args.show:
            df.show(args.show)


def _get_parameters(target: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(target).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in ("spark", "data_dir")
    ]


def _iter_options(target: Callable) -> Iterator[inspect.Parameter]:
    """Yield a job's parameters, flattening settings dataclasses into their fields."""
    for parameter in _get_parameters(target):
        if dataclasses.is_dataclass(parameter.annotation):
            for option in _iter_options(parameter.annotation):
                yield option.replace(default=getattr(parameter.default, option.name))
        else:
            yield parameter


def _build_kwargs(target: Callable, args: dict) -> dict:
    def resolve_value(parameter: inspect.Parameter) -> object:
        param_type = parameter.annotation
        is_settings = dataclasses.is_dataclass(param_type)
        return (
            param_type(**_build_kwargs(param_type, args))
            if is_settings
            else args[parameter.name]
        )

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_parameters(target)
    }


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Build ``add_argument`` kwargs for a ``T``, ``T | None`` or ``Sequence[T]`` parameter."""
    param_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    help_text = _OPTION_HELP.get(parameter.name, "")
    if param_type is bool:
        return {"action": "store_true", "help": help_text}
    is_list = typing.get_origin(parameter.annotation) is Sequence
    kwargs = {"type": param_type, "nargs": "+" if is_list else None, "help": help_text}
    if parameter.default is parameter.empty:
        return {**kwargs, "required": True}
    if parameter.default:
        kwargs["help"] += " (default: %(default)s)"
    return {**kwargs, "default": parameter.default}
