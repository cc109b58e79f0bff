"""Command-line interface: `python -m labourlake <job> <data_dir> [--option value ...]`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from labourlake import plans, streaming
from labourlake.ml.classifiers import ModelSettings
from labourlake.session import get_session

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's jobs by name. A job is a public function whose first parameters are (spark, data_dir)."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def find_jobs() -> dict[str, Job]:
    """Discover all jobs in the `plans` and `streaming` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter if it is a boolean flag, a scalar or a sequence of scalars.

    A `ModelSettings` parameter is expanded into one option per field.
    """
    if isinstance(parameter.default, ModelSettings):
        for name, arg_type in typing.get_type_hints(ModelSettings).items():
            _add_option(
                parser,
                parameter.replace(
                    name=name,
                    annotation=arg_type,
                    default=getattr(parameter.default, name),
                ),
            )
    flag = "--" + parameter.name.replace("_", "-")
    arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
    elif arg_type in (int, float, str):
        required = parameter.default is parameter.empty
        nargs = "+" if typing.get_origin(parameter.annotation) is Sequence else None
        help_text = None if required else f"default: {parameter.default}"
        parser.add_argument(
            flag, type=arg_type, nargs=nargs, required=required, help=help_text
        )


def main(
    arguments: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job and show the first rows of its result, or write the full result to Parquet."""
    parser = argparse.ArgumentParser(prog="labourlake")
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job).replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("data_dir", help="the folder to read")
        job_parser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(job_parser, parameter)

    options = {
        name: value
        for name, value in vars(parser.parse_args(arguments)).items()
        if value is not None
    }
    job = options.pop("job")
    output_path = options.pop("save", None)
    if "models" in inspect.signature(job).parameters:
        model_fields = options.keys() & typing.get_type_hints(ModelSettings)
        options["models"] = ModelSettings(
            **{name: options.pop(name) for name in model_fields}
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("labourlake").setLevel(logging.INFO)
    result = job(SparkSession.getActiveSession() or get_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(50, truncate=False)
