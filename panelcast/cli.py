"""Command-line interface: ``python -m panelcast JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from panelcast.kernels.network import EmbeddingBag
from panelcast.operators.models import family
from panelcast.operators.training import Candidate, TrainingSettings
from panelcast.plans import (
    cohorts,
    datasets,
    end_to_end,
    experiments,
    features,
    importance,
    panel,
    reports,
    scoring,
    training,
)
from panelcast.runtime.session import build_session
from panelcast.spec import Calendar, PanelSpec, Transition
from panelcast.streaming import jobs as streams

JOB_MODULES = (
    panel,
    cohorts,
    features,
    datasets,
    training,
    end_to_end,
    experiments,
    scoring,
    reports,
    importance,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _fields(text: str) -> dict:
    """Parse a JSON object from a string or file path, converting top-level lists to tuples."""
    fields = json.loads(
        text if text.lstrip().startswith("{") else Path(text).read_text()
    )
    return {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in fields.items()
    }


def panel_spec(text: str) -> PanelSpec:
    fields = _fields(text)
    for name in fields.keys() & {"history", "labels"}:
        start_date = date.fromisoformat(fields[name].pop("first"))
        fields[name] = Calendar(start_date, **fields[name])
    return PanelSpec(**fields)


def training_settings(text: str) -> TrainingSettings:
    return TrainingSettings(**_fields(text))


def transition(text: str) -> Transition:
    return Transition(**_fields(text))


def candidate(text: str) -> Candidate:
    """Parse a candidate from JSON with a ``name``, an optional ``family`` and any model options."""
    fields = _fields(text)
    return Candidate(
        fields.pop("name"), family(fields.pop("family", "cnn_lstm"), **fields)
    )


def bag(text: str) -> EmbeddingBag:
    return EmbeddingBag(**_fields(text))


# Maps a job parameter's type annotation to its ``add_argument`` keyword arguments.
ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": datetime.fromisoformat},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[date]": {"type": date.fromisoformat, "nargs": "+"},
    "Sequence[Bag]": {"type": bag, "nargs": "+", "metavar": "JSON"},
    "Sequence[Candidate]": {"type": candidate, "nargs": "+", "metavar": "JSON"},
    "ModelOptions": {"type": _fields, "metavar": "JSON"},
    "PanelSpec": {"type": panel_spec, "metavar": "JSON"},
    "TrainingSettings": {"type": training_settings, "metavar": "JSON"},
    "Transition": {"type": transition, "metavar": "JSON"},
}


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelcast", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--result", help="a new folder for the result; else a few rows print"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            arg_kwargs = ARGPARSE_KWARGS_BY_TYPE[
                parameter.annotation.removesuffix(" | None")
            ]
            option = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(option, default=parameter.default, **arg_kwargs)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
