"""Run jobs sequentially by name, each against the tables committed by the previous one."""

import inspect
import json
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from functools import partial
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tillbook.plans.catalog import JOBS
from tillbook.sources.scratch import scratch_scope
from tillbook.sources.warehouse import Warehouse

JobCall = str | tuple[str, Mapping[str, object]]

_OPTION_PARSERS = {
    bool: lambda text: {"true": True, "false": False}[text.lower()],
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
}


def run_jobs(
    warehouse: Warehouse, run_name: str, calls: Sequence[JobCall]
) -> dict[str, DataFrame]:
    """Run jobs in sequence, each given by name or as (name, options), and return their reports.

    All names and options are validated before any changes are made. A failing job raises and stops
    the run. Rerunning with the same `run_name` skips completed jobs, or raises if their options
    differ. Each report is written to the table `report_<job>` after the job's changes are
    committed, so an interruption between the two loses only the report.
    """
    reports = {}
    for step_no, (name, options) in enumerate(validate_job_calls(calls), start=1):
        step = f"{run_name}/{step_no} {name}"
        table = f"report_{name}"
        job = partial(_run, warehouse, name, options, table)
        options_json = json.dumps(options, sort_keys=True, default=str)
        with scratch_scope(warehouse.spark):
            version = warehouse.once(step, job, options=options_json)
        snapshot = warehouse.as_of(version)
        if snapshot.counter(table) == version:
            reports[name] = snapshot[table]
    return reports


def validate_job_calls(calls: Sequence[JobCall]) -> list[tuple[str, dict[str, object]]]:
    """Return each job's name and parsed options, raising ValueError if any are invalid."""
    return [
        (
            _validate_job_call(call, {})
            if isinstance(call, str)
            else _validate_job_call(*call)
        )
        for call in calls
    ]


def _run(
    warehouse: Warehouse, name: str, options: Mapping[str, object], table: str
) -> None:
    report = JOBS[name].run(warehouse, **options)
    if report is not None:
        # The counter records which version wrote the report, so a stale one is never returned.
        warehouse.commit(
            replace={table: report}, counters={table: warehouse.version + 1}
        )


def _validate_job_call(
    name: str, options: Mapping[str, object]
) -> tuple[str, dict[str, object]]:
    if name not in JOBS:
        raise ValueError(f"unknown job {name!r}")
    signature = JOBS[name].options
    try:
        signature.bind(**options)
    except TypeError as error:
        raise ValueError(f"job {name}: {error}") from error
    return name, {
        key: _parse_option(signature.parameters[key], value)
        for key, value in options.items()
    }


def _parse_option(parameter: inspect.Parameter, value: object) -> object:
    """Parse a string option, such as a CLI argument, into its parameter's annotated type."""
    if not isinstance(value, str):
        return value
    if get_origin(parameter.annotation) is Sequence:
        return value.split(",")
    target_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    try:
        return _OPTION_PARSERS.get(target_type, str)(value)
    except (ArithmeticError, KeyError, ValueError) as error:
        raise ValueError(
            f"option {parameter.name}: {value!r} is no {target_type.__name__}"
        ) from error
