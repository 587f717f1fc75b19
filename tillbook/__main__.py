"""The command line: run jobs by name on a warehouse, without prompts."""

import argparse
import uuid
from collections.abc import Sequence

from tillbook.plans.catalog import JOBS
from tillbook.plans.runner import validate_job_calls, run_jobs
from tillbook.session import build_session
from tillbook.sources.warehouse import Warehouse


def parse_job_args(tokens: Sequence[str]) -> list[tuple[str, dict[str, str]]]:
    """Parse `job option=value ... job ...` into (job name, options) pairs."""
    job_calls: list[tuple[str, dict[str, str]]] = []
    for token in tokens:
        name, is_option, value = token.partition("=")
        if not is_option:
            job_calls.append((name, {}))
        elif job_calls:
            job_calls[-1][1][name] = value
        else:
            raise ValueError(f"the option {token} must follow a job name")
    return job_calls


def describe_jobs() -> str:
    lines = []
    for name, job in JOBS.items():
        options = [
            (
                f"{option}=..."
                if parameter.default is parameter.empty
                else f"[{option}=...]"
            )
            for option, parameter in job.options.parameters.items()
        ]
        lines += [" ".join([name, *options]), f"    {job.summary}"]
    return "\n".join(lines)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    parser.add_argument(
        "--list", action="store_true", help="show the jobs and their options"
    )
    parser.add_argument("--warehouse", help="the folder that holds the stored tables")
    parser.add_argument(
        "--run", help="a name for this run; give it again to resume after a stop"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows of each report to print"
    )
    parser.add_argument(
        "jobs", nargs="*", help="job names, each followed by its option=value"
    )
    args = parser.parse_args(argv)
    if args.list:
        print(describe_jobs())
        return
    if not (args.warehouse and args.jobs):
        parser.error("give --warehouse and at least one job")
    try:
        job_calls = validate_job_calls(parse_job_args(args.jobs))
    except ValueError as error:
        parser.error(f"{error}; see --list")

    run_id = args.run or f"run-{uuid.uuid4().hex[:8]}"
    print(f"Starting {run_id}")
    warehouse = Warehouse(build_session(), args.warehouse)
    for name, report in run_jobs(warehouse, run_id, job_calls).items():
        print(f"{name}, stored as report_{name}:")
        report.show(args.show)


if __name__ == "__main__":
    main()
