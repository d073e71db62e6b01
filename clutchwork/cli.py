"""Command-line interface for running a job on a directory of input tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from clutchwork.catalog import discover_jobs
from clutchwork.session import build_session
from clutchwork.sources.sinks import write_csv
from clutchwork.sources.tables import InputError
from clutchwork.storage import join_path
from clutchwork.study import DEFAULT_STUDY, Study


def _parse_species_days(text: str) -> tuple[str, int]:
    species, _, days = text.partition("=")
    if not species or not days.isdecimal():
        raise argparse.ArgumentTypeError(f"expected SPECIES=DAYS, got {text!r}")
    return species, int(days)


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in discover_jobs().items()
    )
    parser = argparse.ArgumentParser(
        prog="clutchwork",
        description="Run one job on a folder of input tables.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of input tables"
    )
    parser.add_argument(
        "--output",
        metavar="DIR",
        help="where to save; a report is saved as CSV under its name",
    )
    parser.add_argument(
        "--show",
        type=int,
        metavar="ROWS",
        help="rows to print; by default 20, or none with --output",
    )
    parser.add_argument(
        "--nest",
        help="for visit_history and clean_nest_lookup: the one nest id to look up",
    )
    parser.add_argument(
        "--model",
        metavar="DIR",
        help="for fate_model_check: a saved multinomial_fate_fit to use",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    study_group = parser.add_argument_group("study settings")
    study_group.add_argument(
        "--first-year",
        type=int,
        default=DEFAULT_STUDY.first_year,
        help="leave out earlier visits",
    )
    study_group.add_argument(
        "--last-panel-year",
        type=int,
        default=DEFAULT_STUDY.last_panel_year,
        help="the end of the abundance series",
    )
    study_group.add_argument(
        "--fledging-days",
        type=_parse_species_days,
        action="append",
        default=[],
        metavar="SPECIES=DAYS",
        help="the age past which a brood can fly; may be repeated",
    )
    study_group.add_argument(
        "--site",
        action="append",
        help="a study site, in place of the site table; may be repeated",
    )
    study_group.add_argument(
        "--keep-missing",
        action="store_true",
        help="leave unknown covariates null instead of 0",
    )
    study_group.add_argument(
        "--blank-is-missing",
        action="store_true",
        help="read a blank chick status as no brood",
    )
    return parser


def _build_study(args: argparse.Namespace) -> Study:
    return replace(
        DEFAULT_STUDY,
        first_year=args.first_year,
        last_panel_year=args.last_panel_year,
        fledging_days={**DEFAULT_STUDY.fledging_days, **dict(args.fledging_days)},
        missing_covariate=(
            None if args.keep_missing else DEFAULT_STUDY.missing_covariate
        ),
        blank_is_missing=args.blank_is_missing,
        sites=args.site,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv`, which defaults to the process's arguments, and run the requested job."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = discover_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    job_options = {
        name: value
        for name in ("nest", "model")
        if (value := getattr(args, name)) is not None
    }
    for name in job_options.keys() - job_params.keys():
        parser.error(f"{args.job} does not take --{name}")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("clutchwork").setLevel(logging.INFO)

    candidate_kwargs = {
        "output_dir": args.output,
        "study": _build_study(args),
        **job_options,
    }
    spark = build_session(args.master)
    try:
        result_df = job(
            spark,
            args.data_dir,
            **{
                name: value
                for name, value in candidate_kwargs.items()
                if name in job_params
            },
        )
        if args.output and "output_dir" not in job_params:
            write_csv(result_df, join_path(args.output, args.job))
    except (InputError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    # show() recomputes the result, so a saved result is only printed on request.
    num_rows = args.show if args.show is not None else 0 if args.output else 20
    if num_rows:
        result_df.show(num_rows, truncate=40)
