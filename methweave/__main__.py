"""Command-line interface for the BED imputation job: ``python -m methweave --help``."""

import argparse
import logging
import sys
from collections.abc import Sequence

from methweave.jobs.impute import impute_bed_folder
from methweave.session import start_session
from methweave.settings import DEFAULTS, METHODS, Settings

# Non-zero exit codes. Code 2 is reserved for usage errors.
NOTHING_DONE, SAMPLES_LEFT_OUT = 1, 3


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="methweave",
        description="Impute a folder of per-sample BED files and write imputed_<sample>.bed for each.",
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    add = parser.add_argument
    add("input_dir", help="folder with the .bed files")
    add("catalogue_path", help="Parquet table of all CpG sites")
    add("output_dir", help="folder for the results")
    add(
        "--blacklist",
        dest="blacklist_path",
        help="Parquet table of positions to leave out",
    )
    add("--pattern", help="comma-separated regular expressions that select files")
    add(
        "--header",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="skip the first line of each file",
    )
    add(
        "--min-coverage",
        type=int,
        default=DEFAULTS.min_coverage,
        help="fewest reads of an observed site",
    )
    add(
        "--max-distance",
        type=int,
        default=DEFAULTS.max_distance,
        help="farthest neighbour in bases; 0 is no limit",
    )
    add(
        "--merge-strands",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="merge the strands of each site",
    )
    add(
        "--method",
        choices=METHODS,
        default=DEFAULTS.method,
        help="interpolate, or train a model per sample",
    )
    add(
        "--max-runtime-secs",
        type=float,
        default=DEFAULTS.max_runtime_secs,
        help="fitting time per sample",
    )
    add(
        "--max-models",
        type=int,
        help="most candidate models per sample, besides their stacked ensemble",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job and return the exit code."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    try:
        settings = Settings(
            **{
                name: options.pop(name)
                for name in vars(DEFAULTS).keys() & options.keys()
            }
        )
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("methweave").setLevel(logging.INFO)
    try:
        report = impute_bed_folder(start_session(), settings=settings, **options)
    except (FileNotFoundError, FileExistsError) as error:
        logging.error("%s", error)
        return NOTHING_DONE
    return (
        SAMPLES_LEFT_OUT
        if report.rejected_files or report.untrained_samples or report.empty_samples
        else 0
    )


if __name__ == "__main__":
    sys.exit(main())
