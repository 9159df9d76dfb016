"""Read per-sample BED files of methylation calls."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from methweave.cohort import Cohort
from methweave.functions import exprs
from methweave.session import make_room
from methweave.sources.filesystem import FileEntry, FileSystem
from methweave.sources.sample_files import SampleFiles
from methweave.sources.schemas import CALL_COLUMNS
from methweave.workspace import (
    broadcast_if_small,
    materialize_lookup_table,
    materialize,
)

log = logging.getLogger(__name__)

BED_SUFFIX = ".bed"

# Approximate ratio of a call's size as text to its size in Parquet.
_TEXT_SIZE_RATIO = 8

# The BED fields to parse, as (column name, 1-based field number, type). All other fields are ignored.
_FIELDS = (
    ("chr", 1, "string"),
    ("start_pos", 2, "bigint"),
    ("end_pos", 3, "bigint"),
    ("strand", 6, "string"),
    ("coverage", 10, "bigint"),
    ("percent_methylated", 11, "double"),
)

# Validation patterns for the first eleven fields, and the error reason for a mismatch within the first N fields.
_ANY, _WHOLE = r"[^\t]*+", "[0-9]{1,18}"
_FIELD_PATTERNS = [
    r"[^\t]++",
    _WHOLE,
    _WHOLE,
    *[_ANY] * 6,
    f"(?:{_WHOLE})?",
    rf"(?:{_WHOLE}(?:\.[0-9]+)?)?",
]
_FIELD_ERROR_REASONS = {
    1: "bad_chr",
    3: "bad_position",
    10: "bad_coverage",
    11: "bad_percent",
}

# SQL expression that strips the trailing carriage return left by a CRLF line ending.
LINE_CONTENT = (
    r"IF(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
)


def line_error_expr(line_expr: str) -> str:
    """Build a SQL expression for a line's error reason, or null if it is valid or empty. Valid lines cost one match."""

    def prefix_match_expr(field_patterns: Sequence[str]) -> str:
        pattern = "^" + r"\t".join(field_patterns) + r"(?:\t|\z)"
        return f"{line_expr} RLIKE r'{pattern}'"

    checks = {"too_few_fields": [_ANY] * len(_FIELD_PATTERNS)}
    checks |= {
        reason: _FIELD_PATTERNS[:n_fields]
        for n_fields, reason in _FIELD_ERROR_REASONS.items()
    }
    when_clauses = " ".join(
        f"WHEN NOT {prefix_match_expr(patterns)} THEN '{reason}'"
        for reason, patterns in checks.items()
    )
    return f"CASE WHEN {line_expr} = '' OR {prefix_match_expr(_FIELD_PATTERNS)} THEN NULL {when_clauses} END"


def sample_id_from_path(path: str) -> str:
    """Return the sample ID of a BED file, which is its file name without the suffix."""
    return path.rpartition("/")[2].removesuffix(BED_SUFFIX)


def list_bed_files(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List the BED files in ``folder`` non-recursively, skipping dotfiles."""
    files = [
        entry for entry in FileSystem(spark, folder).entries(folder) if entry.is_file
    ]
    return [
        file
        for file in files
        if file.name.endswith(BED_SUFFIX) and not file.name.startswith(".")
    ]


def find_bed_files(
    spark: SparkSession, folder: str, pattern: str | None = None
) -> list[str]:
    """Return the BED file paths in ``folder`` that match ``pattern``, raising ``FileNotFoundError`` if there are none.

    ``pattern`` is a comma-separated list of regular expressions, one of which must match somewhere in
    ``<folder name>/<file name>``. The rest of the path is ignored, so moving the folder never changes the selection.
    """
    paths = [file.path for file in list_bed_files(spark, folder)]
    if not paths:
        raise FileNotFoundError(f"There is no {BED_SUFFIX} file in {folder}")
    if pattern:
        regexes = [re.compile(regex) for regex in pattern.split(",")]
        paths = [
            path
            for path in paths
            if any(regex.search("/".join(path.split("/")[-2:])) for regex in regexes)
        ]
        if not paths:
            raise FileNotFoundError(
                f"No {BED_SUFFIX} file in {folder} matches {pattern!r}"
            )
    return paths


class MalformedFile(NamedTuple):
    """A file's malformed line count, with the line number and reason of its first error."""

    name: str
    n_malformed: int
    line_no: int
    reason: str

    def __str__(self) -> str:
        return f"{self.name}: {self.n_malformed} malformed, from line {self.line_no} ({self.reason})"


@dataclass(frozen=True)
class ParsedBedFiles:
    """The parsed lines of a set of BED files, excluding headers and empty lines.

    Attributes:
        well_formed: The typed fields of the valid lines.
        faults: The ``sample_id``, ``line_no`` and ``reason`` of each malformed line.
    """

    well_formed: DataFrame
    faults: DataFrame
    sample_ids: tuple[str, ...]

    def calls(self) -> DataFrame:
        """Return the calls from all well-formed lines."""
        return self.well_formed.selectExpr(*CALL_COLUMNS)

    def malformed_files(self) -> list[MalformedFile]:
        """Return the files that contain malformed lines, sorted by name."""
        aggregates = exprs("count(*)", "min(line_no)", "min_by(reason, line_no)")
        error_summaries = self.faults.groupBy("sample_id").agg(*aggregates).collect()
        return sorted(
            MalformedFile(sample_id + BED_SUFFIX, *summary)
            for sample_id, *summary in error_summaries
        )

    def accept(self) -> tuple[Cohort, list[MalformedFile]]:
        """Return a cohort of the files with no malformed lines, and the rejected files. Each rejection is logged."""
        rejected = self.malformed_files()
        for file in rejected:
            log.warning("Rejected %s", file)
        accepted_ids = set(self.sample_ids) - {
            sample_id_from_path(file.name) for file in rejected
        }
        return Cohort(self.calls(), self.sample_ids).only(accepted_ids), rejected


def read_bed_files(
    spark: SparkSession, paths: Sequence[str], header: bool = True
) -> ParsedBedFiles:
    """Read and validate BED files in a single pass, splitting large files across tasks. File names must be unique.

    If ``header`` is true, the first line of each file is skipped regardless of its content. The session's initial
    shuffle partition count is raised if needed to fit the input size.

    The files are read as text because Spark's CSV reader can neither skip exactly one line nor report why a line is
    invalid. Line numbers are computed only for malformed lines, from their offset within a file split and the line
    counts of the preceding splits.
    """
    make_room(
        spark, sum(map(FileSystem(spark, paths[0]).size, paths)) // _TEXT_SIZE_RATIO
    )
    files = SampleFiles(spark, {path: sample_id_from_path(path) for path in paths})
    lines_df = (
        spark.read.options(**files.options)
        .text(files.paths, lineSep="\n")
        .selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS row_no",
            "value AS line_text",
        )
    )
    parsed_df = materialize(_parse_lines(files.tag(lines_df).drop("file_path")))
    # One group per malformed line, plus one per split for all remaining lines.
    line_groups = parsed_df.groupBy(
        *exprs(
            "sample_id",
            "split",
            "reason",
            "IF(reason IS NULL, NULL, row_no) AS fault_no",
        )
    )
    line_counts_df = materialize(
        line_groups.agg(*exprs("count(*) AS n_lines", "min(row_no) AS row_no"))
    )
    split_offsets_df = materialize_lookup_table(
        line_counts_df.groupBy("sample_id", "split")
        .agg(*exprs("sum(n_lines) AS n_lines", "min(row_no) AS first_row_no"))
        .selectExpr(
            "*",
            "sum(n_lines) OVER (PARTITION BY sample_id ORDER BY split) - n_lines AS lines_before",
        )
    )
    errors_df = (
        line_counts_df.join(split_offsets_df, ["sample_id", "split"])
        .selectExpr(
            "sample_id",
            "lines_before + fault_no - first_row_no + 1 AS line_no",
            "reason",
        )
        .filter(f"line_no > {int(header)}")
    )
    valid_df = parsed_df.filter("chr IS NOT NULL")
    if header:
        headers_df = split_offsets_df.filter("lines_before = 0").selectExpr(
            "first_row_no AS row_no"
        )
        valid_df = valid_df.join(
            broadcast_if_small(headers_df, len(paths)), "row_no", "left_anti"
        )
    return ParsedBedFiles(
        valid_df, errors_df, tuple(sorted(sample_id_from_path(path) for path in paths))
    )


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed columns. Malformed lines get null fields and an error ``reason``."""
    cast_exprs = [
        f"CAST(nullif(get(fields, {field_no - 1}), '') AS {dtype}) AS {name}"
        for name, field_no, dtype in _FIELDS
    ]
    return (
        lines_df.selectExpr("*", f"{LINE_CONTENT} AS content")
        .selectExpr("*", f"{line_error_expr('content')} AS reason")
        .selectExpr(
            "*",
            rf"IF(reason IS NULL, split(content, '\t', {len(_FIELD_PATTERNS) + 1}), NULL) AS fields",
        )
        .selectExpr("* EXCEPT (line_text, content, fields)", *cast_exprs)
    )
