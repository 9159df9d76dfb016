"""Tests for the BED-to-BED imputation job. All calls and malformed lines are synthetic."""

import logging
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from methweave.__main__ import NOTHING_DONE, SAMPLES_LEFT_OUT, main
from methweave.jobs.impute import export_indexed, impute_bed_folder, load_bed_folder
from methweave.sources import schemas
from methweave.sources.bed import (
    MalformedFile,
    find_bed_files,
    read_bed_files,
    sample_id_from_path,
)
from methweave.sources.filesystem import FileSystem
from methweave.workspace import create_literal_table
from tests.awkward_study import format_bed_line
from tests.comparison import (
    assert_same_rows,
    collect_sorted_rows,
    override_session_options,
)

HEADER = "chr\tstart\tend\tstrand\tsample\tavg"

CALLS = [
    ("chr1", 100, "+", 10, 80),
    ("chr1", 101, "-", 30, 40),
    ("Chr1", 200, "+", 4, 100),  # below the minimum coverage
    (
        "CHR1",
        401,
        "-",
        10,
        20,
    ),  # unpaired minus-strand call at exactly the minimum coverage
    ("chr1", 500, "+", 20, 90),  # blacklisted
    (
        "chr1",
        600,
        "+",
        6,
        100,
    ),  # meets the minimum coverage only when merged with the next call
    ("chr1", 601, "-", 6, 50),
    ("chr1", 700, "+", 0, 0),
    ("chr1", 800, ".", 25, 10),
    ("chr1", 900, "+", 15, 5),  # not in the catalogue, so never used as a neighbour
    ("chr1", 1600, "+", 500, 0),  # sets the coverage cap
    ("chr1", 2600, "+", 20, 25),
    ("chr2", 100, "+", 20, 60),
    ("chrX", 100, "+", 20, 70),
]
LINES = [
    format_bed_line(chr_, start, start + 1, *values) for chr_, start, *values in CALLS
]
SITES = {
    "1": (50, 100, 200, 400, 500, 600, 700, 800, 1600, 2600, 2700),
    "2": (50, 100),
    "X": (100,),
    "MT": (10,),
}


def write_lines(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


@pytest.fixture
def folders(tmp_path):
    """Write the example inputs and return the input folder, catalogue and output folder paths.

    The site lists use the column names and types that other tools write.
    """
    write_lines(tmp_path / "in" / "s1.bed", ["header", *LINES])
    starts = pa.array(
        [start for positions in SITES.values() for start in positions], pa.uint64()
    )
    chromosomes = pa.array(
        [chr_ for chr_, positions in SITES.items() for _ in positions]
    ).dictionary_encode()
    ends = pa.array([start.as_py() + 2 for start in starts], pa.int32())
    pq.write_table(
        pa.table({"chr": chromosomes, "start": starts, "end": ends}),
        tmp_path / "sites.parquet",
    )
    pq.write_table(
        pa.table({"chr": [1], "start": [500]}), tmp_path / "blacklist.parquet"
    )
    return [str(tmp_path / name) for name in ("in", "sites.parquet", "out")]


def test_cli_end_to_end(spark, folders, tmp_path):
    assert main([*folders, "--blacklist", str(tmp_path / "blacklist.parquet")]) == 0
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["imputed_s1.bed"]
    assert (tmp_path / "out" / "imputed_s1.bed").read_text().splitlines() == [
        HEADER,
        "1\t100\t102\t+/-\ts1\t50.0",
        "1\t200\t202\t\timputed\t40.0",
        "1\t400\t402\t-\ts1\t20.0",
        "1\t600\t602\t+/-\ts1\t75.0",
        "1\t1600\t1602\t\timputed\t50.0",
        "1\t2600\t2602\t+\ts1\t25.0",
        "2\t100\t102\t+\ts1\t60.0",
    ]
    assert main(folders) == NOTHING_DONE


def test_malformed_file_is_logged_and_skipped(spark, folders, tmp_path, caplog):
    write_lines(tmp_path / "in" / "cut.bed", ["header", *LINES, "chr1\t5"])
    with caplog.at_level(logging.WARNING):
        assert (
            main([*folders, "--no-merge-strands", "--min-coverage", "21"])
            == SAMPLES_LEFT_OUT
        )
    assert "cut.bed" in caplog.text
    assert [path.read_text() for path in (tmp_path / "out").iterdir()] == [
        f"{HEADER}\n1\t800\t802\t.\ts1\t10.0\n"
    ]


def test_sample_without_usable_sites_is_reported(spark, folders, tmp_path):
    write_lines(tmp_path / "in" / "failed run.bed", ["header"])
    assert impute_bed_folder(spark, *folders).empty_samples == ["failed run"]


def test_file_selection_ignores_ancestor_directories(spark, tmp_path):
    folder = tmp_path / "lung" / "inbox"
    (folder / "folder.bed").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="no .bed file"):
        find_bed_files(spark, str(folder))

    for name in ("s0.bed", "s1.v1.bed", "s2.bed", ".s0.bed", "s0.BED", "s0.bed.bak"):
        (folder / name).touch()
    assert list(map(sample_id_from_path, find_bed_files(spark, str(folder)))) == [
        "s0",
        "s1.v1",
        "s2",
    ]
    assert list(
        map(sample_id_from_path, find_bed_files(spark, str(folder), "s0,^inbox/s[02]"))
    ) == ["s0", "s2"]
    with pytest.raises(FileNotFoundError, match="matches 'lung'"):
        find_bed_files(spark, str(folder), "lung")


def test_missing_catalogue_error_includes_path(spark, folders):
    with pytest.raises(FileNotFoundError, match="sites.parquet.typo"):
        impute_bed_folder(spark, folders[0], folders[1] + ".typo", folders[2])


def test_reads_all_lines_when_header_is_disabled(spark, tmp_path):
    assert read_bed_files(
        spark, [write_lines(tmp_path / "s.bed", LINES)], header=False
    ).calls().count() == len(LINES)


def test_only_first_line_is_skipped_as_header(spark, tmp_path, caplog):
    line = format_bed_line("chr1", 1, 2, None, None, "33.3")
    write_lines(
        tmp_path / "in" / "blank first.bed", ["", line + "\r", "", line + '\t"x\ty']
    )
    write_lines(tmp_path / "in" / "007.bed", [line, line, "not a call"])
    call = ("chr1", 1, 2, None, None, 33.3)
    calls_df = load_bed_folder(spark, str(tmp_path / "in"), str(tmp_path / "calls"))
    assert collect_sorted_rows(calls_df) == [
        ("007", *call),
        ("blank first", *call),
        ("blank first", *call),
    ]
    assert "007.bed: 1 malformed, from line 3" in caplog.text


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [format_bed_line("1", pos, pos + 1, "+", 5, 50) for pos in range(1, 1001)]
    paths = [
        write_lines(tmp_path / "a.bed", lines),
        write_lines(tmp_path / "b.bed", [*lines[:776], "x", "y"]),
    ]
    paths.append(
        write_lines(
            tmp_path / "c.bed",
            [line if i % 2 else line[1:] for i, line in enumerate(lines)],
        )
    )
    with override_session_options(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        parsed = read_bed_files(spark, paths)
    assert sorted(
        row.line_no for row in parsed.faults.filter("sample_id = 'c'").collect()
    ) == [*range(3, 1001, 2)]
    assert sorted(
        row.start_pos for row in parsed.calls().filter("sample_id = 'c'").collect()
    ) == [*range(2, 1001, 2)]
    cohort, rejected = parsed.accept()
    assert cohort.calls.count() == 999
    assert rejected == [
        MalformedFile("b.bed", 2, 777, "too_few_fields"),
        MalformedFile("c.bed", 499, 3, "bad_chr"),
    ]


@pytest.fixture
def shuffled_result(spark):
    rows = [
        (sample_id, chr_, pos, pos + 2, None, sample_id, pos / 7)
        for sample_id in "ab"
        for chr_ in "123"
        for pos in range(300)
    ]
    random.Random(1).shuffle(rows)
    with override_session_options(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "100",
        },
    ):
        yield create_literal_table(spark, rows, schemas.RESULT_SCHEMA)


def expected_lines(sample_id):
    return [HEADER] + [
        f"{chr_}\t{pos}\t{pos + 2}\t\t{sample_id}\t{pos / 7}"
        for chr_ in "123"
        for pos in range(300)
    ]


def test_concat_preserves_source_order(spark, tmp_path):
    head, second, first = (
        write_lines(tmp_path / name, [name]) for name in ("head", "a", "b")
    )
    filesystem = FileSystem(spark, head)
    assert filesystem.can_concat(head)
    filesystem.concat(head, [first, second])
    assert Path(head).read_text().split()[-2:] == ["b", "a"]


def test_rename_does_not_overwrite_existing_file(spark, tmp_path):
    source = write_lines(tmp_path / "new", ["new"])
    target = write_lines(tmp_path / "old", ["old"])
    with pytest.raises(FileExistsError):
        FileSystem(spark, source).rename(source, target)


def test_index_locates_every_window_in_exported_files(spark, shuffled_result, tmp_path):
    result_df = shuffled_result.replace({"2": "é", "3": "10"}, subset="chr").replace(
        "a", "../a"
    )
    index_df = export_indexed(result_df, ["../a", "b"], str(tmp_path), window_bases=128)
    assert (tmp_path / "imputed_..%2Fa.bed").is_file() and index_df.filter(
        "sample_id = '../a'"
    ).count() == 9
    assert_same_rows(spark.read.parquet(str(tmp_path / "_index")), index_df)
    data = (tmp_path / "imputed_b.bed").read_bytes()
    windows = collect_sorted_rows(index_df.filter("sample_id = 'b'"))
    offset = len(HEADER) + 1
    assert [row[1:3] for row in windows] == [
        (chr_, start) for chr_ in ("1", "10", "é") for start in (0, 128, 256)
    ]
    for (
        _,
        chr_,
        start,
        first_line,
        n_lines,
        first_pos,
        last_pos,
        byte_offset,
        n_bytes,
    ) in windows:
        lines = (
            data[byte_offset : byte_offset + n_bytes].decode().splitlines(keepends=True)
        )
        assert (
            lines == data.decode().splitlines(keepends=True)[first_line - 1 :][:n_lines]
        )
        assert [line.split("\t")[:2] for line in lines] == [
            [chr_, str(pos)] for pos in range(first_pos, last_pos + 1)
        ]
        assert (byte_offset, first_pos) == (offset, start)
        offset += n_bytes
    assert offset == len(data)


def test_reads_underscore_prefixed_file_from_non_default_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./data", tmp_path.as_uri()
    )
    write_lines(tmp_path / "_early.bed", ["header", *LINES])
    assert read_bed_files(
        spark, ["viewfs://remote/data/_early.bed"]
    ).calls().count() == len(LINES)


def test_shuffles_are_sized_from_selected_files(spark, tmp_path, monkeypatch):
    sizes = []
    monkeypatch.setattr(
        "methweave.sources.bed.make_room", lambda _, size: sizes.append(size)
    )
    for copies in (8, 80):
        read_bed_files(spark, [write_lines(tmp_path / f"{copies}.bed", LINES * copies)])
    assert sizes[1] == 10 * sizes[0] > 0
