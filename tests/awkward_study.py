"""Generate a small synthetic study that covers the edge cases the schemas allow.

Sites cluster around tile and segment boundaries, the data is skewed so that one sample holds a third of the calls,
and names, values and file contents are deliberately unusual or malformed.
"""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from methweave.functions.genome import SEGMENT_BITS, TILE_BASES
from methweave.sources import schemas
from methweave.workspace import ddl_to_arrow_schema

CLUSTERS = {
    "1": (0, TILE_BASES, 5 * TILE_BASES, 2**SEGMENT_BITS, 2**33),
    "2": (3 * TILE_BASES,),
    "X": (TILE_BASES,),
    "MT": (9000,),
}

# Sample ID -> (fraction of sites with calls, typical coverage).
SAMPLES = {
    "deep": (0.97, 30),
    "0042": (0.7, 9),
    "a b+c.v1": (0.6, 12),
    "imputed": (0.5, 14),
    'é%3D="x"/y': (0.4, 15),
    "": (0.3, 20),
    "sparse": (0.02, 20),
}


def write_table(folder: Path, name: str, rows: list[tuple], ddl_schema: str) -> None:
    schema = ddl_to_arrow_schema(ddl_schema)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, folder / f"{name}.parquet")


def write_edge_case_study(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    sites = _generate_sites(rng)
    calls = [
        call
        for sample_id, (site_fraction, depth) in SAMPLES.items()
        for call in _calls(rng, sites, sample_id, site_fraction, depth)
    ]
    calls += [
        ("flat", chr_, start, start + 1, "+", 20, 50.0)
        for chr_, start, _ in sites[:200]
    ]
    calls += [
        ("unstranded", chr_, start, end, ".", 10 + start % 30, 40.0)
        for chr_, start, end in sites[::3]
    ]
    calls += [("deep", "chr1", 0, 1, "-", 15, 10.0)] + [calls[5]] * 2000
    rng.shuffle(calls)

    blacklist = [site[:2] for site in rng.choices(sites, k=40)] + [
        ("1", 3),
        ("9", None),
        (None, 5),
        (None, None),
    ]
    sample_sheet = [
        ("deep", 1, "blood", "case"),
        ("0042", 1, "blood", " Case "),
        ("a b+c.v1", 1, "blood", "control"),
        ("imputed", 2, "liver", "CONTROL"),
        ("", 2, "liver", "control"),
        ("sparse", 2, None, "case"),
        ("flat", None, "liver", "pending"),
        ("no calls", 2, "liver", None),
    ]
    write_table(folder, "meth_calls", calls, schemas.CALLS_SCHEMA)
    write_table(
        folder,
        "cpg_sites",
        sites + sites[::50] + [("uncalled", 70_000, 70_002)],
        schemas.CATALOGUE_SCHEMA,
    )
    write_table(folder, "site_blacklist", blacklist, schemas.BLACKLIST_SCHEMA)
    write_table(
        folder,
        "call_updates",
        _generate_updates(rng, calls, sites),
        schemas.UPDATES_SCHEMA,
    )
    write_table(
        folder, "genome_regions", _generate_regions(rng, sites), schemas.REGIONS_SCHEMA
    )
    write_table(folder, "sample_sheet", sample_sheet, schemas.SAMPLE_SHEET_SCHEMA)
    write_table(
        folder, "bed_lines", _generate_bed_lines(rng, sites), schemas.BED_LINES_SCHEMA
    )


def format_bed_line(
    chr_: str,
    start: object,
    end: object,
    strand: str | None,
    coverage: object,
    percent: object,
) -> str:
    fields = [chr_, start, end, ".", 0, strand, start, end, "0,0,0", coverage, percent]
    return "\t".join("" if field is None else str(field) for field in fields)


def _generate_sites(rng: random.Random) -> list[tuple]:
    sites = set()
    for chr_, centres in CLUSTERS.items():
        for centre in centres:
            for direction in (-1, 1):
                start = centre - 1
                for _ in range(70):
                    sites.add((chr_, max(start, 0), max(start, 0) + 2))
                    start += direction * rng.choice(
                        (2, 2, 7, 13, 30, 30, 90, 201, 500, 1000, 1001)
                    )
    return sorted(sites)


def _calls(
    rng: random.Random,
    sites: list[tuple],
    sample_id: str,
    site_fraction: float,
    depth: int,
) -> list[tuple]:
    calls = []
    for chr_, start, _ in sites:
        if rng.random() > site_fraction or (
            sample_id == "0042" and 2**17 < start < 2**30
        ):
            continue
        amplitude = -45 if sample_id in ("deep", "0042") and start < 2**17 else 45
        mean_percent = (
            50 + amplitude * math.sin(start / 1500)
            if rng.random() > 0.06
            else rng.choice((0, 100))
        )
        for offset, strand in rng.choices(
            ((0, "+"), (1, "-")), k=rng.choice((1, 2, 2, 3))
        ):
            raw_chr = rng.choice(
                ("chr{}", "chr{}", "{}", "CHR{}", "{}Chr", "chrcHr{}")
            ).format(chr_)
            strand = strand if rng.random() > 0.04 else rng.choice((".", "*", "", None))
            coverage = (
                rng.randint(0, 2 * depth)
                if rng.random() > 0.02
                else rng.choice((None, 0, 5000))
            )
            percent = float(min(100, max(0, round(rng.gauss(mean_percent, 8)))))
            percent = (
                percent if rng.random() > 0.02 else rng.choice((None, 255.0, 33.25))
            )
            calls.append(
                (
                    sample_id,
                    raw_chr,
                    start + offset,
                    start + offset + 1,
                    strand,
                    coverage,
                    percent,
                )
            )
    return calls


def _generate_updates(
    rng: random.Random, calls: list[tuple], sites: list[tuple]
) -> list[tuple]:
    target_calls = [
        call for call in calls[:1500] if call[0] in ("deep", "0042", "")
    ] + _calls(rng, sites, "new", 0.3, 15)
    versions = [
        (call, rng.random() < 0.2) for call in rng.choices(target_calls, k=1500)
    ]
    versions += [(call, True) for call in calls if call[0] == "sparse"]
    base_time = datetime(2025, 3, 3, tzinfo=timezone.utc)
    updates = []
    for update_id, (call, withdrawn) in enumerate(versions):
        called_at = base_time + timedelta(
            minutes=rng.choice((0, 59, 60, 200, 60 * 24 * 40))
        )
        received_at = called_at + timedelta(
            seconds=rng.choice((1, 3600, 3601, 3600 * 24 * 50))
        )
        values = (
            (None, None)
            if withdrawn
            else (rng.choice((None, 0, *range(5, 40))), float(rng.randint(0, 100)))
        )
        raw_chr = rng.choice(("", "chr")) + call[1]
        updates.append(
            (
                update_id,
                call[0],
                raw_chr,
                *call[2:5],
                *values,
                withdrawn,
                called_at,
                received_at,
            )
        )
    return updates + updates[::9]


def _generate_regions(rng: random.Random, sites: list[tuple]) -> list[tuple]:
    regions = [
        ("1", 0, 2**62, "domain"),
        ("1", 2**16, 2**33, "domain"),
        ("1", 900, 100, "unmappable"),
    ]
    regions += [
        ("2", 2**17, 3 * 2**16 - 1, "unmappable"),
        ("MT", 8999, 8999, "unmappable"),
        ("chr1", 0, 9000, None),
    ]
    for chr_, start, _ in rng.choices(sites, k=60):
        regions.append(
            (
                chr_,
                start,
                start + rng.choice((1, 2, 700, 5000, 2**21)),
                rng.choice(("island", None)),
            )
        )
    regions += [
        (chr_, start, start + 1100, "unmappable")
        for chr_, start, _ in rng.choices(sites, k=8)
    ]
    return [
        (region_id, *region) for region_id, region in enumerate(regions + regions[-3:])
    ]


def _generate_bed_lines(rng: random.Random, sites: list[tuple]) -> list[tuple]:
    def generate_data_lines() -> list[str]:
        suffixes = ("", "", "\r", '\t"extra', "\t\t")
        return [
            format_bed_line(*call[1:]) + rng.choice(suffixes)
            for call in _calls(rng, sites, "", 0.4, 15)
        ]

    malformed_lines = [
        "chr1 10 11 . 0 + 10 11 0 5 50",
        " ",
        "\t" * 10,
        format_bed_line("1", -1, 0, "+", 5, 50),
        format_bed_line("1", "9" * 19, 1, "+", 5, 50),
        format_bed_line("1", 1, 2, "+", "5.0", 50),
        format_bed_line("1", 1, 2, "+", 5, "50."),
        format_bed_line("1", 1, 2, "+", 5, "50\r\r"),
    ]
    lines_by_path = {
        "inbox/kidney_d21.bed": ["track name=é", *generate_data_lines(), "", "\r"],
        "inbox/lung 2+2.v1.bed": ["", *generate_data_lines()],
        "inbox/imputed.bed": generate_data_lines(),
        "inbox/_kidney_d22.bed": ["header", *generate_data_lines()],
        "inbox/a[1]{x}*100%25.bed": ["header", *generate_data_lines()],
        "inbox/run 12:30, é#?\\.bed": ["header", *generate_data_lines()],
        "inbox/lung_corrupted.bed": [
            "header",
            *generate_data_lines(),
            *malformed_lines,
        ],
        "inbox/header only.bed": ["header"],
        "inbox/.hidden.bed": ["header", *malformed_lines],
        "inbox/upper.BED": ["header", *malformed_lines],
        "inbox/batch=1/nested.bed": ["header", *generate_data_lines()],
        "elsewhere/lung.bed": ["header", *malformed_lines],
    }
    return [
        (path, 3 * index + 5, line)
        for path, lines in lines_by_path.items()
        for index, line in enumerate(lines)
    ]
