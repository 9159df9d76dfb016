"""Access to a study: a directory of Parquet tables for the calls, catalogue, blacklist and related data."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from methweave.cohort import Cohort
from methweave.operators.catalogue import eligible_sites
from methweave.operators.features import Features
from methweave.operators.imputation import interpolate_cohort, link_cohort_neighbours
from methweave.session import apply_defaults, make_room
from methweave.sources import schemas
from methweave.sources.filesystem import FileSystem
from methweave.workspace import new_scratch_path

log = logging.getLogger(__name__)


class Study:
    """The input tables of a study directory and the default pipeline stages derived from them."""

    def __init__(self, spark: SparkSession, study_dir: str) -> None:
        self.spark = apply_defaults(spark)
        self.folder = study_dir
        make_room(spark, FileSystem(spark, study_dir).size(self.path("meth_calls")))

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def output(self, output_dir: str | None, name: str) -> str:
        """Return ``output_dir`` if given; otherwise log and return a new path in the shared scratch directory."""
        if not output_dir:
            output_dir = new_scratch_path(self.spark, name)
            log.warning("No output_dir was given, so the result goes to %s", output_dir)
        return output_dir

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    @property
    def calls(self) -> DataFrame:
        return self._read("meth_calls", schemas.CALLS_SCHEMA)

    @property
    def catalogue(self) -> DataFrame:
        return self._read("cpg_sites", schemas.CATALOGUE_SCHEMA)

    @property
    def blacklist(self) -> DataFrame:
        return self._read("site_blacklist", schemas.BLACKLIST_SCHEMA)

    @property
    def updates(self) -> DataFrame:
        return self._read("call_updates", schemas.UPDATES_SCHEMA)

    @property
    def regions(self) -> DataFrame:
        return self._read("genome_regions", schemas.REGIONS_SCHEMA)

    @property
    def sample_sheet(self) -> DataFrame:
        return self._read("sample_sheet", schemas.SAMPLE_SHEET_SCHEMA)

    @property
    def donor_sheet(self) -> DataFrame:
        return self._read("donor_sheet", schemas.DONOR_SHEET_SCHEMA)

    @property
    def bed_lines(self) -> DataFrame:
        return self._read("bed_lines", schemas.BED_LINES_SCHEMA)

    @cached_property
    def cohort(self) -> Cohort:
        return Cohort.of(self.calls)

    @cached_property
    def sites(self) -> DataFrame:
        """The eligible sites."""
        return eligible_sites(self.catalogue, self.blacklist)

    @cached_property
    def linked(self) -> DataFrame:
        """Each sample's usable sites, linked to their neighbours with no distance limit."""
        return link_cohort_neighbours(self.cohort, self.sites)

    @cached_property
    def imputed(self) -> DataFrame:
        """The interpolated cohort."""
        return interpolate_cohort(self.cohort, self.sites)

    @cached_property
    def features(self) -> Features:
        return Features.of(self.linked)
