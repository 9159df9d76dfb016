"""Restrict incremental recomputation to the zones around changed sites.

A changed site can only affect imputed values within the distance limit, and those values in turn depend only on sites
within the same limit. The genome is therefore split into zones as wide as the limit. Results can change in a changed
site's zone and the two adjacent zones, and recomputing them requires one more zone of input on each side.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from methweave.functions import exprs
from methweave.workspace import materialize_lookup_table


@dataclass(frozen=True)
class Zones:
    """The zones around a set of changes. ``is_affected`` is false for zones needed only for neighbour lookups."""

    table: DataFrame
    key: list[str]
    width: int

    @classmethod
    def around(
        cls, changes: DataFrame, max_distance: int, by: Sequence[str] = ()
    ) -> "Zones":
        """Build the zones around the positions in ``changes``, grouped by the ``by`` columns."""
        key = [*by, "chr", "zone"]
        with_offsets = changes.selectExpr("*", "explode(sequence(-2, 2)) AS step")
        zones = with_offsets.selectExpr(
            "*", f"start_pos div {max_distance} + step AS zone"
        ).groupBy(key)
        return cls(
            materialize_lookup_table(
                zones.agg(*exprs("bool_or(abs(step) <= 1) AS is_affected"))
            ),
            key,
            max_distance,
        )

    def needed(self, df: DataFrame) -> DataFrame:
        """Filter to the input rows required to recompute the affected zones."""
        return self._join(df, self.table, "left_semi")

    def affected(self, df: DataFrame) -> DataFrame:
        return self._join(df, self.table.filter("is_affected"), "left_semi")

    def unaffected(self, df: DataFrame) -> DataFrame:
        return self._join(df, self.table.filter("is_affected"), "left_anti")

    def edges(self) -> DataFrame:
        """Return the first and last base of each zone as ``start_pos``."""
        explode_bounds = f"explode(array(zone * {self.width}, (zone + 1) * {self.width} - 1)) AS start_pos"
        return self.table.selectExpr("*", explode_bounds)

    def _join(self, df: DataFrame, zones: DataFrame, how: str) -> DataFrame:
        return (
            df.selectExpr("*", f"start_pos div {self.width} AS zone")
            .join(zones, self.key, how)
            .drop("zone")
        )
