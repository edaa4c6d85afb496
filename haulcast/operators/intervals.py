"""Point-in-interval range joins on timestamps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.functions.values import quote_identifier
from haulcast.operators.skew import find_skewed_keys, get_group_limit, salted_join

# Intervals that span more cells than this are joined to the non-empty cells instead of being exploded.
MAX_UNROLLED_CELLS = 400
# Salting spreads each entity's long intervals across up to this many tasks.
LONG_INTERVAL_SALTS = 256


class BinnedTimeline:
    """Timestamped points of many entities, bucketed into fixed-duration bins (*cells*) for range joins.

    Joining on the entity alone would compare each of its points with each of its intervals. Adding the cell to the
    join key compares only rows that are close in time, and produces no duplicates because each point is in one cell.
    Skewed cells are detected once and salted in every join. Set `cell` to about the length of a typical interval.
    """

    def __init__(
        self,
        points_df: DataFrame,
        entity: str,
        time_col: str,
        cell: timedelta = timedelta(days=1),
    ):
        self._entity, self._time = entity, time_col
        self._cell_micros = cell // timedelta(microseconds=1)
        self._keys = [entity, "_cell"]
        valid_df = points_df.filter(
            F.col(entity).isNotNull() & F.col(time_col).isNotNull()
        )
        self._points = valid_df.withColumn("_cell", self._cell_of(time_col))
        counts_df = self._points.groupBy(*self._keys).count()
        self._first, self._last, max_count = (
            counts_df.agg(F.min("_cell"), F.max("_cell"), F.max("count"))
            .fillna(0)
            .first()
        )
        self._crowded = (
            find_skewed_keys(self._points, self._keys)
            if max_count > get_group_limit(points_df.sparkSession)
            else None
        )

    def _cell_of(self, time_col: str) -> Column:
        return F.expr(
            f"unix_micros({quote_identifier(time_col)}) div {self._cell_micros}"
        )

    def within(
        self, intervals_df: DataFrame, start_col: str, end_col: str
    ) -> DataFrame:
        """Join each point to every interval of the same entity where start <= time <= end.

        Intervals may overlap and be of any length. The two DataFrames must not share column names except the entity.
        """
        # Clamp to the range of the points: a cycle with an invalid start can span decades of mostly empty cells.
        first_cell = F.greatest(self._cell_of(start_col), F.lit(self._first))
        last_cell = F.least(self._cell_of(end_col), F.lit(self._last))
        valid_df = intervals_df.filter(
            F.col(self._entity).isNotNull()
            & (F.col(start_col) <= F.col(end_col))
            & (first_cell <= last_cell)
        )
        is_short = last_cell - first_cell < MAX_UNROLLED_CELLS
        cells_df = valid_df.filter(is_short).withColumn(
            "_cell", F.explode(F.sequence(first_cell, last_cell))
        )
        if self._last - self._first >= MAX_UNROLLED_CELLS:
            long_df = valid_df.filter(~is_short).withColumn(
                "_salt", F.pmod(F.xxhash64(start_col, end_col), LONG_INTERVAL_SALTS)
            )
            salts_df = long_df.select(self._entity, "_salt").distinct()
            point_cells_df = (
                self._points.select(*self._keys).distinct().join(salts_df, self._entity)
            )
            matched_df = long_df.join(point_cells_df, salts_df.columns).filter(
                F.col("_cell").between(first_cell, last_cell)
            )
            cells_df = cells_df.unionByName(matched_df.drop("_salt"))
        candidates_df = salted_join(
            self._points, cells_df, self._keys, self._crowded, [self._time]
        )
        return candidates_df.filter(
            F.col(self._time).between(F.col(start_col), F.col(end_col))
        ).drop("_cell")
