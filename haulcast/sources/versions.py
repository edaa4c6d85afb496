"""Precedence rules for deduplicating row versions in the history tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.operators.merge import deduplicate_by_key
from haulcast.operators.skew import null_safe_join
from haulcast.schema import HISTORY_KEYS

# The source file and line of each stored row. Both are null for rows from the source history.
PROVENANCE_COLUMNS = ("file_slot", "line_id")


def precedence_order(history: str) -> list[Column]:
    """Return the sort order for versions of the same key, highest precedence first.

    Later files correct cycles, so the latest is kept. Snapshots are point-in-time records, so the earliest is kept.
    """
    slot_order = F.desc_nulls_last if history == "cycle_history" else F.asc_nulls_last
    return [slot_order("file_slot"), F.asc("line_id")]


def merge_versions(
    history: str, new: DataFrame, old: DataFrame | None = None
) -> DataFrame:
    """Return the highest-precedence version of each key across `new` and `old`."""
    versions_df = new if old is None else new.unionByName(old, allowMissingColumns=True)
    return deduplicate_by_key(
        versions_df, HISTORY_KEYS[history], precedence_order(history)
    )


def upsert_versions(history: str, updates_df: DataFrame, old: DataFrame) -> DataFrame:
    """Upsert a small table with unique keys into a large one, applying `merge_versions` only to the affected keys."""
    key = HISTORY_KEYS[history]
    matched_df, unmatched_df = (
        null_safe_join(old, updates_df.select(*key), key, how)
        for how in ("left_semi", "left_anti")
    )
    return merge_versions(history, updates_df, matched_df).unionByName(
        unmatched_df, allowMissingColumns=True
    )
