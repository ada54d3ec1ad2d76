"""Merging micro-batch updates into a versioned state table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revcycle.operators.joins import broadcast_if_small
from revcycle.sources.tables import SnapshotTable


def previous(table: SnapshotTable, batch_id: int, empty: DataFrame) -> DataFrame:
    """The state as of the end of the previous batch (``empty`` before the first)."""
    n = table.latest_at_most(batch_id)
    return table.read(n) if n is not None else empty


def changed_keys(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The keys a micro-batch changed, broadcast when few (after a size
    check) so the stored state is filtered without being shuffled."""
    return broadcast_if_small(updates.select(*keys))


def upsert_keyed(prev: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``prev`` whose key was not updated, plus the updates."""
    return prev.join(changed_keys(updates, keys), keys, "left_anti").unionByName(updates.select(*prev.columns))


def stage_updates(updates: DataFrame, path: str) -> DataFrame:
    """Write a micro-batch's updates to ``path`` (replacing an earlier attempt
    of the same batch) and read them back, so the merge reads them from
    storage instead of recomputing the stateful step."""
    updates.write.mode("overwrite").parquet(path)
    return updates.sparkSession.read.parquet(path)
