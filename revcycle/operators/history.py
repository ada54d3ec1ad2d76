"""Type 2 history (slowly changing dimension) without a table format.

A history table holds every version of every entity: the model columns, an
insert stamp, a modified stamp and a current flag. Loading a batch:

* collapses the batch to one row per key (latest source modification, ties to
  the greatest tracked values column by column, NULL lowest);
* compares each batch row with the current row of its key. It is a change
  when any tracked column differs by plain inequality, so NULL against a value
  is not a change unless ``null_safe`` is set;
* closes changed rows (flag false, modified stamp = load time) and inserts
  their successors, inserts new keys, and keeps unchanged or absent keys;
* inserts a row with a NULL key only if no current row has the same tracked
  values (NULLs equal), so replaying a batch never multiplies such rows.

Closed rows are never touched again, so storage only rewrites current rows
and appends the newly closed ones (see ``revcycle.sources.tables``).

Skew: collapsing uses an aggregate (``max`` of a struct), which Spark reduces
on the map side, so a key holding a large share of the rows shrinks to one row
per map task before the shuffle. The replay operator then groups per key at
most one row per batch, a bound set by the number of batches, not the data.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DateType, StructField, StructType, TimestampType

from revcycle.functions.dates import date_lit, timestamp_lit


@dataclass(frozen=True)
class HistorySpec:
    """How one entity is versioned.

    ``columns`` are the model columns in table order (key included);
    ``tracked`` the columns whose change opens a new version; ``latest_by``
    the columns that pick the latest version of a key within one batch.
    """

    key: str
    columns: tuple[str, ...]
    tracked: tuple[str, ...]
    latest_by: tuple[str, ...] = ()
    inserted: str = "audit_insertdate"
    modified: str = "audit_modifieddate"
    current: str = "is_current"
    stamp_type: str = "timestamp"

    @property
    def history_columns(self) -> tuple[str, ...]:
        return (*self.columns, self.inserted, self.modified, self.current)

    def stamp(self, at) -> Column:
        if isinstance(at, Column):
            return at
        return date_lit(at) if self.stamp_type == "date" else timestamp_lit(at)

    @property
    def stamp_data_type(self):
        return DateType() if self.stamp_type == "date" else TimestampType()


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def _differs(a: Column, b: Column, null_safe: bool) -> Column:
    if null_safe:
        return ~a.eqNullSafe(b)
    return F.coalesce(a != b, F.lit(False))


def collapse_keyed(batch: DataFrame, spec: HistorySpec, group: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-NULL key (per ``group`` too): the latest version by
    ``latest_by``, ties to the greatest tracked values in column order, NULL
    lowest."""
    rest = [c for c in spec.columns if c != spec.key]
    ordered = list(spec.tracked) + [c for c in rest if c not in spec.tracked]
    latest = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(spec.latest_by)],
                            *[F.col(c) for c in ordered])).alias("_m")
    return (batch.filter(F.col(spec.key).isNotNull())
                 .groupBy(spec.key, *group).agg(latest)
                 .select(*group, F.col(spec.key), *[F.col(f"_m.{c}").alias(c) for c in rest])
                 .select(*group, *spec.columns))


def distinct_keyless(batch: DataFrame, spec: HistorySpec, group: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a NULL key, collapsed only when all their values match."""
    return batch.filter(F.col(spec.key).isNull()).select(*group, *spec.columns).dropDuplicates()


def collapse_batch(batch: DataFrame, spec: HistorySpec, group: tuple[str, ...] = ()) -> DataFrame:
    """``collapse_keyed`` plus ``distinct_keyless`` in one aggregate, so the
    batch is read once. Keyless rows group by their whole content."""
    rest = [c for c in spec.columns if c != spec.key]
    ordered = list(spec.tracked) + [c for c in rest if c not in spec.tracked]
    content = F.when(F.col(spec.key).isNull(), F.struct(*[F.col(c) for c in rest])).alias("_content")
    latest = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(spec.latest_by)],
                            *[F.col(c) for c in ordered])).alias("_m")
    return (batch.groupBy(spec.key, content, *group).agg(latest)
                 .select(*group, F.col(spec.key), *[F.col(f"_m.{c}").alias(c) for c in rest])
                 .select(*group, *spec.columns))


def first_load(batch: DataFrame, spec: HistorySpec, at) -> DataFrame:
    """History of one batch loaded into an empty table: every collapsed row, current."""
    s = spec.stamp(at)
    return (collapse_batch(batch, spec)
            .select(*spec.columns, s.alias(spec.inserted), s.alias(spec.modified),
                    F.lit(True).alias(spec.current)))


def detect_changes(current_rows: DataFrame, batch: DataFrame, spec: HistorySpec,
                   null_safe: bool = False) -> DataFrame:
    """Keys whose collapsed batch row changes their current row, with the list
    of tracked columns that differ (in table order, comma-joined)."""
    t = (current_rows.filter(F.col(spec.current) & F.col(spec.key).isNotNull())
         .select(*[F.col(c).alias(f"t__{c}") for c in spec.columns]))
    b = collapse_keyed(batch, spec).select(*[F.col(c).alias(f"b__{c}") for c in spec.columns])
    j = t.join(b, F.col(f"t__{spec.key}") == F.col(f"b__{spec.key}"), "inner")
    names = [F.when(_differs(F.col(f"t__{c}"), F.col(f"b__{c}"), null_safe), F.lit(c))
             for c in spec.tracked]
    return (j.select(F.col(f"t__{spec.key}").alias(spec.key),
                     F.concat_ws(",", *names).alias("changed_columns"))
             .filter(F.col("changed_columns") != ""))


# Column that marks the rows a merge added, for ``apply_batch(mark_opened=True)``.
OPENED = "_opened"
# Largest number of batch keys broadcast to split the current rows map-side.
BROADCAST_BATCH_KEYS = 2_000_000


def _merge_keyed(cur: DataFrame, collapsed: DataFrame, spec: HistorySpec, stamp: Column,
                 null_safe: bool) -> DataFrame:
    cols, key = spec.columns, spec.key
    t = cur.select(*[F.col(c).alias(f"t__{c}") for c in spec.history_columns], F.lit(True).alias("_t"))
    b = collapsed.select(*[F.col(c).alias(f"b__{c}") for c in cols], F.lit(True).alias("_b"))
    j = t.join(b, F.col(f"t__{key}") == F.col(f"b__{key}"), "full_outer")
    has_t = F.coalesce(F.col("_t"), F.lit(False))
    has_b = F.coalesce(F.col("_b"), F.lit(False))
    changed = has_t & has_b & _any([_differs(F.col(f"t__{c}"), F.col(f"b__{c}"), null_safe)
                                    for c in spec.tracked])
    old_row = F.struct(*[F.col(f"t__{c}").alias(c) for c in cols],
                       F.col(f"t__{spec.inserted}").alias(spec.inserted),
                       F.when(changed, stamp).otherwise(F.col(f"t__{spec.modified}")).alias(spec.modified),
                       F.when(changed, F.lit(False)).otherwise(F.col(f"t__{spec.current}")).alias(spec.current),
                       F.lit(False).alias(OPENED))
    new_row = F.struct(*[F.col(f"b__{c}").alias(c) for c in cols],
                       stamp.alias(spec.inserted), stamp.alias(spec.modified),
                       F.lit(True).alias(spec.current), F.lit(True).alias(OPENED))
    rows = F.array(F.when(has_t, old_row), F.when(has_b & (changed | ~has_t), new_row))
    return (j.select(F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("_r"))
             .select("_r.*"))


def apply_batch(current_rows: DataFrame, batch: DataFrame, spec: HistorySpec, at,
                null_safe: bool = False, broadcast_keys: int = BROADCAST_BATCH_KEYS,
                collapsed: bool = False, mark_opened: bool = False) -> DataFrame:
    """Merge one batch into the current rows of a history table.

    Returns the rows that replace ``current_rows``: the new current rows and
    the rows this batch closed (flag false). Earlier closed history is not an
    input and is not rewritten.

    A batch usually touches few of the current keys. When it holds at most
    ``broadcast_keys`` keys they are broadcast, current rows are split on the
    map side into untouched ones (passed through without a shuffle) and
    touched ones, and only the touched rows meet the batch in a full outer
    equi-join on the key. A larger batch meets all current rows in that join.

    With ``collapsed`` the batch is taken as already collapsed (the output of
    ``collapse_batch``, for example staged to storage once), so it is not
    aggregated again by each step that reads it. With ``mark_opened`` the column
    ``OPENED`` tells the rows that this batch added from those that were there.
    """
    stamp = spec.stamp(at)
    cols, key = spec.columns, spec.key
    cur = current_rows.select(*spec.history_columns)
    cur_k = cur.filter(F.col(key).isNotNull())
    if collapsed:
        b_k = batch.filter(F.col(key).isNotNull()).select(*cols)
        b_n = batch.filter(F.col(key).isNull()).select(*cols)
    else:
        b_k = collapse_keyed(batch, spec)
        b_n = distinct_keyless(batch, spec)

    keys = b_k.select(F.col(key).alias("_bk"))
    if broadcast_keys > 0 and keys.limit(broadcast_keys + 1).count() <= broadcast_keys:
        on = F.col(key) == F.col("_bk")
        touched = cur_k.join(F.broadcast(keys), on, "left_semi")
        untouched = cur_k.join(F.broadcast(keys), on, "left_anti")
        keyed = untouched.withColumn(OPENED, F.lit(False)).unionByName(_merge_keyed(touched, b_k, spec, stamp, null_safe))
    else:
        keyed = _merge_keyed(cur_k, b_k, spec, stamp, null_safe)

    # Rows without a key: keep the current ones, insert batch rows that have no
    # current row with equal tracked values.
    cur_n = cur.filter(F.col(key).isNull())
    cond = [F.col(f"b.{c}").eqNullSafe(F.col(f"c.{c}")) for c in spec.tracked]
    new_n = (b_n.alias("b").join(cur_n.alias("c"), cond, "left_anti")
             .select(*[F.col(c) for c in cols], stamp.alias(spec.inserted), stamp.alias(spec.modified),
                     F.lit(True).alias(spec.current), F.lit(True).alias(OPENED)))
    rows = keyed.unionByName(cur_n.withColumn(OPENED, F.lit(False))).unionByName(new_n)
    return rows if mark_opened else rows.drop(OPENED)


def expire_changed(current_rows: DataFrame, batch: DataFrame, spec: HistorySpec, at,
                   null_safe: bool = False) -> DataFrame:
    """The expiring half of a merge: current rows whose key the collapsed
    batch changes are closed (flag false, modified stamp = ``at``) with their
    values kept; nothing is inserted; all other rows pass unchanged."""
    stamp, key = spec.stamp(at), spec.key
    t = current_rows.select(*[F.col(c).alias(f"t__{c}") for c in spec.history_columns])
    b = collapse_keyed(batch, spec).select(*[F.col(c).alias(f"b__{c}") for c in spec.columns])
    j = t.join(b, F.col(f"t__{key}") == F.col(f"b__{key}"), "left")
    changed = (F.coalesce(F.col(f"t__{spec.current}"), F.lit(False)) & F.col(f"b__{key}").isNotNull()
               & _any([_differs(F.col(f"t__{c}"), F.col(f"b__{c}"), null_safe) for c in spec.tracked]))
    return j.select(*[F.col(f"t__{c}").alias(c) for c in spec.columns],
                    F.col(f"t__{spec.inserted}").alias(spec.inserted),
                    F.when(changed, stamp).otherwise(F.col(f"t__{spec.modified}")).alias(spec.modified),
                    F.when(changed, F.lit(False)).otherwise(F.col(f"t__{spec.current}")).alias(spec.current))


def _new_rows(current_rows: DataFrame, batch: DataFrame, spec: HistorySpec, at) -> DataFrame:
    stamp, key = spec.stamp(at), spec.key
    live = current_rows.filter(F.col(spec.current)).select(*spec.history_columns)
    keyed = (collapse_keyed(batch, spec).alias("b")
             .join(live.filter(F.col(key).isNotNull()).select(F.col(key).alias("_k")),
                   F.col(f"b.{key}") == F.col("_k"), "left_anti"))
    cond = [F.col(f"b.{c}").eqNullSafe(F.col(f"c.{c}")) for c in spec.tracked]
    keyless = (distinct_keyless(batch, spec).alias("b")
               .join(live.filter(F.col(key).isNull()).alias("c"), cond, "left_anti"))
    return keyed.unionByName(keyless).select(*spec.columns, stamp.alias(spec.inserted),
                                             stamp.alias(spec.modified), F.lit(True).alias(spec.current))


def insert_new(current_rows: DataFrame, batch: DataFrame, spec: HistorySpec, at) -> DataFrame:
    """The inserting half of a merge: collapsed batch rows whose key has no
    current row (and keyless rows with no equal current row) are inserted as
    current; existing rows pass unchanged."""
    return current_rows.select(*spec.history_columns).unionByName(_new_rows(current_rows, batch, spec, at))


def expire_or_insert(current_rows: DataFrame, batch: DataFrame, spec: HistorySpec, at,
                     null_safe: bool = False) -> DataFrame:
    """Both halves against one snapshot: changed keys are closed and new keys
    inserted, but a changed key gets no successor in this pass."""
    return expire_changed(current_rows, batch, spec, at, null_safe).unionByName(
        _new_rows(current_rows, batch, spec, at))


def apply_to_history(history: DataFrame, batch: DataFrame, spec: HistorySpec, at,
                     null_safe: bool = False, broadcast_keys: int = BROADCAST_BATCH_KEYS) -> DataFrame:
    """``apply_batch`` over a whole history table: closed rows pass through untouched."""
    closed = history.filter(~F.col(spec.current))
    return closed.select(*spec.history_columns).unionByName(
        apply_batch(history.filter(F.col(spec.current)), batch, spec, at, null_safe, broadcast_keys))


def replay_batches(batches: DataFrame, spec: HistorySpec, batch_col: str = "_batch",
                   at_col: str = "_at", null_safe: bool = False) -> DataFrame:
    """History produced by loading ordered batches one after another into an
    empty table, computed in one pass.

    ``batches`` holds the rows of every batch with its ordinal ``batch_col``
    and load time ``at_col``. Equivalent to calling ``apply_batch`` once per
    batch in ordinal order, but needs a single shuffle: rows collapse per key
    and batch, each key's versions (at most one per batch) are sorted, and a
    fold over them opens and closes versions exactly as the incremental merge
    does.
    """
    cols, key = spec.columns, spec.key
    keyed_versions = collapse_keyed(batches, spec, group=(batch_col, at_col))
    schema = {f.name: f.dataType for f in keyed_versions.schema.fields}
    row_type = StructType([StructField(c, schema[c]) for c in cols] + [
        StructField(spec.inserted, spec.stamp_data_type),
        StructField(spec.modified, spec.stamp_data_type),
        StructField(spec.current, BooleanType()),
    ])

    versions = (keyed_versions
                .groupBy(key)
                .agg(F.array_sort(F.collect_list(F.struct(
                    F.col(batch_col).alias("b"), F.col(at_col).alias("at"),
                    F.struct(*[F.col(c) for c in cols]).alias("v")))).alias("vs")))

    def opened(v: Column, at: Column) -> Column:
        return F.struct(*[v[c].alias(c) for c in cols], at.alias(spec.inserted),
                        at.alias(spec.modified), F.lit(True).alias(spec.current))

    def closed(r: Column, at: Column) -> Column:
        return F.struct(*[r[c].alias(c) for c in cols], r[spec.inserted].alias(spec.inserted),
                        at.alias(spec.modified), F.lit(False).alias(spec.current))

    init = F.struct(F.lit(None).cast(row_type).alias("cur"),
                    F.array().cast(ArrayType(row_type)).alias("out"))

    def step(acc: Column, x: Column) -> Column:
        c = acc["cur"]
        changed = c.isNotNull() & _any([_differs(c[k], x["v"][k], null_safe) for k in spec.tracked])
        out = F.when(changed, F.array_append(acc["out"], closed(c, x["at"]))).otherwise(acc["out"])
        nxt = F.when(c.isNull() | changed, opened(x["v"], x["at"])).otherwise(c)
        return F.struct(nxt.cast(row_type).alias("cur"), out.cast(ArrayType(row_type)).alias("out"))

    keyed = (versions.select(F.explode(F.aggregate(
                "vs", init, step, lambda acc: F.array_append(acc["out"], acc["cur"]))).alias("_r"))
             .select("_r.*"))

    # Keyless rows are never closed: each distinct set of values lives from the
    # first batch that brought it.
    first = (distinct_keyless(batches, spec, group=(batch_col, at_col))
             .groupBy(*cols).agg(F.min(F.struct(F.col(batch_col).alias("b"),
                                                F.col(at_col).alias("at"))).alias("_f"))
             .select(*cols, F.col("_f.at").alias(spec.inserted), F.col("_f.at").alias(spec.modified),
                     F.lit(True).alias(spec.current)))
    return keyed.select(*spec.history_columns).unionByName(first.select(*spec.history_columns))


def upsert(target: DataFrame, batch: DataFrame, key: str, compare: list[str],
           overwrite: list[str], on_change: dict[str, Column] | None = None,
           latest_by: list[str] | None = None) -> DataFrame:
    """Update in place: match on ``key`` alone. When a ``compare`` column
    differs (plain inequality) the ``overwrite`` columns take the batch values
    and the ``on_change`` columns take the given expressions; new keys insert
    as given; unmatched target rows stay. A repeated batch key keeps the row
    with the greatest ``latest_by`` values (default: the compared columns)."""
    on_change = on_change or {}
    cols = target.columns
    order = list(latest_by or compare)
    rest = [c for c in cols if c != key and c not in order]
    b = (batch.filter(F.col(key).isNotNull()).groupBy(key)
         .agg(F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_m"))
         .select(key, *[F.col(f"_m.{c}").alias(c) for c in order + rest]))
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in cols], F.lit(True).alias("_t"))
    bb = b.select(*[F.col(c).alias(f"b__{c}") for c in cols], F.lit(True).alias("_b"))
    j = t.join(bb, F.col(f"t__{key}") == F.col(f"b__{key}"), "full_outer")
    has_t = F.coalesce(F.col("_t"), F.lit(False))
    changed = has_t & F.col("_b").isNotNull() & _any(
        [_differs(F.col(f"t__{c}"), F.col(f"b__{c}"), False) for c in compare])
    out = []
    for c in cols:
        if c in overwrite:
            v = F.when(changed, F.col(f"b__{c}")).otherwise(F.col(f"t__{c}"))
        elif c in on_change:
            v = F.when(changed, on_change[c]).otherwise(F.col(f"t__{c}"))
        else:
            v = F.col(f"t__{c}")
        out.append(F.when(has_t, v).otherwise(F.col(f"b__{c}")).alias(c))
    keyless = target.filter(F.col(key).isNull())
    return j.select(*out).filter(F.col(key).isNotNull()).unionByName(keyless)
