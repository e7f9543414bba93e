"""Slowly changing dimension loads (Type 1 overwrite and Type 2 history).

Two ways to compute a dimension are offered and agree row for row:

``dimension_history``
    Replays *all* batches in one pass.  Each member's appearances are ordered
    by batch in a window partitioned by the natural key; comparing every
    appearance with the previous one tells which batches changed Type 1 or
    Type 2 values.  A member's Type 2 values only change where a new version
    starts, and all versions share the latest Type 1 values, so the final
    table, every validity interval and the whole change feed follow from
    that one window.  Per key the window holds at most one row per batch,
    so no key can overload a task however skewed the source is.

``apply_dimension_batch``
    Merges one batch into a published dimension with one full outer join on
    the natural key, exactly as an incremental load does.  It serves resumed
    and streaming loads and the single-step reports.

Semantics kept from the classic merge procedures: Type 1 runs before Type 2,
so an expired version takes the new Type 1 values but keeps its Type 2
values; Type 1 changes rewrite ended versions too; a member whose versions
have all ended is never revived; members absent from a batch are untouched;
validity intervals are half open, the old end equals the new start, and open
versions end at midnight on 9999-12-31.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.timefn import beginning, open_end
from starloom.operators.keys import assign_dense_keys
from starloom.spec import (EFFECTIVE_END, EFFECTIVE_START, IS_CURRENT,
                           LAST_UPDATED, LOAD_DATETIME, UNKNOWN_KEY,
                           UNKNOWN_TEXT, DimensionSpec)

BATCH = "batch_no"
LOAD_TS = "load_ts"
FEED_COLUMNS = ["batch_no", "action_type", "step"]

NEW_MEMBER = "new_member"
TYPE1 = "type1"
TYPE2_EXPIRE = "type2_expire"
TYPE2_INSERT = "type2_insert"

_KIND = "_kind"


@dataclass
class LoadResult:
    """The next table state and the change feed of the load that made it."""

    table: DataFrame
    changes: DataFrame


def _same(cols, left: str | None = None, right: str | None = None,
          lagged: Window | None = None) -> Column:
    """Null-safe equality of a column group between two sides or rows."""
    conds = []
    for c in cols:
        if lagged is not None:
            conds.append(F.col(c).eqNullSafe(F.lag(c).over(lagged)))
        else:
            conds.append(F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")))
    if not conds:
        return F.lit(True)
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def unknown_member(spark, spec: DimensionSpec, schema) -> DataFrame:
    """The default member that unresolved lookups point at.

    Key -1, every text attribute ``unknown`` (other types NULL), valid from
    1900-01-01 to 9999-12-31, current, loaded and updated 1900-01-01.
    """
    row = spark.range(1).select(
        F.lit(UNKNOWN_KEY).cast("bigint").alias(spec.surrogate_key),
        *[_unknown_value(schema, c).alias(c) for c in (*spec.natural_key, *spec.attributes)],
        beginning().alias(EFFECTIVE_START),
        open_end().alias(EFFECTIVE_END),
        F.lit(True).alias(IS_CURRENT),
        beginning().alias(LAST_UPDATED),
        beginning().alias(LOAD_DATETIME),
    )
    return row


def _unknown_value(schema, c: str) -> Column:
    dtype = schema[c].dataType if schema is not None and c in schema.fieldNames() else None
    if dtype is None or dtype.typeName() == "string":
        return F.lit(UNKNOWN_TEXT)
    if dtype.typeName() in ("integer", "long", "short", "byte", "decimal", "double", "float"):
        return F.lit(-1).cast(dtype)
    return F.lit(None).cast(dtype)


def ensure_unknown_member(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Add the unknown member when the table lacks it; leave other rows alone."""
    unknown = unknown_member(dim.sparkSession, spec, dim.schema).select(*dim.columns)
    missing = unknown.join(dim.select(spec.surrogate_key), spec.surrogate_key, "left_anti")
    return dim.unionByName(missing)


BASE_BATCH = -1


def _base_appearances(base: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One synthetic appearance per member of a published dimension.

    It carries the member's current Type 1 and Type 2 values (the values a
    new batch is compared with) at batch ``BASE_BATCH``; ``_nocur`` marks a
    member whose versions have all ended, which Type 2 changes never revive.
    """
    nk, t1, t2 = list(spec.natural_key), list(spec.type1), list(spec.type2)
    members = base.groupBy(*nk).agg(
        F.max(F.when(F.col(IS_CURRENT), F.struct(*t1, *t2))).alias("_cur"),
        F.max(F.struct(*t1)).alias("_any"))
    return members.select(
        *nk, F.lit(BASE_BATCH).alias(BATCH), F.lit(None).cast("timestamp_ntz").alias(LOAD_TS),
        *[F.coalesce(F.col(f"_cur.{c}"), F.col(f"_any.{c}")).alias(c) for c in t1],
        *[F.col(f"_cur.{c}").alias(c) for c in t2],
        F.col("_cur").isNull().alias("_nocur"))


def dimension_history(prepared: DataFrame, spec: DimensionSpec,
                      base: DataFrame | None = None) -> LoadResult:
    """Load every batch of ``prepared`` in one pass, onto ``base`` if given.

    ``prepared`` holds one row per (batch_no, natural key) with the batch's
    load time in ``load_ts`` and the attribute columns, already cleansed.
    ``base`` is a published dimension (its unknown member passes through);
    without it the load starts from an empty table.  Returns the dimension
    and the change feed with one row per action: ``new_member`` and
    ``type2_insert`` inserts, ``type1`` updates (one per version overwritten)
    and ``type2_expire`` updates.
    """
    nk = list(spec.natural_key)
    t1, t2 = list(spec.type1), list(spec.type2)
    sk = spec.surrogate_key
    rows = prepared.select(*nk, BATCH, LOAD_TS, *t1, *t2).withColumn("_nocur", F.lit(False))
    known = None
    start_key: int | Column = 0
    if base is not None:
        known = base.where(F.col(sk) != F.lit(UNKNOWN_KEY))
        rows = rows.unionByName(_base_appearances(known, spec))
        start_key = _max_key(known, spec)

    by_batch = Window.partitionBy(*nk).orderBy(BATCH)
    whole = by_batch.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stamp = F.struct(F.col(BATCH).alias("b"), F.col(LOAD_TS).alias("t"))
    has_prev = F.lag(BATCH).over(by_batch).isNotNull()
    marked = (
        rows
        .withColumn("_is_base", F.col(BATCH) == F.lit(BASE_BATCH))
        .withColumn("_member_nocur", F.max("_nocur").over(whole))
        .withColumn("_first", ~has_prev)
        .withColumn("_t1chg", has_prev & ~_same(t1, lagged=by_batch))
        .withColumn("_t2chg", has_prev & ~_same(t2, lagged=by_batch) & ~F.col("_member_nocur"))
    )
    marked = (
        marked
        .withColumn("_last_t1", F.last(F.struct(*t1)).over(whole))
        .withColumn("_last_t1chg", F.max(F.when(F.col("_t1chg"), stamp)).over(whole))
        .withColumn("_stamp", stamp)
    )

    starts = marked.where((F.col("_first") & ~F.col("_is_base")) | F.col("_t2chg")
                          | (F.col("_is_base") & ~F.col("_member_nocur")))
    starts = starts.withColumn("_next", F.lead("_stamp").over(Window.partitionBy(*nk)
                                                              .orderBy(BATCH)))
    versions = starts.where(~F.col("_is_base"))
    later_t1 = F.when(F.col("_last_t1chg.b") > F.col(BATCH), F.col("_last_t1chg"))
    versions = versions.select(
        *nk, BATCH,
        F.when(F.col("_first"), F.lit(0)).otherwise(F.lit(1)).alias(_KIND),
        *[F.col(f"_last_t1.{c}").alias(c) for c in t1],
        *t2,
        F.col(LOAD_TS).alias(EFFECTIVE_START),
        F.coalesce(F.col("_next.t"), open_end()).alias(EFFECTIVE_END),
        F.col("_next").isNull().alias(IS_CURRENT),
        F.greatest(F.col("_stamp"), F.col("_next"), later_t1)["t"].alias(LAST_UPDATED),
        F.col(LOAD_TS).alias(LOAD_DATETIME),
        F.col("_next.b").alias("_end_batch"),
    )
    start_col = F.lit(start_key) if isinstance(start_key, int) else start_key
    keyed = assign_dense_keys(versions, sk, [BATCH, _KIND], nk, start=start_col,
                              bucket_digits=spec.key_bucket_digits)
    table = keyed.select(*spec.columns)

    inserts = keyed.select(
        F.col(BATCH), *nk, F.col(sk), F.lit("INSERT").alias("action_type"),
        F.when(F.col(_KIND) == 0, F.lit(NEW_MEMBER)).otherwise(F.lit(TYPE2_INSERT)).alias("step"))
    expires = keyed.where(F.col("_end_batch").isNotNull()).select(
        F.col("_end_batch").alias(BATCH), *nk, F.col(sk),
        F.lit("UPDATE").alias("action_type"), F.lit(TYPE2_EXPIRE).alias("step"))
    existing = keyed.select(*nk, F.col(BATCH).alias("_start_batch"), sk)

    if known is not None:
        info = marked.where(F.col("_is_base")).select(*nk, "_last_t1", "_last_t1chg").join(
            starts.where(F.col("_is_base")).select(*nk, "_next"), nk, "left")
        b = known.join(info, nk, "left")
        was_current = F.col(IS_CURRENT)
        expired = was_current & F.col("_next").isNotNull()
        base_stamp = F.struct(F.lit(BASE_BATCH).alias("b"), F.col(LAST_UPDATED).alias("t"))
        updated = b.select(
            sk, *nk,
            *[F.when(F.col("_last_t1").isNotNull(), F.col(f"_last_t1.{c}"))
              .otherwise(F.col(c)).alias(c) for c in t1],
            *t2, EFFECTIVE_START,
            F.when(expired, F.col("_next.t")).otherwise(F.col(EFFECTIVE_END)).alias(EFFECTIVE_END),
            (was_current & ~expired).alias(IS_CURRENT),
            F.greatest(base_stamp, F.when(expired, F.col("_next")), F.col("_last_t1chg"))["t"]
            .alias(LAST_UPDATED),
            LOAD_DATETIME,
            F.when(expired, F.col("_next.b")).alias("_end_batch"))
        table = updated.select(*spec.columns).unionByName(table).unionByName(
            base.where(F.col(sk) == F.lit(UNKNOWN_KEY)).select(*spec.columns))
        expires = expires.unionByName(updated.where(F.col("_end_batch").isNotNull()).select(
            F.col("_end_batch").alias(BATCH), *nk, F.col(sk),
            F.lit("UPDATE").alias("action_type"), F.lit(TYPE2_EXPIRE).alias("step")))
        existing = existing.unionByName(
            known.select(*nk, F.lit(BASE_BATCH).alias("_start_batch"), sk))

    t1_events = marked.where(F.col("_t1chg")).select(*nk, F.col(BATCH).alias("_chg_batch"))
    type1 = (
        t1_events.join(existing, on=nk, how="inner")
        .where(F.col("_start_batch") < F.col("_chg_batch"))
        .select(F.col("_chg_batch").alias(BATCH), *nk, F.col(sk),
                F.lit("UPDATE").alias("action_type"), F.lit(TYPE1).alias("step"))
    )
    changes = inserts.unionByName(expires).unionByName(type1)
    return LoadResult(table, changes)


def type1_history(prepared: DataFrame, spec: DimensionSpec) -> LoadResult:
    """Load every batch into a dimension that keeps no history.

    One row per member: the latest values, valid from its first load to
    9999-12-31, updated at the last batch whose values differed from the
    previous appearance.  The feed has one INSERT per new member and one
    UPDATE per overwritten member and batch.
    """
    nk = list(spec.natural_key)
    attrs = list(spec.attributes)
    by_batch = Window.partitionBy(*nk).orderBy(BATCH)
    stamp = F.struct(F.col(BATCH).alias("b"), F.col(LOAD_TS).alias("t"))
    marked = (
        prepared.withColumn("_first", F.lag(BATCH).over(by_batch).isNull())
        .withColumn("_chg", ~F.col("_first") & ~_same(attrs, lagged=by_batch))
    )
    last_vals = F.max(F.struct(F.col(BATCH).alias("_b"), *attrs)).alias("_last")
    members = marked.groupBy(*nk).agg(
        F.min(stamp).alias("_first_stamp"),
        F.max(F.when(F.col("_chg"), stamp)).alias("_last_chg"),
        last_vals,
    )
    versions = members.select(
        *nk,
        F.col("_first_stamp.b").alias(BATCH),
        F.lit(0).alias(_KIND),
        *[F.col(f"_last.{c}").alias(c) for c in attrs],
        F.col("_first_stamp.t").alias(EFFECTIVE_START),
        open_end().alias(EFFECTIVE_END),
        F.lit(True).alias(IS_CURRENT),
        F.coalesce(F.col("_last_chg.t"), F.col("_first_stamp.t")).alias(LAST_UPDATED),
        F.col("_first_stamp.t").alias(LOAD_DATETIME),
    )
    keyed = assign_dense_keys(versions, spec.surrogate_key, [BATCH, _KIND], nk,
                              start=0, bucket_digits=spec.key_bucket_digits)
    table = keyed.select(*spec.columns)
    inserts = keyed.select(F.col(BATCH), *nk, spec.surrogate_key,
                           F.lit("INSERT").alias("action_type"), F.lit(NEW_MEMBER).alias("step"))
    updates = (
        marked.where(F.col("_chg")).select(BATCH, *nk)
        .join(keyed.select(*nk, spec.surrogate_key), on=nk, how="inner")
        .select(F.col(BATCH), *nk, spec.surrogate_key, F.lit("UPDATE").alias("action_type"),
                F.lit(TYPE1).alias("step"))
    )
    return LoadResult(table, inserts.unionByName(updates))


# --------------------------------------------------------------------------
# One batch at a time


def _classify(dim: DataFrame, batch: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Full outer join of every dimension version with the batch's rows.

    The unknown member is left out so that no source row can match it.
    Flags: ``_new`` (no version exists), ``_t1`` (this version's Type 1
    values differ), ``_t2`` (this version is current and its Type 2 values
    differ).  A missing side is detected on the natural key of that side,
    never on an attribute, so an update to NULL is not lost.
    """
    nk = list(spec.natural_key)
    d = dim.where(F.col(spec.surrogate_key) != F.lit(UNKNOWN_KEY)).alias("d")
    s = batch.alias("s")
    cond = [F.col(f"d.{c}") == F.col(f"s.{c}") for c in nk]
    joined = d.join(s, on=cond, how="full_outer")
    d_present = F.col(f"d.{spec.surrogate_key}").isNotNull()
    s_present = F.col(f"s.{nk[0]}").isNotNull()
    return joined.select(
        "*",
        (~d_present).alias("_new"),
        (d_present & s_present & ~_same(spec.type1, "d", "s")).alias("_t1"),
        (d_present & s_present & F.col(f"d.{IS_CURRENT}")
         & ~_same(spec.type2, "d", "s")).alias("_t2"),
    )


def _max_key(dim: DataFrame, spec: DimensionSpec) -> int:
    """Largest key issued so far (0 for an empty table); one value to the driver."""
    row = dim.agg(F.max(spec.surrogate_key).alias("m")).first()
    return max(int(row["m"] or 0), 0)


def apply_dimension_batch(dim: DataFrame, batch: DataFrame, spec: DimensionSpec,
                          load_ts: Column, batch_no: int | Column | None = None,
                          start_key: int | None = None) -> LoadResult:
    """Merge one prepared batch into ``dim`` at load time ``load_ts``.

    ``batch`` holds one row per natural key with the attribute columns.
    Existing versions take Type 1 changes, then Type 2 expiry; unseen keys
    and Type 2 changes insert a current version with a new key after the
    largest existing one (new members first).  The unknown member is kept
    if present but never matched.
    """
    nk = list(spec.natural_key)
    t1, t2 = list(spec.type1), list(spec.type2)
    ts = load_ts
    bno = F.lit(batch_no) if not isinstance(batch_no, Column) else batch_no
    if start_key is None:
        start_key = _max_key(dim, spec)
    c = _classify(dim, batch, spec)

    existing = c.where(F.col(f"d.{spec.surrogate_key}").isNotNull()).select(
        F.col(f"d.{spec.surrogate_key}").alias(spec.surrogate_key),
        *[F.col(f"d.{k}").alias(k) for k in nk],
        *[F.when(F.col("_t1"), F.col(f"s.{a}")).otherwise(F.col(f"d.{a}")).alias(a) for a in t1],
        *[F.col(f"d.{a}").alias(a) for a in t2],
        F.col(f"d.{EFFECTIVE_START}").alias(EFFECTIVE_START),
        F.when(F.col("_t2"), ts).otherwise(F.col(f"d.{EFFECTIVE_END}")).alias(EFFECTIVE_END),
        F.when(F.col("_t2"), F.lit(False)).otherwise(F.col(f"d.{IS_CURRENT}")).alias(IS_CURRENT),
        F.when(F.col("_t1") | F.col("_t2"), ts).otherwise(F.col(f"d.{LAST_UPDATED}"))
        .alias(LAST_UPDATED),
        F.col(f"d.{LOAD_DATETIME}").alias(LOAD_DATETIME),
        "_t1", "_t2",
    )
    inserted = c.where(F.col("_new") | F.col("_t2")).select(
        *[F.col(f"s.{k}").alias(k) for k in nk],
        F.when(F.col("_new"), F.lit(0)).otherwise(F.lit(1)).alias(_KIND),
        *[F.col(f"s.{a}").alias(a) for a in (*t1, *t2)],
        ts.alias(EFFECTIVE_START), open_end().alias(EFFECTIVE_END),
        F.lit(True).alias(IS_CURRENT), ts.alias(LAST_UPDATED), ts.alias(LOAD_DATETIME),
    )
    inserted = assign_dense_keys(inserted, spec.surrogate_key, [_KIND], nk,
                                 start=start_key, bucket_digits=spec.key_bucket_digits)

    unknown = dim.where(F.col(spec.surrogate_key) == F.lit(UNKNOWN_KEY)).select(*spec.columns)
    table = existing.select(*spec.columns).unionByName(inserted.select(*spec.columns)) \
        .unionByName(unknown)

    def feed(df: DataFrame, action: str, step: Column) -> DataFrame:
        return df.select(bno.alias(BATCH), *nk, spec.surrogate_key,
                         F.lit(action).alias("action_type"), step.alias("step"))

    changes = (
        feed(inserted, "INSERT", F.when(F.col(_KIND) == 0, F.lit(NEW_MEMBER))
             .otherwise(F.lit(TYPE2_INSERT)))
        .unionByName(feed(existing.where("_t1"), "UPDATE", F.lit(TYPE1)))
        .unionByName(feed(existing.where("_t2"), "UPDATE", F.lit(TYPE2_EXPIRE)))
    )
    return LoadResult(table, changes)


def new_members(dim: DataFrame, batch: DataFrame, spec: DimensionSpec, load_ts: Column,
                start_key: int | None = None) -> DataFrame:
    """The first current versions of the keys a batch introduces."""
    res = apply_dimension_batch(dim, batch, spec, load_ts, start_key=start_key)
    keys = res.changes.where(F.col("step") == NEW_MEMBER).select(spec.surrogate_key)
    return res.table.join(keys, spec.surrogate_key, "left_semi")


def type1_overwrite(dim: DataFrame, batch: DataFrame, spec: DimensionSpec,
                    load_ts: Column) -> DataFrame:
    """Every version whose Type 1 values the batch overwrites, after the overwrite.

    Only Type 1 is applied: expiry and inserts of the same batch are not.
    """
    c = _classify(dim, batch, spec).where(F.col("_t1"))
    return c.select(
        F.col(f"d.{spec.surrogate_key}").alias(spec.surrogate_key),
        *[F.col(f"d.{k}").alias(k) for k in spec.natural_key],
        *[F.col(f"s.{a}").alias(a) for a in spec.type1],
        *[F.col(f"d.{a}").alias(a) for a in spec.type2],
        F.col(f"d.{EFFECTIVE_START}").alias(EFFECTIVE_START),
        F.col(f"d.{EFFECTIVE_END}").alias(EFFECTIVE_END),
        F.col(f"d.{IS_CURRENT}").alias(IS_CURRENT),
        load_ts.alias(LAST_UPDATED),
        F.col(f"d.{LOAD_DATETIME}").alias(LOAD_DATETIME),
    ).select(*spec.columns)


def type2_changes(dim: DataFrame, batch: DataFrame, spec: DimensionSpec,
                  old_key: str = "old_key") -> DataFrame:
    """Current versions whose Type 2 values differ from the incoming row.

    Returns the current version's key and the incoming row.
    """
    c = _classify(dim, batch, spec).where(F.col("_t2"))
    return c.select(F.col(f"d.{spec.surrogate_key}").alias(old_key),
                    *[F.col(f"s.{k}").alias(k) for k in spec.natural_key],
                    *[F.col(f"s.{a}").alias(a) for a in spec.attributes])


def expire_versions(dim: DataFrame, batch: DataFrame, spec: DimensionSpec,
                    load_ts: Column) -> DataFrame:
    """The versions a batch's Type 2 changes end, as they stand afterwards."""
    res = apply_dimension_batch(dim, batch, spec, load_ts)
    keys = res.changes.where(F.col("step") == TYPE2_EXPIRE).select(spec.surrogate_key)
    return res.table.join(keys, spec.surrogate_key, "left_semi")


def new_versions(dim: DataFrame, batch: DataFrame, spec: DimensionSpec, load_ts: Column,
                 start_key: int | None = None) -> DataFrame:
    """The new current versions a batch's Type 2 changes insert."""
    res = apply_dimension_batch(dim, batch, spec, load_ts, start_key=start_key)
    keys = res.changes.where(F.col("step") == TYPE2_INSERT).select(spec.surrogate_key)
    return res.table.join(keys, spec.surrogate_key, "left_semi")
