"""Stages, stage counting and the long funnel shape.

A funnel is a list of ``Stage`` objects. Each stage has a step number, a label
and named measures; a measure counts a key where a predicate holds, distinct
or not. ``stage_counts`` computes every measure of every stage in one
aggregation, globally or per segment, and ``unpivot_stages`` turns the wide
totals into one row per stage without another scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypoint.functions.columns import pad_measure

def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_rows() -> Column:
    """Number of rows, repeated rows included."""
    return F.count(F.lit(1))


def count_entities(key) -> Column:
    """Exact number of distinct non-null values of ``key``."""
    return F.count_distinct(_c(key))


def distinct_entities(df: DataFrame, key: str) -> DataFrame:
    """The distinct values of one key column (null included once)."""
    return df.select(key).distinct()


@dataclass(frozen=True)
class Measure:
    """Counts non-null values of ``key``, distinct or not, on rows where ``where`` holds; without a key it counts rows."""

    key: object = None  # column name or Column; None counts rows
    where: object = None
    distinct: bool = True


@dataclass(frozen=True)
class Stage:
    step: int
    name: str
    measures: dict = field(default_factory=dict)  # output column -> Measure, or a literal fill


def _wide_name(stage: Stage, measure: str) -> str:
    return f"s{stage.step}_{measure}"


def stage_counts(df: DataFrame, stages: Sequence[Stage], by: Sequence[str] = (), nonempty: bool = False) -> DataFrame:
    """All measures of all stages in one ``groupBy(*by).agg(...)``.

    Distinct keys are counted in two steps. Each row first becomes one narrow
    row for every key column it fills, with a flag for each measure of that
    key; these are grouped by segment and key, which combines repeats before the
    shuffle, and then the flags are counted. Counts of rows take one more such
    row. With ``nonempty``, each stage also carries ``s<step>__rows``, the number
    of rows its predicate accepts.
    """
    by = list(by)
    measured = [(_wide_name(s, m), meas) for s in stages for m, meas in s.measures.items() if isinstance(meas, Measure)]
    keys: dict[str, tuple[Column, list[tuple[str, Column]]]] = {}
    plain: list[tuple[str, Column]] = []
    for name, meas in measured:
        holds = F.lit(True) if meas.where is None else F.coalesce(_c(meas.where), F.lit(False))
        if meas.key is not None and meas.distinct:
            keys.setdefault(str(_c(meas.key)), (_c(meas.key), []))[1].append((name, holds))
        else:
            plain.append((name, holds if meas.key is None else holds & _c(meas.key).isNotNull()))
    if nonempty:
        for s in stages:
            preds = [meas.where for meas in s.measures.values() if isinstance(meas, Measure)]
            rows = f"s{s.step}__rows"
            if preds and rows not in dict(plain):
                plain.append((rows, F.lit(True) if preds[0] is None else F.coalesce(_c(preds[0]), F.lit(False))))

    width = max((len(flags) for _, flags in keys.values()), default=0)

    def item(number: int, key: Column, flags: list[Column], counted: bool) -> Column:
        flags = flags + [F.lit(False)] * (width - len(flags))
        return F.struct(F.lit(number).alias("_kind"), key.alias("_key"), *[f.alias(f"_f{i}") for i, f in enumerate(flags)],
                        *[(holds.cast("long") if counted else F.lit(0).cast("long")).alias(name) for name, holds in plain])

    items = [item(i, key.cast("string"), [holds for _, holds in flags], False) for i, (key, flags) in enumerate(keys.values())]
    # The row of no key keeps segments whose keys are all null.
    items.append(item(-1, F.lit(None).cast("string"), [], True))
    narrow = df.select(*by, F.inline(F.filter(F.array(*items), lambda x: x["_key"].isNotNull() | (x["_kind"] == -1))))
    per_key = narrow.groupBy(*by, "_kind", "_key").agg(
        *[F.bool_or(f"_f{i}").alias(f"_f{i}") for i in range(width)], *[F.sum(name).alias(name) for name, _ in plain])
    where = {name: (F.col("_kind") == i) & F.col(f"_f{j}") for i, (_, flags) in enumerate(keys.values()) for j, (name, _) in enumerate(flags)}
    return per_key.groupBy(*by).agg(*[
        F.count_if(where[name]).alias(name) if name in where else F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in [*(name for name, _ in measured), *(name for name, _ in plain if name not in dict(measured))]])


def unpivot_stages(
    wide: DataFrame,
    stages: Sequence[Stage],
    by: Sequence[str] = (),
    step_col: str = "funnel_step",
    name_col: str = "funnel_name",
    types: dict | None = None,
    nonempty: bool = False,
) -> DataFrame:
    """One row per segment and stage from a wide row of totals.

    Measures that a stage lacks are filled from its literal value (for
    example a null or zero ride count before any ride exists). With
    ``nonempty``, stages whose predicate accepted no row are dropped.
    """
    types = types or {}
    measure_names = []
    for s in stages:
        for m in s.measures:
            if m not in measure_names:
                measure_names.append(m)
    structs = []
    for s in stages:
        items = [F.lit(s.step).cast("int").alias(step_col), F.lit(s.name).alias(name_col)]
        for m in measure_names:
            val = s.measures.get(m)
            col = F.col(_wide_name(s, m)) if isinstance(val, Measure) else pad_measure(val)
            items.append(col.cast(types.get(m, "bigint")).alias(m))
        if nonempty:
            rows = f"s{s.step}__rows"
            keep = F.col(rows) > 0 if rows in wide.columns else F.lit(True)
            items.append(keep.alias("_keep"))
        structs.append(F.struct(*items))
    out = wide.select(*by, F.inline(F.array(*structs)))
    if nonempty:
        out = out.where("_keep").drop("_keep")
    return out.select(step_col, name_col, *by, *measure_names)


def nonempty_stage_counts(
    df: DataFrame, stages: Sequence[Stage], step_col: str = "funnel_step", name_col: str = "funnel_name"
) -> DataFrame:
    """One row per stage whose predicate accepts at least one row, with its measures.

    Counting a stage over no rows gives no row at all rather than a zero,
    the way a filtered aggregation grouped by a constant behaves.
    """
    wide = stage_counts(df, stages, nonempty=True)
    return unpivot_stages(wide, stages, step_col=step_col, name_col=name_col, nonempty=True)


def append_stages(*dfs: DataFrame) -> DataFrame:
    """UNION ALL of separately counted stages, matched by column name."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def order_by_segment(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort on several keys with nulls last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def merge_totals(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates into a single row, without joining them.

    Each frame holds one row of named totals; the totals are stacked into
    (name, value) rows, appended, and folded back into one row by a tiny
    global aggregation.
    """
    names = [c for f in frames for c in f.columns]
    longs = [
        f.select(F.inline(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("bigint").alias("v")) for c in f.columns])))
        for f in frames
    ]
    stacked = append_stages(*longs)
    return stacked.groupBy().agg(*[F.max(F.when(F.col("k") == c, F.col("v"))).alias(c) for c in names])
