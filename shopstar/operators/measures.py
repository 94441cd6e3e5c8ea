"""Named measures evaluated over a star schema, sliced by dimension attributes.

Filters flow from a dimension to the facts related to it, never between facts. Each fact is
joined only to the dimensions a slice uses and aggregated on its own; the per-fact results are
then matched on the slice attributes with a null-safe full outer join. Facts are never joined
row to row, so a fact cannot multiply another's totals.

A base aggregate may ignore some dimensions (``ignore``): it is computed without their
grouping and filters and joined back on the remaining attributes. This is how a ratio such as
"delivered orders over all orders in the slice" keeps its numerator unfiltered by status.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Relationship:
    fact: str
    fact_column: str
    dimension: str
    dimension_key: str


@dataclass
class Star:
    """Facts and dimensions by name, with the one-to-many relationships between them.

    ``unique_keys`` names the dimensions whose key is known to be unique; the others are
    reduced to distinct (key, attributes) before joining so that a repeated key cannot fan
    out fact rows. ``nested`` names columns of a fact from the outermost in, where each value of one
    belongs to a single value of the one before, as an order does to its buyer. ``small`` names dimensions of
    few rows: each task gets them whole, so the fact rows of a frequent key needn't meet in one task.
    """
    facts: Mapping[str, DataFrame]
    dimensions: Mapping[str, DataFrame]
    relationships: Sequence[Relationship]
    unique_keys: frozenset[str] = frozenset()
    nested: Mapping[str, Sequence[str]] = field(default_factory=dict)
    small: frozenset[str] = frozenset()

    def relationship(self, fact: str, dimension: str) -> Relationship | None:
        for r in self.relationships:
            if r.fact == fact and r.dimension == dimension:
                return r
        return None


@dataclass(frozen=True)
class Base:
    """One aggregate over one fact. ``empty`` fills slices where the fact has no rows."""
    fact: str
    agg: Callable[[], Column]
    empty: object = None
    ignore: frozenset[str] = frozenset()


@dataclass(frozen=True)
class Sums:
    """An aggregate worked out from sums of ``values``, and so in steps; ``finish`` takes the sums."""
    fact: str
    values: Callable[[], Sequence[Column]]
    finish: Callable[..., Column] = lambda total: total
    empty: object = None
    ignore: frozenset[str] = frozenset()


@dataclass(frozen=True)
class Distinct:
    """How many values of a ``nested`` column have a row, or a row for which ``when`` holds."""
    fact: str
    column: str
    when: Callable[[], Column] = lambda: F.lit(True)
    empty: object = 0
    ignore: frozenset[str] = frozenset()


@dataclass(frozen=True)
class Measure:
    """An output column computed from named base aggregates."""
    bases: Mapping[str, Base | Sums | Distinct]
    expr: Callable[[Mapping[str, Column]], Column]


@dataclass
class Slice:
    """Group-by attributes and filters, each named ``table.column``.

    Filters map an attribute to a value, a list of values, or a function of the column
    returning a predicate.
    """
    by: Sequence[str] = ()
    where: Mapping[str, object] = field(default_factory=dict)


def _split(name: str) -> tuple[str, str]:
    table, _, column = name.partition(".")
    if not column:
        raise ValueError(f"attribute {name!r} must be written table.column")
    return table, column


def _predicate(col: Column, cond: object) -> Column:
    if callable(cond):
        return cond(col)
    if isinstance(cond, (list, tuple, set, frozenset)):
        return col.isin(list(cond))
    return col.eqNullSafe(F.lit(cond))


def _out_name(attr: str) -> str:
    return _split(attr)[1]


def _fact_frame(star: Star, fact: str, attrs: Sequence[str],
                where: Mapping[str, object]) -> DataFrame:
    """The fact joined to the dimensions that ``attrs`` and ``where`` use, then filtered."""
    frame = star.facts[fact]
    needed: dict[str, list[str]] = {}
    for attr in [*attrs, *where]:
        table, column = _split(attr)
        if table == fact:
            continue
        if table in star.facts:
            raise ValueError(f"{attr} belongs to fact {table}; facts do not filter each other")
        if star.relationship(fact, table) is None:
            raise ValueError(f"dimension {table} does not relate to {fact}; "
                             f"its attributes cannot slice this fact")
        needed.setdefault(table, [])
        if column not in needed[table]:
            needed[table].append(column)
    for dim, columns in needed.items():
        rel = star.relationship(fact, dim)
        cols = [rel.dimension_key] + [c for c in columns if c != rel.dimension_key]
        side = star.dimensions[dim].select(*[F.col(c).alias(f"{dim}.{c}") for c in cols])
        if dim not in star.unique_keys:
            side = side.distinct()
        if dim in star.small:
            side = F.broadcast(side)
        frame = frame.join(side, frame[rel.fact_column] == side[f"`{dim}.{rel.dimension_key}`"],
                           "inner")
    for attr, cond in where.items():
        table, column = _split(attr)
        ref = F.col(column) if table == fact else F.col(f"`{attr}`")
        frame = frame.where(_predicate(ref, cond))
    return frame


def _attr_col(fact: str, attr: str) -> Column:
    table, column = _split(attr)
    ref = F.col(column) if table == fact else F.col(f"`{attr}`")
    return ref.alias(_out_name(attr))


def _combine(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    if not keys:
        return reduce(lambda a, b: a.crossJoin(b), frames)

    def join(a: DataFrame, b: DataFrame) -> DataFrame:
        b2 = b.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                      *[c for c in b.columns if c not in keys])
        cond = [a[k].eqNullSafe(b2[f"_r_{k}"]) for k in keys]
        joined = a.join(b2, cond, "full")
        return joined.select(*[F.coalesce(a[k], b2[f"_r_{k}"]).alias(k) for k in keys],
                             *[c for c in joined.columns
                               if c not in keys and not c.startswith("_r_")])

    return reduce(join, frames)


def _in_steps(frame: DataFrame, attrs: list[Column], keys: list[str], members: Mapping[str, Sums | Distinct],
              nested: Sequence[str]) -> DataFrame:
    """Sums and distinct counts by ``keys``, from one row per innermost value outwards.

    Once rows are reduced to one per value, distinct values are plain rows to count. Several distinct
    counts in one aggregate would instead copy every fact row for each of them.
    """
    counted = [b.column for b in members.values() if isinstance(b, Distinct)]
    levels = [c for c in nested if c in counted]
    if set(counted) - set(levels):
        raise ValueError(f"columns {sorted(set(counted) - set(levels))} are not declared as nested")
    parts = {f"{name}_{i}": value for name, b in members.items() for i, value in enumerate(
        b.values() if isinstance(b, Sums) else [F.coalesce(b.when(), F.lit(False)).cast("long")])}
    rows = frame.select(*attrs, *(F.col(c).alias(f"_of_{c}") for c in levels),
                        *(value.alias(part) for part, value in parts.items()))
    for depth in range(len(levels), -1, -1):
        def step(part: str, b: Sums | Distinct) -> Column:
            level = levels.index(b.column) if isinstance(b, Distinct) else len(levels)
            if level < depth:
                return F.max(part)
            return F.sum(F.when(F.col(f"_of_{b.column}").isNotNull(), F.col(part))
                         if level == depth < len(levels) else part)

        rows = rows.groupBy(*keys, *(f"_of_{c}" for c in levels[:depth])).agg(*(
            step(part, members[part.rpartition("_")[0]]).alias(part) for part in parts))
    return rows.select(*keys, *(
        (b.finish(*(F.col(f"{name}_{i}") for i in range(len(b.values())))) if isinstance(b, Sums)
         else F.col(f"{name}_0")).alias(name) for name, b in members.items()))


def slice_measures(star: Star, measures: Mapping[str, Measure],
                   spec: Slice = Slice()) -> DataFrame:
    """Evaluate ``measures`` per distinct combination of ``spec.by`` attributes.

    One row per combination with rows in at least one fact that a requested measure reads.
    Raises when an attribute's table does not relate to a fact a measure reads, rather than
    returning an unfiltered total for that fact.
    """
    by = list(spec.by)
    keys = [_out_name(a) for a in by]
    if len(set(keys)) != len(keys):
        raise ValueError("group-by attributes must have distinct column names")
    bases: dict[str, Base | Sums | Distinct] = {}
    for m in measures.values():
        for name, b in m.bases.items():
            if bases.setdefault(name, b) is not b and bases[name] != b:
                raise ValueError(f"base {name} defined twice")

    groups: dict[tuple[str, frozenset[str]], dict[str, Base | Sums | Distinct]] = {}
    for name, b in bases.items():
        groups.setdefault((b.fact, b.ignore), {})[name] = b

    main: list[DataFrame] = []
    ignored: list[tuple[list[str], DataFrame]] = []
    for (fact, ignore), members in groups.items():
        attrs = [a for a in by if _split(a)[0] not in ignore]
        where = {a: c for a, c in spec.where.items() if _split(a)[0] not in ignore}
        frame = _fact_frame(star, fact, attrs, where)
        columns = [_attr_col(fact, a) for a in attrs]
        if all(isinstance(b, (Sums, Distinct)) for b in members.values()):
            grouped = _in_steps(frame, columns, [_out_name(a) for a in attrs], members,
                                star.nested.get(fact, ()))
        else:
            grouped = frame.groupBy(*columns).agg(*[b.agg().alias(n) for n, b in members.items()])
        if ignore:
            ignored.append(([_out_name(a) for a in attrs], grouped))
        else:
            main.append(grouped)
    if not main:
        raise ValueError("at least one measure must respect the whole slice")
    result = _combine(main, keys)
    for attrs, frame in ignored:
        if not attrs:
            result = result.crossJoin(frame)
            continue
        side = frame.select(*[F.col(k).alias(f"_r_{k}") for k in attrs],
                            *[c for c in frame.columns if c not in attrs])
        cond = [result[k].eqNullSafe(side[f"_r_{k}"]) for k in attrs]
        result = result.join(side, cond, "left").drop(*[f"_r_{k}" for k in attrs])
    fills = {n: b.empty for n, b in bases.items() if b.empty is not None}
    if fills:
        result = result.withColumns({n: F.coalesce(F.col(n), F.lit(v)) for n, v in fills.items()})
    cols = {n: F.col(n) for n in bases}
    return result.select(*keys, *[m.expr(cols).alias(n) for n, m in measures.items()])
