"""A container for the four record tables, and skew-aware plan execution across schools of very different sizes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce, wraps
from typing import Concatenate, ParamSpec

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.keys import TERM
from rollbook.operators.shards import (
    SHARD_COLUMN,
    Sharding,
    compute_key_sizes,
    shard_key,
    ensure_shuffle_reuse,
)

Options = ParamSpec("Options")


@dataclass(frozen=True)
class Timetable:
    """The four record tables for any number of schools, years and semesters.

    Within one timetable, ascending ``*_pos`` values give the source order. ``term`` lists the key
    columns that identify a timetable; it is ``file_id`` when comparing several saves of a term.
    """

    teachers: DataFrame
    class_names: DataFrame
    slots: DataFrame
    students: DataFrame
    term: tuple[str, ...] = TERM

    @property
    def year(self) -> tuple[str, ...]:
        """The school year key: the ``term`` columns without ``semester``."""
        return tuple(name for name in self.term if name != "semester")

    def tables(self) -> tuple[DataFrame, ...]:
        """Return the teachers, class names, slots and students tables."""
        return self.teachers, self.class_names, self.slots, self.students

    def where(self, condition: Column | str) -> "Timetable":
        """Filter by school, year or semester. The predicate is pushed down to every table scan."""
        teachers, class_names, slots, students = (
            table.where(condition) for table in self.tables()
        )
        return replace(
            self,
            teachers=teachers,
            class_names=class_names,
            slots=slots,
            students=students,
        )

    def only(
        self, school_number: int | None = None, school_year: int | None = None
    ) -> "Timetable":
        """Filter to one school, one year or both. An omitted argument applies no filter."""
        filters = {"school_number": school_number, "school_year": school_year}
        conditions = (
            F.col(name) == value for name, value in filters.items() if value is not None
        )
        return reduce(Timetable.where, conditions, self)

    def sharing(self, *table_names: str) -> "Timetable":
        """Enable shuffle reuse for tables that a plan reads several times, where the reads together need every column."""
        return replace(
            self,
            **{name: ensure_shuffle_reuse(getattr(self, name)) for name in table_names},
        )

    def school_years(self) -> DataFrame:
        """Return the distinct school and year keys across all four tables."""
        return compute_key_sizes(self.tables(), self.year).drop("size")

    @cached_property
    def parts(self) -> list["Part"]:
        """The ordinary schools in shards, and then the schools that are too large for one, if any are."""
        return [part for part, *_ in self.parts_with()]

    def parts_with(
        self, *extra_tables: DataFrame, sizes: DataFrame | None = None
    ) -> Iterator[tuple]:
        """Yield each part with its rows from ``extra_tables``, which must have school and year columns.

        The tables are scanned to compute key sizes, unless ``sizes`` provides the result of ``compute_key_sizes``.
        """
        tables = [*self.tables(), *extra_tables]
        sizes = compute_key_sizes(tables, self.year) if sizes is None else sizes
        for num_shards, part_tables in Sharding.measure(sizes).split(*tables):
            yield Part.of(part_tables[:4], self.term, num_shards), *part_tables[4:]


@dataclass(frozen=True)
class Part(Timetable):
    """A timetable subset of complete school years. If ``shards`` is set, ``term`` and ``year`` include the shard column."""

    shards: int | None = None

    @classmethod
    def of(
        cls, tables: Iterable[DataFrame], term: Sequence[str], num_shards: int | None
    ) -> "Part":
        """Create a part from the four record tables. ``num_shards`` is None if they are unsharded."""
        return cls(*tables, shard_key(term, num_shards), num_shards)

    @property
    def parts(self) -> list["Part"]:
        return [self]

    def placed(self, df: DataFrame) -> DataFrame:
        """Restore this part's shard partitioning on a materialized DataFrame."""
        return df.repartitionById(self.shards, SHARD_COLUMN) if self.shards else df


def per_school_year(
    plan: Callable[Concatenate[Timetable, Options], DataFrame],
) -> Callable[Concatenate[Timetable, Options], DataFrame]:
    """Decorate a plan to run on each of a timetable's ``parts``. It must process each school and year independently.

    If the plan prefixes all its keys with ``timetable.term`` or ``timetable.year``, normal-sized schools are
    shuffled only into their shards, regardless of the number of joins, while large schools are repartitioned by
    each key in turn. When called with a ``Part``, the result stays sharded for the calling plan to use.
    """

    @wraps(plan)
    def wrapper(
        timetable: Timetable, *args: Options.args, **kwargs: Options.kwargs
    ) -> DataFrame:
        if isinstance(timetable, Part):
            return plan(timetable, *args, **kwargs)
        return union_results(plan(part, *args, **kwargs) for part in timetable.parts)

    return wrapper


def union_results(results: Iterable[DataFrame]) -> DataFrame:
    """Union the results of a timetable's parts, dropping the shard column."""
    return reduce(DataFrame.unionByName, (df.drop(SHARD_COLUMN) for df in results))
