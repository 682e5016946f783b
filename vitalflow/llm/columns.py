"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (names
    compare without regard to case, as Spark resolves them)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def column(df: DataFrame, name: str) -> Column:
    """A column by its literal name, dots included."""
    return df["`" + name.replace("`", "``") + "`"]


def without_spaces(text: Column) -> Column:
    """Null counts as empty; every ASCII white-space character is deleted."""
    return F.translate(F.coalesce(text, F.lit("")), SPACES, "")


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space (null: 0)."""
    even = F.translate(F.coalesce(text, F.lit("")), SPACES, " " * len(SPACES))
    return F.size(F.array_remove(F.split(even, " "), "")).cast("long")


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the given values alone, so that a task run
    again after a lost executor draws the same."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
