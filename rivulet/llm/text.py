"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters that part words: space, tab, line feed, vertical tab, form
# feed and carriage return.
SPACES = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of ``text`` in order: runs of anything but the six ``SPACES``; null has none."""
    flat = F.coalesce(text, F.lit(""))
    for space in SPACES[1:]:
        flat = F.replace(flat, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(flat, " "), "")


def lines(text: Column) -> Column:
    """The lines of ``text``, parted by line feeds; null has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def n_code_points(text: Column) -> Column:
    """Number of code points as a long; null has none."""
    return F.coalesce(F.length(text), F.lit(0)).cast("long")


def n_of(text: Column, marks: str) -> Column:
    """How many characters of ``text`` are among ``marks``."""
    return sum((F.length(text) - F.length(F.replace(text, F.lit(m), F.lit(""))) for m in marks), F.lit(0))
