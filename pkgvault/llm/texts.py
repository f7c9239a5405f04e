"""Column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words, besides the space itself. Every other character
#: belongs to a word.
OTHER_SPACES = "\t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for a null or blank text.

    Splitting at a single character avoids the regular-expression engine.
    """
    spaced = F.coalesce(text, F.lit(""))
    for c in OTHER_SPACES:
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")
