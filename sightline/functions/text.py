"""Text normalisation and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline.functions.common import as_column
from sightline.schema import STRIP_CHARACTERS


def strip_text(col: Column | str, characters: str = STRIP_CHARACTERS) -> Column:
    """Remove leading and trailing white space, keeping case and inner spaces.

    A value of only white space becomes the empty string, not NULL. One
    ``btrim`` per value keeps the generated code of a wide cleaning projection
    small enough for the JIT compiler.
    """
    return F.btrim(as_column(col).cast("string"), F.lit(characters))


def label_with_initial(name: Column | str, group: Column | str) -> Column:
    """``name (X)`` where X is the first letter of the group, e.g. ``ABCD (F)``."""
    return F.concat(as_column(name), F.lit(" ("), F.substring(as_column(group), 1, 1), F.lit(")"))
