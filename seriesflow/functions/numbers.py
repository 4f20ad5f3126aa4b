"""Reading numbers out of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_number(text: Column, pattern: str) -> Column:
    """The first match of ``pattern`` in ``text`` as a double; NULL when none or NULL.

    Used for base temperatures typed by hand (``65 F``, ``base 55.5F``, `` 65 ``).
    Units are not converted.
    """
    match = F.regexp_extract(text, pattern, 0)
    return F.when(text.isNotNull() & (match != ""), match.try_cast("double"))
