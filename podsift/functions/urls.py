"""URL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(col: Column | str) -> Column:
    """Lower-cased text between ``://`` and the next ``/``, ``?`` or the end.

    NULL when the URL is NULL or has no ``://``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        F.instr(c, "://") > 0,
        F.lower(F.regexp_extract(c, r"://([^/?]*)", 1)),
    )
