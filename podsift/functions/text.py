"""Text expressions: white space and search tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters or digits of the lower-cased
# text; there is no stemming, stop-word list or Unicode normalisation.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Surrounding white space as a feed or list line may carry it: spaces, tabs,
# carriage returns, line feeds and other control characters.
_EDGE_WS = r"^[\s\x00-\x20]+|[\s\x00-\x20]+$"


def strip_ws(col: Column | str) -> Column:
    """Remove surrounding white space, including tabs and carriage returns."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WS, "")


def tokens(col: Column | str) -> Column:
    """The search tokens of a text, in order, repeats kept; NULL for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)


def normalized_query(col: Column | str) -> Column:
    """A query's tokens joined by one space; NULL when it has no token."""
    toks = tokens(col)
    return F.when(F.size(toks) > 0, F.array_join(toks, " "))


def word_counts(words: Column) -> Column:
    """(term, tf) of each distinct word of an array, counted within the row."""

    def ends(ordered: Column) -> Column:
        """Each word with how many words there are up to its last occurrence."""
        last = F.transform(
            ordered, lambda w, i: F.when(~w.eqNullSafe(F.get(ordered, i + 1)), F.struct(w.alias("term"), (i + 1).alias("end")))
        )
        return F.filter(last, lambda e: e.isNotNull())

    def counted(found: Column) -> Column:
        def count(e: Column, i: Column) -> Column:
            before = F.coalesce(F.get(found, i - 1)["end"], F.lit(0))
            return F.struct(e["term"].alias("term"), (e["end"] - before).cast("bigint").alias("tf"))

        return F.transform(found, count)

    # Arrays of one element, so that each step is computed a single time.
    found = F.transform(F.array(F.array_sort(words)), ends)
    return F.get(F.transform(found, counted), F.lit(0))
