"""Finding credentials by who owns them, in column expressions only.

Three kinds of spans are certain: a value assigned to a name such as
``password``, an access key id, and a long hexadecimal string.  A generator with
high recall also proposes every long run of letters and digits that looks
random.  What tells a live credential from one that everybody copies out of a
manual is its owners: the hashes of all values, certain and proposed, are counted
over the whole corpus by distinct repositories and distinct owners.  A proposal
is added if few enough owners hold its value, since a live credential stays with
its owner and a few forks.  Certain spans always stay and carry the same counts.

A value that very many repositories hold is reduced before each shuffle, and its
places are spread over ``SALTS`` tasks when they meet the counts.  Null texts are
empty.  A null owner or repository counts as one more of its kind.  Equal rows
are all reported, as one repository.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podsift.llm.personal_data import located
from podsift.session import shared_dir

# Possessive forms of the patterns in the comments; they find the same.
PATTERNS = {
    # (password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+), names in either case
    "assign": r"(?i:password|passwd|secret|token|api_?key)[\"']?+\x20*+[:=]\x20*+[\"']?+[A-Za-z0-9+/_.=-]++",
    # AKIA[A-Z0-9]+
    "access": r"AKIA[A-Z0-9]++",
    # [0-9a-f]+, from the fewest characters that count
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+",
}
KINDS = tuple(PATTERNS)
ADDED = "other"

BEFORE_VALUE = r"^[A-Za-z_]++[\"']?+\x20*+[:=]\x20*+[\"']?+"
ASSIGNED_LENGTH = 6
ACCESS_LENGTH = 20

# A proposal is at least this long and has this many different characters, digits and letters.
PROPOSED = r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{20,}+"
DIFFERENT_CHARACTERS = 10
OF_EACH = 4

# A live credential's value is found with at most this many owners.
MOST_OWNERS = 2
SALTS = 64

PLACES = "array<struct<start:int,kind:int,end:int,value:bigint>>"
SPANS = "array<struct<start:int,kind:int,end:int,owners:bigint,repositories:bigint>>"


def _value(kind: str, match: Column) -> Column:
    return F.regexp_replace(match, BEFORE_VALUE, "") if kind == "assign" else match


def _passes(kind: str, match: Column) -> Column:
    if kind == "assign":
        return F.length(_value(kind, match)) >= ASSIGNED_LENGTH
    return F.length(match) >= ACCESS_LENGTH if kind == "access" else F.lit(True)


def _looks_random(value: Column) -> Column:
    return (
        (F.length(F.regexp_replace(value, "[^0-9]", "")) >= OF_EACH)
        & (F.length(F.regexp_replace(value, "[^A-Za-z]", "")) >= OF_EACH)
        & (F.size(F.array_distinct(F.split(value, ""))) >= DIFFERENT_CHARACTERS)
    )


def places(text: Column) -> Column:
    """(start, kind, end, value's hash) of all certain spans and proposals.

    ``kind`` counts through ``KINDS``; proposals come after them.
    """

    def of_kind(number: int, kind: str, matches: Column) -> Column:
        return F.transform(
            matches,
            lambda m: F.struct(
                m["start"].alias("start"),
                F.lit(number).alias("kind"),
                m["end"].alias("end"),
                F.xxhash64(_value(kind, m["value"])).alias("value"),
            ),
        )

    def certain(number: int, kind: str) -> Column:
        return of_kind(number, kind, F.filter(located(text, PATTERNS[kind]), lambda m: _passes(kind, m["value"])))

    proposed = F.filter(located(text, PROPOSED), lambda m: _looks_random(m["value"]))
    spans = [certain(n, kind) for n, kind in enumerate(KINDS)]
    return F.concat(*spans, of_kind(len(KINDS), ADDED, proposed)).cast(PLACES)


def ownership(values: DataFrame) -> DataFrame:
    """(value, owners, repositories): how many distinct ones hold each value.

    ``values`` has the columns value, owner and repository.
    """
    return (
        values.distinct()
        .groupBy("value", "owner")
        .agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    )


def find_credentials(
    docs: DataFrame,
    keep: list[str] = ["doc_id"],
    owner: str = "source",
    repository: str = "doc_id",
    most_owners: int = MOST_OWNERS,
) -> DataFrame:
    """``keep`` and ``spans``: (start, kind, end, owners, repositories) sorted by start and kind.

    Places are in characters, ends exclusive.  Proposals that a certain span
    covers, and those that more than ``most_owners`` owners hold, aren't spans.
    """
    shared_dir(docs.sparkSession)
    # Numbers of rows stay the same once they are stored.
    found = docs.select(
        F.struct(*keep).alias("_kept"),
        F.monotonically_increasing_id().alias("_row"),
        F.struct(F.col(owner)).alias("owner"),
        F.struct(F.col(repository)).alias("repository"),
        places(F.coalesce("text", F.lit(""))).alias("_places"),
    ).checkpoint()
    each = found.select("_row", "owner", "repository", F.inline("_places"))
    counted = ownership(each.select("value", "owner", "repository"))
    salted = counted.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    owned = (
        each.withColumn("salt", F.pmod(F.xxhash64("_row", "start"), F.lit(SALTS)).cast("int"))
        .join(salted, ["value", "salt"])
        .where((F.col("kind") < len(KINDS)) | (F.col("owners") <= most_owners))
    )
    certain_end = F.max(F.when(F.col("kind") < len(KINDS), F.col("end")))
    so_far = Window.partitionBy("_row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, 0)
    spans = (
        owned.withColumn("covered", F.coalesce(certain_end.over(so_far) >= F.col("end"), F.lit(False)))
        .where((F.col("kind") < len(KINDS)) | ~F.col("covered"))
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories"))).alias("spans"))
    )
    return found.join(spans, "_row", "left").select(
        "_kept.*", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")
    )


def written(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, (*KINDS, ADDED)))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
