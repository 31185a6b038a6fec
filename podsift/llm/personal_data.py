"""Finding and redacting personal data, in column expressions only.

Four kinds of spans are certain: e-mail and IP addresses, payment card numbers
that pass their checksum, and international phone numbers.  Two generators with
high recall also propose every run of characters that holds a digit or an
``@``, and numbers written in groups with spaces.  Boosted trees learn from the
corpus's own texts which proposals look like personal data: credentials in a
well-known form and proposals without a letter or digit outside certain spans
are examples, the others are not.  A bounded sample is drawn of each of these
three, so that rare credentials count in a corpus full of ordinary numbers.
Their features are the proposal's format and what stands before it.  The
threshold is the lowest that keeps ``PRECISION`` on all proposals that the trees
haven't learnt from.

Certain spans and well-known credentials always stay; the trees only add spans,
which may reach beyond a certain one.  Null texts are empty.  If the sample holds no
example, or nothing else, the trees add nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podsift.session import shared_dir

# Possessive forms that find what the plain ones in the comments find, without
# trying again inside a run that can't match.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([ -]?[0-9])+
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
ADDED = "other"

CREDENTIAL = r"^(?:AKIA[0-9A-Z]{16}|(?:password|secret|token|key)=.{8,}|\"[0-9a-f]{32,}\")$"

# Kind of example: well-known credentials.
KNOWN = 2
# Of each kind of example.
SAMPLE_PROPOSALS = 10_000
PRECISION = 0.98
SPANS = "array<struct<start:int,kind:int,end:int>>"


def located(text: Column, pattern: str) -> Column:
    """(start, end, value) of every match, in characters, ends exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(
        F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans")
    )

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(
        F.slice(between, 1, F.size(found)), found, lambda g, v: F.struct(g.alias("gap"), v.alias("value"))
    )
    return F.when(F.size(found) == 0, start["spans"]).otherwise(F.aggregate(pairs, start, add, lambda d: d["spans"]))


def _passes(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        parts = F.split(value, r"\.")
        short = F.transform(parts, lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
        return F.forall(short, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255"))
    if kind == "card":
        return F.length(digits).between(14, 19) & (_luhn(digits) % 10 == 0)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _luhn(digits: Column) -> Column:
    """The checksum's sum: every second digit from the right counts double."""
    values = F.transform(
        F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""),
        lambda d, i: d.cast("int") * (1 + i % 2) - F.when((i % 2 == 1) & (d > "4"), 9).otherwise(0),
    )
    return F.aggregate(values, F.lit(0), lambda total, v: total + v)


def certain_spans(text: Column) -> Column:
    """Spans of the four kinds, sorted by start and then kind."""

    def of_kind(number: int, kind: str) -> Column:
        matches = F.filter(located(text, PATTERNS[kind]), lambda m: _passes(kind, m["value"]))
        return F.transform(
            matches, lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end"))
        )

    return F.sort_array(F.concat(*(of_kind(n, k) for n, k in enumerate(KINDS)))).cast(SPANS)


def proposals(text: Column) -> Column:
    """Runs without white space that hold a digit or an ``@``, and numbers in groups."""
    runs = located(text, r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
    return F.concat(runs, located(text, r"(?<!\S)[+(]?+[0-9][0-9().-]*+(?: [(]?+[0-9][0-9().-]*+)++"))


def _features() -> list[Column]:
    value, before = F.col("value"), F.col("before")

    def share(letters: str) -> Column:
        return F.length(F.regexp_replace(value, f"[^{letters}]", "")) / F.length(value)

    return [
        F.least(F.length(value), F.lit(200)).cast("double").alias("length"),
        share("0-9").alias("digits"),
        share("A-Z").alias("capitals"),
        share("a-f0-9").alias("hexadecimal"),
        share(".").alias("dots"),
        share("()-").alias("separators"),
        share(" ").alias("spaces"),
        F.startswith(value, F.lit("+")).cast("double").alias("plus"),
        F.contains(value, F.lit("@")).cast("double").alias("at_sign"),
        F.contains(value, F.lit("=")).cast("double").alias("assigned"),
        before.rlike("[=:] ?$").cast("double").alias("after_name"),
        before.rlike(r"[0-9)] ?$").cast("double").alias("after_number"),
    ]


FEATURES = [
    "length", "digits", "capitals", "hexadecimal", "dots", "separators", "spaces", "plus", "at_sign",
    "assigned", "after_name", "after_number",
]


def _replaced(text: Column, spans: Column, name: Callable[[Column], Column], begin: Column) -> Column:
    """``text``, which starts at ``begin``, with ``name(span)`` for every span.

    Where spans overlap, the first one's name stands for all of them.
    """
    start = F.struct(begin.alias("at"), F.lit("").alias("text"))

    def replace(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] - begin + 1, span["start"] - done["at"])
        new = F.when(span["start"] >= done["at"], F.concat(gap, name(span))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], new).alias("text"))

    def finish(done: Column) -> Column:
        return F.concat(done["text"], F.substring(text, done["at"] - begin + 1, F.length(text)))

    return F.aggregate(spans, start, replace, finish)


def find_personal_data(docs: DataFrame, keep: list[str] = ["doc_id"]) -> DataFrame:
    """``keep``, ``certain`` and ``spans``: both (start, kind, end) sorted by start and kind.

    ``kind`` counts through ``KINDS``; spans that the trees add come after them
    and may overlap others.
    """
    shared_dir(docs.sparkSession)
    text = F.col("_text")
    with_context = F.transform(
        proposals(text),
        lambda p: F.struct(
            p["start"].alias("start"),
            p["end"].alias("end"),
            p["value"].alias("value"),
            F.substring(text, F.greatest(p["start"] - 11, F.lit(1)), F.least(p["start"], F.lit(12))).alias("before"),
        ),
    )
    # Numbers of rows stay the same once they are stored.
    found = (
        docs.withColumn("_text", F.coalesce("text", F.lit("")))
        .select(
            *keep,
            F.monotonically_increasing_id().alias("_row"),
            F.xxhash64("doc_id").alias("_order"),
            certain_spans(text).alias("certain"),
            with_context.alias("_proposed"),
        )
        .checkpoint()
    )
    overlaps = F.exists("certain", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    outside = _replaced(F.col("value"), F.col("certain"), lambda s: F.lit(""), F.col("start"))
    proposed = (
        found.select("_row", "_order", "certain", F.inline("_proposed"))
        .withColumn("beyond", F.when(overlaps, outside.rlike(r"[\p{L}\p{N}]")).otherwise(True))
        .select(
            "_row", "start", "end", "beyond",
            F.xxhash64("_order", "start", "end", "value").alias("order"),
            F.when(F.col("value").rlike(CREDENTIAL), KNOWN).when(~F.col("beyond"), 1).otherwise(0).alias("example"),
            *_features(),
        )
        .checkpoint()
    )
    place = ["_row", "start", "end", "beyond"]
    accepted = proposed.where(F.col("example") == KNOWN).select(*place)
    judged = _judge(proposed)
    if judged is not None:
        accepted = accepted.unionByName(judged.select(*place))
    added = accepted.where("beyond").groupBy("_row").agg(
        F.collect_set(F.struct("start", F.lit(len(KINDS)).alias("kind"), "end")).cast(SPANS).alias("added")
    )
    everything = F.sort_array(F.concat("certain", F.coalesce("added", F.array().cast(SPANS))))
    return found.drop("_proposed").join(added, "_row", "left").select(*keep, "certain", everything.alias("spans"))


def _judge(proposed: DataFrame) -> DataFrame | None:
    """The proposals that boosted trees take for personal data."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(proposed)
    assembled = assembled.withColumn("label", (F.col("example") > 0).cast("double"))
    may_train = F.col("order") % 4 != 0
    drawn = [
        assembled.where(may_train & (F.col("example") == kind)).orderBy("order").limit(SAMPLE_PROPOSALS)
        for kind in range(3)
    ]
    training = reduce(DataFrame.unionByName, drawn).checkpoint()
    last = {row["example"]: row["last"] for row in training.groupBy("example").agg(F.max("order").alias("last")).collect()}
    if 0 not in last or len(last) < 2:
        return None
    trees = GBTClassifier(maxIter=8, maxDepth=4, seed=1).fit(training)
    scored = trees.transform(assembled).withColumn(
        "step", F.floor(vector_to_array("rawPrediction")[1] * 100)
    )
    trained = F.lit(False)
    for kind, order in last.items():
        trained |= may_train & (F.col("example") == kind) & (F.col("order") <= order)
    steps = (
        scored.groupBy("step", "example")
        .agg(F.count(F.lit(1)).alias("found"), F.count_if(~trained).alias("unseen"))
        .collect()
    )
    # Rare kinds leave a smaller share unseen, so each kind counts as all of it.
    found, unseen, right, taken = Counter(), Counter(), Counter(), Counter()
    for row in steps:
        found[row["example"]] += row["found"]
        unseen[row["example"]] += row["unseen"]
    for row in steps:
        if row["unseen"]:
            n = row["unseen"] * found[row["example"]] / unseen[row["example"]]
            taken[row["step"]] += n
            right[row["step"]] += n * (row["example"] > 0)
    all_right = all_taken = 0
    threshold = None
    for step in sorted(taken, reverse=True):
        all_right, all_taken = all_right + right[step], all_taken + taken[step]
        if all_right >= PRECISION * all_taken:
            threshold = step
    return None if threshold is None else scored.where(F.col("step") >= threshold)


def written(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, (*KINDS, ADDED)))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets."""
    names = F.array(*(F.lit(f"[{kind}]") for kind in (*KINDS, ADDED)))
    redacted = _replaced(F.col("text"), F.col("spans"), lambda span: F.get(names, span["kind"]), F.lit(0))
    text = F.when(F.size("spans") == 0, F.col("text")).otherwise(redacted)
    return find_personal_data(docs, docs.columns).withColumn("text", text).select(*docs.columns)
