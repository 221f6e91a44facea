"""Find personal data in texts: fixed formats always, other forms by boosted trees over candidate spans."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.labelled_spans import labelled_texts

KINDS = ("email", "ip", "card", "phone")
# Each format with the test its matches must pass.  Possessive repeats, and the
# look at what stands before, keep long runs of letters or digits linear.
_DIGITS = "[^0-9]"
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
FORMATS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
    ),
    "ip": (
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda match: match.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$"),
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        lambda match: _digits(match).between(16, 19) & _passes_luhn(F.regexp_replace(match, _DIGITS, "")),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: _digits(match).between(8, 15)),
}
# Generators of further candidates: they find all they can, wrong ones included.
_DOT = r"(?: ?[\[({] ?(?:dot|DOT|\.) ?[\])}] ?| dot |\.)"
_AT = r"(?: ?[\[({] ?(?:at|AT|@) ?[\])}] ?| at )"
_NUMBER = r"(?<![0-9])\(?[0-9](?:[ ().-]{0,2}+[0-9])++"
GENERATORS = (
    (rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++", ("email",)),
    (
        r"(?<![0-9A-Za-z:.])(?:[0-9]{1,3}(?:(?:[\[(]\.[\])]| dot )[0-9]{1,3}){3}"
        r"|[0-9A-Fa-f]{1,4}(?::{1,2}[0-9A-Fa-f]{1,4}){2,7}+)(?![0-9A-Za-z:])",
        ("ip",),
    ),
    (_NUMBER, ("card", "phone")),
)
# Digits that a number must have to be proposed as a kind.
NUMBER_DIGITS = {"card": (13, 15), "phone": (7, 15)}
# Words near a candidate that speak for its kind, and those that speak for another use.
CUES = {
    "email": "mail|contact|write|maintain",
    "ip": "host|server|address|login|blocked|from",
    "card": "card|visa|amex|credit|paid|charged",
    "phone": "call|phone|tel|mobile|cell|fax|reach|whatsapp",
}
OTHER_USE = "order|invoice|isbn|track|row|table|total|page|build|version|between|ratio|verse|time|\\bid\\b|\\bno\\b|[$€£#=]"
# What complete spans of a kind look like.
SHAPES = {
    "email": r"(?i)(\.|dot[\])}]?) ?(com|org|net|edu|gov|io|info|[a-z]{2})$",
    "ip": r"::|^([^:]+:){7}[^:]+$|[\[(]\.|dot",
    "card": r"^(3[4-9][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{4,5}|4[0-9]{12})$",
    "phone": r"^(1[ -])?\(?[2-9][0-9]{2}[).]? ?[ .-]?[2-9][0-9]{2}[ .-][0-9]{4}$|^\(?00?[1-9][0-9]*\)?[ /-]",
}
CONTEXT = 40  # characters looked at on each side
TREES, DEPTH = 12, 3
PRECISION = 0.98  # share of right ones that a threshold must reach on labelled texts kept from training
FEATURES = ["digits", "groups", "luhn", "brackets", "shape", "cue", "other_use", "glued", *(f"is_{kind}" for kind in KINDS)]
# A character for private use marks matches; the text's own ones are read as another.
_MARK, _OTHER_MARK = "\uE000", "\uE001"
_BLOCK = 256


def _digits(text: Column) -> Column:
    return F.length(F.regexp_replace(text, _DIGITS, ""))


def _passes_luhn(digits: Column) -> Column:
    return F.coalesce(F.call_function("luhn_check", digits), F.lit(False))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it occurs."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _all_before(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number what ``combine`` makes of all before it, from 0; done by blocks so that long arrays stay cheap."""

    def total(numbers: Column) -> Column:
        return F.aggregate(numbers, F.lit(0), lambda a, b: combine(a, b))

    def within(starts: Column) -> Column:
        return F.transform(
            values,
            lambda _, i: combine(
                F.get(starts, F.floor(i / _BLOCK).cast("int")),
                total(F.slice(values, i - i % _BLOCK + 1, i % _BLOCK)),
            ),
        )

    firsts = F.filter(values, lambda _, i: i % _BLOCK == 0)
    blocks = F.transform(firsts, lambda _, b: total(F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK))))
    return _let(blocks, lambda held: _let(F.transform(held, lambda _, b: total(F.slice(held, F.lit(1), b))), within))


def find_spans(text: Column, pattern: str) -> Column:
    """All matches from left to right: structs of ``start``, ``end``, ``match`` and the text ``before`` and ``after``."""

    def located(parts: Column) -> Column:
        # Parts are by turns the text between matches and a match.
        matches = F.filter(parts, lambda _, i: i % 2 == 1)
        steps = F.transform(matches, lambda m, i: F.length(m) + F.length(F.get(parts, 2 * i)))

        def span(before: Column) -> Column:
            return F.transform(
                matches,
                lambda m, i: F.struct(
                    (F.get(before, i) + F.length(F.get(parts, 2 * i))).alias("start"),
                    (F.get(before, i) + F.length(F.get(parts, 2 * i)) + F.length(m)).alias("end"),
                    m.alias("match"),
                    F.right(F.get(parts, 2 * i), F.lit(CONTEXT)).alias("before"),
                    F.left(F.get(parts, 2 * i + 2), F.lit(CONTEXT)).alias("after"),
                ),
            )

        return _let(steps, lambda s: _let(_all_before(s, operator.add), span))

    marked = F.regexp_replace(F.translate(text, _MARK, _OTHER_MARK), pattern, f"{_MARK}$0{_MARK}")
    return _let(F.split(marked, _MARK, -1), located)


def _described(c: Column, kind: str) -> Column:
    """A candidate of one kind with its features."""
    digits = F.regexp_replace(c["match"], _DIGITS, "")
    near = F.concat(c["before"], F.lit(" | "), c["after"])
    values = [
        F.length(digits),
        F.regexp_count(c["match"], F.lit("[0-9A-Za-z]+")),
        _passes_luhn(digits),
        c["match"].rlike(r"[\[({]"),
        c["match"].rlike(SHAPES[kind]),
        near.rlike(f"(?i){CUES[kind]}"),
        near.rlike(f"(?i){OTHER_USE}"),
        c["before"].rlike(r"[A-Za-z0-9_@/.=-]$") | c["after"].rlike(r"^([A-Za-z0-9_@/=]|[.-][0-9A-Za-z])"),
        *(F.lit(k == kind) for k in KINDS),
    ]
    features = [value.cast("double").alias(name) for name, value in zip(FEATURES, values)]
    return F.struct(F.lit(kind).alias("kind"), c["start"].alias("start"), c["end"].alias("end"), *features)


def _proposed(text: Column, pattern: str, kinds: tuple[str, ...]) -> Column:
    """For every match of a generator the candidates it proposes, one per kind that it may be."""
    found = find_spans(text, pattern)
    if pattern == _NUMBER:
        # Numbers after a plus sign, and those with an address inside, belong to the fixed formats.
        found = F.filter(
            found, lambda c: ~c["before"].rlike(r"\+[0-9 ().-]*$") & ~c["match"].rlike(r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]")
        )

    def possible(c: Column) -> Column:
        least, most = (F.create_map(*[x for k in KINDS for x in (F.lit(k), F.lit(NUMBER_DIGITS.get(k, (0, 1 << 30))[end]))])
                       for end in (0, 1))
        return c["digits"].between(least[c["kind"]], most[c["kind"]])

    return F.transform(found, lambda c: F.filter(F.array(*[_described(c, kind) for kind in kinds]), possible))


def _tree_score(node, candidate: Column) -> Column:
    """A decision tree of Spark ML as nested conditions on the candidate's features."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(
        candidate[FEATURES[split.featureIndex()]] <= float(split.threshold()), _tree_score(node.leftChild(), candidate)
    ).otherwise(_tree_score(node.rightChild(), candidate))


def train_span_model(spark: SparkSession) -> tuple[Callable[[Column], Column], dict[str, float]]:
    """(a candidate's score as a column function, each kind's threshold), from the labelled texts.

    Every third text is kept from training.  A kind's threshold is the lowest
    score from which on at least ``PRECISION`` of the kept candidates are right.
    """
    given = F.explode(
        F.array(*[F.struct(F.lit(t).alias("text"), F.lit(k).alias("kind"), F.lit(x).alias("label"), F.lit(i).alias("number"))
                  for i, (t, k, x) in enumerate(labelled_texts())])
    )
    texts = spark.range(1).select(given.alias("given")).select("given.*").coalesce(1)
    found = F.flatten(F.concat(*[_proposed(F.col("text"), *generator) for generator in GENERATORS]))
    rows = texts.select("kind", "label", "number", F.explode(found).alias("c")).where("kind = c.kind")
    rows = rows.select("c.*", F.col("label").cast("double"), "number")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).cache()
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=17).fit(rows.where("number % 3 != 0"))

    def score(candidate: Column) -> Column:
        total = F.lit(0.0)
        for tree, weight in zip(trees.trees, trees.treeWeights):
            total = total + F.lit(float(weight)) * _tree_score(tree._java_obj.rootNode(), candidate)
        return total

    kept = rows.where("number % 3 = 0").select("kind", "label", score(F.struct(*FEATURES)).alias("score")).collect()
    rows.unpersist()
    thresholds = {}
    for kind in KINDS:
        scored = sorted(((r.score, r.label) for r in kept if r.kind == kind), reverse=True)
        thresholds[kind], right = float("inf"), 0.0
        for number, (value, label) in enumerate(scored, 1):
            right += label
            last = number == len(scored) or scored[number][0] != value
            if last and right >= PRECISION * number:
                thresholds[kind] = value
    return score, thresholds


def of_kind(spans: Column | str, kind: str) -> Column:
    """The spans of one kind."""
    return F.filter(spans, lambda c: c["kind"] == kind)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find email and network addresses, card and phone numbers in every text.

    Returns a row per document: its id, ``fixed`` and ``spans``, arrays of
    (``kind``, ``start``, ``end``) in code points with the end exclusive, in
    order of kind and place, and ``redacted``, the text with each span replaced
    by its kind, as in ``[email]``.

    ``fixed`` holds what matches a kind's plain format.  ``spans`` adds what
    generators of further forms propose, such as written-out addresses or
    local phone numbers, and boosted trees find likely enough by format and
    context.  A proposal that may be of two kinds becomes the likelier one.

    Texts are read whole, each in one task and without a shuffle, so neither
    long texts nor repeated ones gather anywhere.  A null text counts as empty
    and has no spans; repeated rows and null ids are kept; an empty table gives
    no rows.
    """
    score, thresholds = train_span_model(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    least = F.create_map(*[x for kind in KINDS for x in (F.lit(kind), F.lit(thresholds[kind]))])

    def plain(c: Column, kind: Column) -> Column:
        return F.struct(kind.alias("kind"), c["start"].alias("start"), c["end"].alias("end"))

    def in_format(kind: str) -> Column:
        pattern, valid = FORMATS[kind]
        found = F.filter(find_spans(F.col("text"), pattern), lambda c: valid(c["match"]))
        return F.transform(found, lambda c: plain(c, F.lit(kind)))

    def likeliest(candidates: Column) -> Column:
        return F.array_max(
            F.transform(candidates, lambda c: F.struct((score(c) - least[c["kind"]]).alias("over"), plain(c, c["kind"]).alias("span")))
        )

    proposed = F.concat(*[_proposed(F.col("text"), *generator) for generator in GENERATORS])
    chosen = F.filter(F.transform(proposed, likeliest), lambda c: c["over"] >= 0)
    found = docs.select(F.col(id_column).alias("id"), text.alias("text")).select(
        "id", "text", *[in_format(kind).alias(kind) for kind in KINDS], F.transform(chosen, lambda c: c["span"]).alias("more")
    )
    return found.select(
        F.col("id").alias(id_column),
        F.concat(*KINDS).alias("fixed"),
        F.concat(*[F.array_sort(F.concat(kind, of_kind("more", kind))) for kind in KINDS]).alias("spans"),
        "text",
    ).withColumn("redacted", _redacted(F.col("text"), F.col("spans"))).drop("text")


def _redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind; where spans overlap, the first one's name stands."""
    placed = F.array_sort(F.transform(spans, lambda c: F.struct(c["start"], c["end"], c["kind"])))

    def cut(cuts: Column) -> Column:
        def pieces(reached: Column) -> Column:
            def piece(c: Column, i: Column) -> Column:
                start = F.get(reached, i)
                kept = F.substring(text, start + 1, F.greatest(c["start"] - start, F.lit(0)))
                return F.when(c["start"] >= start, F.concat(kept, F.lit("["), c["kind"], F.lit("]"))).otherwise("")

            rest = F.substring(text, F.coalesce(F.array_max(cuts["end"]), F.lit(0)) + 1, F.length(text))
            return F.concat(F.array_join(F.transform(cuts, piece), ""), rest)

        return _let(_all_before(cuts["end"], F.greatest), pieces)

    return _let(placed, cut)
