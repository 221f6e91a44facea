"""Remove lines that repeat an earlier line, exactly or nearly: a set-similarity join in DataFrame operations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.session import settle
from eventlake.llm.common import WORD_PATTERN, sent_if_few

# White space other than spaces and line ends.
RARE_GAPS = "[\\x09\\x0B-\\x0D]"
# Words are counted in so many hashed groups, which keeps the counts small enough for the plan.
COUNTERS = 1 << 15
# Up to so many lines are picked out of the documents without a shuffle when they are compared in full.
BROADCAST_LINES = 200_000
# Up to so many line numbers (some 20 MB) go to the documents instead of moving these.
BROADCAST_NUMBERS = 2_000_000
# Lines that meet earlier ones more often than this (2 or more) are compared in full with the nearest only, at first.
CROWD = 10
# Lines of more words than this have 128 parity bits instead of 64.
LONG_LINE = 64
# So many of a line's first words, each the smallest in another order, are its sketches.
SKETCHES = 4
# Numbers of lines are below 2 to this power.
NUMBER_BITS = 55


def _spaced(text: str) -> Column:
    """A text column in lower case, with spaces for all other white space but line ends.

    Few texts have any, and looking once is far cheaper than replacing each kind.
    """
    column = F.col(text)
    return F.lower(F.when(column.rlike(RARE_GAPS), F.regexp_replace(column, RARE_GAPS, " ")).otherwise(column))


def _rarity(docs: DataFrame) -> Column:
    """An array that tells, by hashed group, how common the group's words are in all documents.

    That is 0 to 126, in the upper 8 bits of a long.
    """
    counts = (
        docs.select(F.explode(F.split(F.replace(_spaced("text"), F.lit("\n"), F.lit(" ")), " ")).alias("word"))
        .where("word != ''")
        .groupBy(F.pmod(F.xxhash64("word"), F.lit(COUNTERS)).alias("counter"))
        .agg(F.least(F.ceil(3 * F.log2(F.count("*"))), F.lit(126)).alias("size"))
    )
    sizes = dict(counts.collect())
    return F.split(F.lit(",".join(str(sizes.get(k, 0) << 56) for k in range(COUNTERS))), ",").cast("array<long>")


def _lines(docs: DataFrame) -> DataFrame:
    return docs.where("id is not null").select("id", F.posexplode(F.split("text", "\n")).alias("at", "line"))


def _line_hashes() -> Column:
    """The distinct words of a line, hashed."""
    hashes = F.array_distinct(F.transform(F.split(_spaced("line"), " "), lambda word: F.xxhash64(word)))
    return F.array_remove(hashes, F.xxhash64(F.lit("")))


def _line_words(rarity: Column) -> Column:
    """The distinct words of a line as longs, the rarest first.

    The long holds the rarity in its upper 8 bits and a hash of the word below.
    """

    def code(hashed: Column) -> Column:
        common = F.get(rarity, hashed.bitwiseAND(F.lit(COUNTERS - 1)).cast("int"))
        return common.bitwiseOR(F.shiftrightunsigned(hashed, 8))

    return F.sort_array(F.transform(_line_hashes(), code))


# 64 bits, each telling whether an odd number of a line's words fall on it.  Every word that only one of
# two lines has flips one bit, so lines differ in at least as many words as bits.
_PARITY = "aggregate(words, 0L, (bits, word) -> bits ^ shiftleft(1L, int(word & 63)))"
# The same for half of the words.  Long lines need it: with that of the others it makes 128 bits.
_HALF_PARITY = f"""if(size(words) > {LONG_LINE},
    aggregate(words, 0L, (bits, word) -> bits ^ shiftleft(shiftright(word, 6) & 1L, int(word & 63))), null)"""

# In how many words lines a and b differ at least.
_DIFFERENCE = """coalesce(bit_count(a.half ^ b.half) + bit_count(a.parity ^ a.half ^ b.parity ^ b.half),
    bit_count(a.parity ^ b.parity))"""


def _similar_lines(pairs: DataFrame, classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of line classes whose full word sets are similar enough."""
    wanted = settle(
        pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(classes.select("node", "id", "at"), "node")
    )
    if wanted.count() <= BROADCAST_LINES:
        wanted = F.broadcast(wanted)
    lines = settle(_lines(docs).join(wanted, ["id", "at"]).select("node", _line_hashes().alias("words")).distinct())
    shared = F.size(F.array_intersect("words_a", "words_b"))
    return (
        pairs.join(lines.toDF("a", "words_a"), "a")
        .join(lines.toDF("b", "words_b"), "b")
        .where(100 * shared >= percent * (F.size("words_a") + F.size("words_b") - shared))
        .select("a", "b")
    )


def _large(classes: DataFrame, percent: int) -> DataFrame:
    """The classes but for sets too small to match unequal ones."""
    return classes.where(F.col("n") * (100 - percent) >= percent)


def _nearest(pairs: DataFrame) -> DataFrame:
    """For each line b of candidate pairs the nearest and farthest a, and how often it meets one.

    The difference stands above the number, so the smallest is the nearest.
    """
    near = F.expr(f"shiftleft(bigint({_DIFFERENCE}), {NUMBER_BITS}) | abs(a.node)").alias("near")
    return (
        pairs.select(F.col("b.node").alias("b"), near)
        .groupBy("b")
        .agg(F.min("near").alias("near"), F.max("near").alias("far"), F.count("*").alias("times"))
    )


def _number(near: str) -> Column:
    return F.col(near).bitwiseAND(F.lit((1 << NUMBER_BITS) - 1)).alias("a")


def _like_first(classes: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (a, b): b and the nearest line that is the first to have one of b's sketches.

    That settles most lines of a large group with one comparison each.
    """
    facts = ["node", "n", "parity", "half"]
    sketches = [F.expr(f"array_min(transform(prefix, word -> xxhash64(word, {k})))") for k in range(SKETCHES)]
    sketched = _large(classes, percent).select(F.explode(F.array(*sketches)).alias("sketch"), *facts)
    firsts = sketched.groupBy("sketch").agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node < last")
    firsts = sent_if_few(sent_if_few(firsts.select("sketch", "node")).join(classes.select(facts), "node"))
    met = sketched.alias("b").join(firsts.alias("a"), "sketch").where(f"a.node < b.node and {_near_enough(percent)}")
    return _nearest(met).select(_number("near"), "b")


def _near_enough(percent: int) -> str:
    return f"{100 + percent} * {_DIFFERENCE} <= {100 - percent} * (a.n + b.n)"


def _members(classes: DataFrame, settled: DataFrame, percent: int) -> DataFrame:
    """A row per class and each of its first words, the bucket.

    Classes known to repeat an earlier one need no more comparisons with these;
    their numbers are negative here, as in ``settled``.  Both sides of a join of members with
    themselves thus have the same columns, so Spark shuffles them once.
    """
    return (
        _large(classes, percent)
        .join(settled, F.col("known") == -F.col("node"), "left")
        .select(F.posexplode("prefix").alias("place", "bucket"), F.coalesce("known", "node").alias("node"), "n", "parity", "half")
    )


def _meetings(earlier: DataFrame, later: DataFrame, percent: int) -> DataFrame:
    """Members a and b of a bucket that can be similar if its word is the first they share.

    All shared words then stand from there on, and the parity bits bound how
    many others there are.
    """
    return earlier.alias("a").join(later.alias("b"), "bucket").where(
        f"""abs(a.node) < b.node
        and {100 + percent} * least(a.n - a.place, b.n - b.place) >= {percent} * (a.n + b.n)
        and {_near_enough(percent)}"""
    )


def _repeats(classes: DataFrame, percent: int, confirm: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The classes (node) that are similar to an earlier one.

    One earlier line is enough.  Most lines of a large group match the first that
    has one of their sketches, and are done.  Each other line is then compared
    in full with the one that seems nearest of all, and the farthest if it meets
    few.  Only where that fails and there are others are these compared too.
    """

    def confirmed(pairs: DataFrame) -> DataFrame:
        return confirm(pairs).select(F.col("b").alias("node")).distinct()

    like_first = sent_if_few(confirmed(settle(_like_first(classes, percent))).select((-F.col("node")).alias("known")))
    members = _members(classes, like_first, percent)
    nearest = settle(_nearest(_meetings(members, members, percent)))
    first = F.when(F.col("times") > CROWD, F.array("near")).otherwise(F.array_distinct(F.array("near", "far")))
    repeats = settle(confirmed(nearest.select("b", F.explode(first).alias("near")).select(_number("near"), "b")))
    unsettled = sent_if_few(
        nearest.where("near != far and times > 2").select(F.col("b").alias("node")).join(repeats, "node", "left_anti")
    )
    repeats = repeats.unionByName(like_first.select((-F.col("known")).alias("node")))
    if unsettled.isEmpty():
        return repeats
    later = sent_if_few(members.join(unsettled, "node", "left_semi"))
    others = settle(_meetings(members, later, percent).selectExpr("abs(a.node) as a", "b.node as b").distinct())
    return repeats.unionByName(confirmed(others))


def remove_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80
) -> DataFrame:
    """Remove every line that repeats an earlier one of the same or another document.

    Lines match if their sets of words in lower case have Jaccard similarity
    ``percent`` / 100 or more.  A line goes if any line before it, in order of
    document id and place, matches it, whether or not that one stays.
    Returns the columns of ``docs`` with the remaining text.

    * Lines with equal sets form one class and are compared once.
    * Most lines of a large group of similar ones match the first that
      shares one of a few of their rare words, so the group is not compared pair by pair.
    * For the others, a line's words are ordered by rarity.  Two lines can only match
      if they share one of their first few words, at places that leave enough words
      to share, and if their sizes are near each other.
    * Of the earlier lines that this and a few bits of their sets leave possible,
      the nearest is compared on the full set, and all others if it is no match.

    Lines without words stay.  A text that is null, or whose row has no id,
    stays as it is.  Rows that share an id are taken as copies of one document
    and lose the same lines.  An empty table gives no rows.
    """
    given = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rarity = _rarity(given)
    first_words = F.expr(f"slice(words, 1, size(words) - int(ceil({percent} * size(words) / 100)) + 1)")
    lines = settle(
        _lines(given)
        .where(F.col("line").rlike(WORD_PATTERN))  # a condition on the words would have them made twice
        .select("id", "at", _line_words(rarity).alias("words"))
        .select(
            "id",
            "at",
            F.xxhash64("words").alias("class"),
            F.size("words").alias("n"),
            F.transform(first_words, lambda w: w.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")).alias("prefix"),
            F.expr(_PARITY).alias("parity"),
            F.expr(_HALF_PARITY).alias("half"),
        )
    )
    facts = [F.first(name).alias(name) for name in ("n", "prefix", "parity", "half")]
    # Numbers follow the order of the sorted partitions, so a smaller one is an earlier line.
    classes = settle(
        lines.groupBy("class")
        .agg(F.min(F.struct("id", "at")).alias("first"), *facts)
        .orderBy("first")
        .select("class", "first.*", *("n", "prefix", "parity", "half"), F.monotonically_increasing_id().alias("node"))
    )
    repeats = _repeats(classes, percent, lambda pairs: _similar_lines(pairs, classes, given, percent))
    stays = classes.join(repeats, "node", "left_anti").select("class", F.struct("id", "at").alias("stays"))
    removed = settle(
        lines.select("id", "at", "class")
        .join(stays, "class", "left")
        .where(~F.struct("id", "at").eqNullSafe(F.col("stays")))
        .groupBy("id")
        .agg(F.collect_set("at").alias("removed"))
    )
    if (removed.agg(F.sum(F.size("removed"))).first()[0] or 0) <= BROADCAST_NUMBERS:
        removed = F.broadcast(removed)
    left = F.array_join(
        F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("removed", at)), "\n"
    )
    return (
        docs.select(F.struct("*").alias("document"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .join(removed, "id", "left")
        .withColumn("left", F.when(F.col("removed").isNull(), F.col("text")).otherwise(left))
        .select(F.col("document").withField(text_column, F.col("left")).alias("document"))
        .select("document.*")
    )
