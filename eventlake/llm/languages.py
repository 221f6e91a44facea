"""Identify languages by weighing text, declared language, address and host against each other."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.session import settle

# Neighbouring bytes are hashed to so many features.
FEATURES = 1 << 16
# Features of one text are not independent: they count for this share, up to so much evidence in all.
FEATURE_WEIGHT, MOST_FEATURES = 0.3, 200.0
# Documents whose weight a host's or domain's prior takes from the level above it.
PRIOR_WEIGHT = 5.0
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def text_features(text: str) -> np.ndarray:
    """Hashed byte triples of a text that hold a letter, in lower case."""
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)
    if len(raw) < 3:
        return np.zeros(0, dtype=np.uint32)
    held = _LETTERS[raw]
    wide = np.where(held, raw, 32).astype(np.uint32)
    triples = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:])[held[1:-1]]
    return (triples * np.uint32(2654435761)) >> np.uint32(16)


def count_features(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """(features, times) of all texts together; memory is needed for one text at a time."""
    times = np.zeros(FEATURES, dtype=np.int64)
    for text in texts:
        times += np.bincount(text_features(text), minlength=FEATURES)
    features = np.flatnonzero(times)
    return features, times[features]


def train_text_model(
    labelled: DataFrame, language_column: str = "lang", text_column: str = "text", sample_rows: int = 20000
) -> tuple[list[str], np.ndarray]:
    """(languages, log-probability of each feature in each) from about ``sample_rows`` labelled texts.

    Larger tables are sampled with a fixed seed.  The sums of features, whose
    size is fixed, are all that the driver gets.
    """
    known = labelled.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    picked = known.sample(min(1.0, sample_rows / max(1, known.count())), seed=17).select(
        F.lower(language_column).alias("language"), F.col(text_column).alias("text")
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("language")["text"]:
                features, times = count_features(texts)
                yield pd.DataFrame({"language": language, "feature": features.astype(np.int32), "times": times})

    sums = (
        picked.mapInPandas(count, "language string, feature int, times long")
        .groupBy("language", "feature").agg(F.sum("times").alias("times"))
        .toPandas()
    )
    languages = sorted(sums["language"].unique())
    counts = np.full((FEATURES, len(languages)), 0.5)
    counts[sums["feature"].astype(int), [languages.index(x) for x in sums["language"]]] += sums["times"]
    return languages, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def _text_scores(model: np.ndarray):
    """Log-likelihood of each text in each language, relative to bytes without a language; null if none fits better."""
    blank = -np.log(FEATURES)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            scores = []
            for text in batch:
                features = text_features(text or "")
                total = model[features].sum(axis=0, dtype=np.float64) - blank * len(features)
                fits = len(features) and total.max(initial=-1) > 0
                weight = min(FEATURE_WEIGHT, MOST_FEATURES / max(1, len(features)))
                scores.append(total * weight if fits else None)
            yield pd.Series(scores, dtype=object)

    return run


def _clue(rows: DataFrame, column: str, languages: Sequence[str]) -> Column:
    """Log-likelihood of a clue's value in each language, from how often all texts of a language carry it.

    Only values that name a known language count as such; all others are one
    value.  A missing clue says nothing.
    """
    seen = np.ones((len(languages) + 1, len(languages)))
    for value, first, number in rows.where(F.col(column).isNotNull()).groupBy(column, "first").count().collect():
        if first is not None:
            seen[value, first] += number
    table = np.log(seen / seen.sum(axis=0))
    values = F.array(*[F.array(*[F.lit(float(x)) for x in row]) for row in table])
    return F.coalesce(F.get(values, F.col(column)), F.array(*[F.lit(0.0)] * len(languages)))


def _known(value: Column, languages: Sequence[str]) -> Column:
    """Number of the language that a tag such as ``en-GB`` names; one past the last for other tags; null for none."""
    tag = F.split(F.lower(F.trim(value)), "[-_]")[0]
    position = F.array_position(F.array(*[F.lit(x) for x in languages]), tag).cast("int")
    return F.when(tag != "", F.when(position > 0, position - 1).otherwise(len(languages)))


def _priors(rows: DataFrame, number: int) -> DataFrame:
    """(host, prior): log share of each language at each host, smoothed by its domain and that by all hosts."""
    counts = [F.sum(F.when(F.col("first") == k, 1).otherwise(0)).cast("double") for k in range(number)]
    hosts = rows.where("host is not null").groupBy("host").agg(F.array(*counts).alias("held"))
    hosts = hosts.withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$|([^.]+)$", 0))
    of_all = rows.agg(F.array(*counts)).first()[0]
    shares = (np.nan_to_num(np.array(of_all, dtype=float)) + 1) / (np.nansum(np.array(of_all, dtype=float)) + number)
    everywhere = F.array(*[F.lit(float(x)) for x in shares])

    def smoothed(held: Column, above: Column) -> Column:
        total = F.aggregate(held, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(held, above, lambda n, p: (n + PRIOR_WEIGHT * p) / (total + PRIOR_WEIGHT))

    domains = hosts.groupBy("domain").agg(
        F.array(*[F.sum(F.col("held")[k]) for k in range(number)]).alias("of_domain")
    )
    return hosts.join(domains, "domain").select(
        "host", F.transform(smoothed(F.col("held"), smoothed(F.col("of_domain"), everywhere)), lambda p: F.log(p)).alias("prior")
    )


def identify_languages(
    rows: DataFrame,
    languages: Sequence[str],
    model: np.ndarray,
    id_column: str = "doc_id",
    text_column: str = "text",
    declared: Column | None = None,
    address: Column | None = None,
    suffix: Column | None = None,
    host: Column | None = None,
    least: float = 0.5,
) -> DataFrame:
    """Name the language of each text and say whether the text is kept.

    Returns a row per text: its id, ``language``, ``probability`` and ``kept``
    (a language was found, with a probability of at least ``least``).

    The text's likelihood, the declared language, the languages that the
    address and its host's suffix name and the host's prior are multiplied as
    evidence.  How far a declaration, an address or a suffix such as ``.de`` can
    be trusted, and which languages a host uses, is counted over all rows, whose
    text alone gives a first guess.  Few rows
    of a host lean on its domain's, and those on all.

    A text that is null, empty, without letters, or no better explained by any
    language than by random letters has no language and is not kept, whatever
    else is declared.  Missing clues change nothing; repeated rows are
    repeated; an empty table gives no rows.
    """
    none = F.lit(None).cast("string")
    scored = settle(
        rows.select(
            F.col(id_column).alias("id"),
            F.pandas_udf(_text_scores(model), "array<double>")(F.col(text_column)).alias("scores"),
            _known(none if declared is None else declared, languages).alias("declared"),
            _known(none if address is None else address, languages).alias("address"),
            _known(none if suffix is None else suffix, languages).alias("suffix"),
            F.lower(none if host is None else host).alias("host"),
        ).withColumn("first", (F.array_position("scores", F.array_max("scores")) - 1).cast("int"))
    )
    flat = F.array(*[F.lit(0.0)] * len(languages))
    evidence = [F.col("scores"), *[_clue(scored, c, languages) for c in ("declared", "address", "suffix")], F.coalesce("prior", flat)]
    total = evidence[0]
    for more in evidence[1:]:
        total = F.zip_with(total, more, lambda a, b: a + b)
    top = F.array_max("total")
    weight = F.aggregate("total", F.lit(0.0), lambda all_, x: all_ + F.exp(x - top))
    named = F.get(F.array(*[F.lit(x) for x in languages]), (F.array_position("total", top) - 1).cast("int"))
    return (
        scored.join(_priors(scored, len(languages)), "host", "left")
        .select("id", total.alias("total"))
        .select(F.col("id").alias(id_column), named.alias("language"), (1 / weight).alias("probability"))
        .withColumn("kept", F.coalesce(F.col("probability") >= least, F.lit(False)))
    )
