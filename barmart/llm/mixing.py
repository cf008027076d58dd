"""Corpus sampling to match target token proportions by raking. Uses only built-in Spark functions."""

import math
import warnings
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    create_map,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from barmart.llm.documents import pack_and_join, unpack_doc, sanitize_text
from barmart.operators.bars import union_batches
from barmart.scratch import materialize_and_release, materialize

UNKNOWN = "unknown"

# Stop early when an iteration reduces the remaining gap by less than this fraction.
_MIN_IMPROVEMENT = 0.02


@dataclass(frozen=True)
class SmoothedTarget:
    """Target shares proportional to the current shares raised to ``exponent``: 1 preserves them, 0 is uniform."""

    exponent: float


# Explicit weights per value, which need not sum to one, or a rule that derives them from the corpus.
Target = Mapping[str, float] | SmoothedTarget

# Moderately upweight small sources and languages while preserving the topic distribution.
DEFAULT_TARGETS = {
    "source": SmoothedTarget(0.7),
    "lang": SmoothedTarget(0.7),
    "topic": SmoothedTarget(1.0),
}


@dataclass(frozen=True)
class Mixture:
    """Sampling probabilities for each combination of values of ``dimensions``.

    ``gap`` is the largest per-dimension absolute error in the last iteration, as a fraction of the token budget.
    """

    dimensions: tuple[str, ...]
    cells: DataFrame
    sweeps: int
    gap: float

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add each document's ``keep_probability`` and a ``sampled`` flag.

        Sampling is based on a hash of the id and token count, so reruns and task retries select the same documents,
        and duplicate rows get the same result. Value combinations not seen during fitting are never sampled.
        """
        rates = pack_and_join(
            docs, _cell_key(self.dimensions), self.cells.select("key", "rate")
        )
        probability = coalesce("rate", lit(0.0))
        draw = shiftrightunsigned(
            xxhash64(lit(seed), "doc.doc_id", "doc.n_tokens"), 11
        ) / float(2**53)
        return unpack_doc(
            rates,
            struct(
                probability.alias("keep_probability"),
                (draw < probability).alias("sampled"),
            ),
        )

    def marginals(self) -> DataFrame:
        """Return the available, target and expected sample token counts for each ``dimension`` and ``value``."""
        return union_batches(
            [
                self.cells.groupBy(
                    lit(name).alias("dimension"), _dimension_value(axis)
                ).agg(
                    F.sum("tokens").alias("available_tokens"),
                    F.max(f"target_{axis}").alias("target_tokens"),
                    F.sum(col("tokens") * col("rate")).alias("expected_tokens"),
                )
                for axis, name in enumerate(self.dimensions)
            ]
        )


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target] = DEFAULT_TARGETS,
    token_share: float = 0.5,
    tolerance: float = 1e-3,
) -> Mixture:
    """Fit sampling probabilities that select ``token_share`` of all ``n_tokens`` and meet every column's targets.

    Uses iterative proportional fitting. Tokens are summed per cell (combination of values), and each iteration scales
    the cell probabilities to each dimension's targets in turn. Probabilities are capped at one because sampling is
    without replacement. If the targets cannot be met, a warning reports the remaining gap.

    Null dimension values map to ``unknown``, and null or negative token counts are treated as zero. Values missing
    from explicit weights get no budget, and the share of a value with no tokens is redistributed to the others.
    Duplicate rows are all counted, and empty input produces a mixture with no cells.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "A mixture needs at least one target, and a token share above 0 and at most 1"
        )
    tokens = F.sum(greatest("n_tokens", lit(0))).alias("tokens")
    cells = materialize(
        docs.groupBy(_cell_key(tuple(targets)).alias("key")).agg(tokens)
    )
    budget = token_share * (cells.select(F.sum("tokens")).first()[0] or 0)
    with_targets = cells.withColumn("rate", lit(float(token_share)))
    for axis, target in enumerate(targets.values()):
        with_targets = _join_marginal(
            with_targets, axis, _target_tokens(cells, axis, target, budget)
        )
    cells = materialize_and_release(cells, with_targets)

    n_iterations, gap, improving = 0, math.inf, True
    while gap > tolerance and improving:
        errors = []
        for axis in range(len(targets)):
            cells, token_error = _rake(cells, axis)
            errors.append(token_error / budget if budget else 0.0)
        n_iterations, gap, improving = (
            n_iterations + 1,
            max(errors),
            max(errors) < (1 - _MIN_IMPROVEMENT) * gap,
        )
    if gap > tolerance:
        warnings.warn(
            f"The corpus cannot meet the targets: they are missed by {gap:.1%} of the budget",
            stacklevel=2,
        )
    return Mixture(tuple(targets), cells, n_iterations, gap)


def with_tokens_and_topic(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add ``n_tokens`` and ``topic`` to a corpus that lacks token counts and topic labels.

    Tokens are whitespace-delimited words. The topic is a bucket of the MinHash over words of six or more characters,
    so texts with more vocabulary overlap are more likely to share a topic. It is null for texts with no such words.
    """
    tokenized = docs.select(
        struct("*").alias("doc"),
        regexp_extract_all(sanitize_text(), lit(r"\S+"), 0).alias("words"),
    )
    min_hash = array_min(
        transform("words", lambda word: when(length(word) >= 6, xxhash64(word)))
    )
    n_tokens = array_size("words").cast("bigint")
    topic = pmod(min_hash, lit(n_topics))
    return unpack_doc(
        tokenized, struct(n_tokens.alias("n_tokens"), topic.alias("topic"))
    )


def _cell_key(dimensions: tuple[str, ...]) -> Column:
    return array(
        *[coalesce(col(name).cast("string"), lit(UNKNOWN)) for name in dimensions]
    )


def _dimension_value(axis: int) -> Column:
    return col("key")[axis].alias("value")


def _join_marginal(cells: DataFrame, axis: int, marginal: DataFrame) -> DataFrame:
    return (
        cells.select("*", _dimension_value(axis)).join(marginal, "value").drop("value")
    )


def _target_tokens(
    cells: DataFrame, axis: int, target: Target, budget: float
) -> DataFrame:
    if isinstance(target, SmoothedTarget):
        weight = F.pow("tokens", lit(target.exponent))
    elif target and min(target.values()) >= 0:
        weight_map = create_map(
            *[
                lit(entry)
                for value, share in target.items()
                for entry in (value, float(share))
            ]
        )
        weight = try_element_at(weight_map.cast("map<string, double>"), col("value"))
    else:
        raise ValueError("Target weights must name a value, and cannot be negative")
    marginal = cells.groupBy(_dimension_value(axis)).agg(
        F.sum("tokens").alias("tokens")
    )
    weights = marginal.select("value", when(col("tokens") > 0, weight).alias("weight"))
    share = try_divide("weight", weights.select(F.sum("weight")).scalar())
    return weights.select(
        "value", coalesce(share * budget, lit(0.0)).alias(f"target_{axis}")
    )


def _rake(cells: DataFrame, axis: int) -> tuple[DataFrame, float]:
    """Scale cell rates to one dimension's targets. Also return the total absolute token error before scaling."""
    expected_tokens = F.sum(col("tokens") * col("rate")).alias("drawn")
    joined = _join_marginal(
        cells,
        axis,
        cells.groupBy(_dimension_value(axis)).agg(
            expected_tokens, count("*").alias("n_cells")
        ),
    )
    target = col(f"target_{axis}")
    observation = Observation()
    joined = joined.observe(
        observation,
        F.sum(F.abs(target - col("drawn")) / col("n_cells")).alias("tokens"),
    )
    rate = least(
        lit(1.0), col("rate") * coalesce(try_divide(target, "drawn"), lit(0.0))
    )
    scaled = materialize_and_release(
        cells, joined.withColumn("rate", rate).select(*cells.columns)
    )
    return scaled, observation.get.get("tokens") or 0.0
