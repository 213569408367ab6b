"""Resample a corpus to target mixture weights when domain membership is probabilistic.

A document with ``t`` tokens, sampling rate ``r`` and posterior ``p`` for a domain contributes an
expected ``r t p`` tokens to that domain. Nonnegative, unbounded rates are fitted so that those
totals meet the targets, using projected gradient descent on the squared errors. Sources are
additional groups with 0/1 membership. Tokens are whitespace-delimited words.

Each step runs one aggregation over a narrow table and collects one total per group. A step updates
a rate by the dot product of its memberships and a short vector, then clips it, so the list of
update vectors determines all rates. Tasks replay that list, and nothing is written or shuffled
between steps.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    col,
    concat,
    floor,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from platmark.llm.domains import DomainModel
from platmark.llm.texts import blocks
from platmark.runtime import materialize

_RIDGE = 1e-3
_MISS_WARNING_THRESHOLD = 1e-3


@dataclass(frozen=True)
class MixTargets:
    """Target composition and size of the mix.

    ``domains`` holds relative weights. ``sources`` holds each named source's share of the mix, and
    all other sources share the remainder. The weight of a group with no tokens is redistributed to
    the others. The mix has ``size`` times as many tokens as the corpus. Documents are upsampled as
    much as the targets require, unless capped by ``max_rate``.
    """

    domains: Mapping[str, float]
    sources: Mapping[str, float] = field(default_factory=dict)
    size: float = 1.0
    max_rate: float = np.inf
    seed: int = 0

    def __post_init__(self):
        weights = [*self.domains.values(), *self.sources.values(), self.size]
        if not all(0 <= weight < np.inf for weight in weights) or not any(
            self.domains.values()
        ):
            raise ValueError(
                "weights must be finite and not negative, and some domain needs one"
            )
        if not self.max_rate >= 0:
            raise ValueError("the highest rate must not be negative")
        if sum(self.sources.values()) > 1 + 1e-9:
            raise ValueError("the shares of the sources add up to more than 1")


@dataclass(frozen=True)
class DescentPath:
    """Gradient descent history: a shared initial rate, then ``(momentum, update)`` per step."""

    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(self, tokens: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Return each document's sampling rate. Documents with no tokens keep the initial rate."""
        current = previous = np.full(len(members), self.start)
        for momentum, update in self.steps:
            lookahead = current + momentum * (current - previous)
            current, previous = (
                np.clip(lookahead + members @ update, 0, self.max_rate),
                current,
            )
        return np.where(tokens > 0, current, self.start)


@dataclass(frozen=True)
class Mix:
    """Fitted sampling rates, with the ``available``, target (``wanted``) and ``expected`` token
    counts per group (the domains, the named sources, then all other sources).

    ``documents`` has the ``doc_id``, ``n_tokens``, ``posteriors``, ``rate`` and sampled ``copies``
    of every input row.
    """

    targets: MixTargets
    model: DomainModel
    descent: DescentPath
    available: np.ndarray
    wanted: np.ndarray
    expected: np.ndarray
    documents: DataFrame


def fit_mix(
    docs: DataFrame,
    model: DomainModel,
    targets: MixTargets,
    tolerance: float = 1e-5,
    max_steps: int = 100,
) -> Mix:
    """Fit a sampling rate per ``(doc_id, text)`` row, using ``source`` if the targets name any.

    Gradient descent starts from uniform rates and changes them only as much as needed. It stops
    when no total changes by more than ``tolerance`` of the mix. If the targets are infeasible,
    ``Mix.expected`` is the closest feasible result and a warning reports the totals. Duplicate rows
    count separately, a null source counts as "other", and empty or null text has no tokens and
    keeps the initial rate. Text is never truncated, and equal memberships get equal rates. Other
    columns are ignored, and empty input gives an empty mix.
    """
    memberships_df = materialize(_compute_memberships(docs, model, targets))
    n_groups = len(model.domains) + len(targets.sources) + 1
    overlap = _total(
        memberships_df,
        lambda tokens, members: (members.T * tokens) @ members,
        n_groups**2,
    )
    overlap = overlap.reshape(n_groups, n_groups)
    available = overlap[:, : len(model.domains)].sum(axis=1)
    target_tokens = _compute_target_tokens(
        targets, model, available, _max_memberships(memberships_df, n_groups)
    )

    # Precondition the errors with the inverse group overlap matrix, so a step size of 1 is safe.
    preconditioner = np.linalg.pinv(
        overlap + _RIDGE * np.diag(available), hermitian=True
    )
    descent = DescentPath(min(targets.size, targets.max_rate), targets.max_rate)
    expected = prev_expected = descent.start * available
    steps_since_restart = 0
    while len(descent.steps) < max_steps and np.abs(target_tokens - expected).max() > 0:
        momentum = max(steps_since_restart - 1, 0) / (steps_since_restart + 2)
        update = preconditioner @ (
            target_tokens - expected - momentum * (expected - prev_expected)
        )
        descent = replace(descent, steps=(*descent.steps, (momentum, update)))
        expected, prev_expected = (
            _total(
                memberships_df, partial(_compute_expected_tokens, descent), n_groups
            ),
            expected,
        )
        losses = [
            (target_tokens - totals) @ preconditioner @ (target_tokens - totals)
            for totals in (expected, prev_expected)
        ]
        steps_since_restart = steps_since_restart + 1 if losses[0] < losses[1] else 0
        delta = min(
            np.abs(expected - reference).max()
            for reference in (prev_expected, target_tokens)
        )
        if delta <= tolerance * target_tokens[: len(model.domains)].sum():
            break

    _warn_on_missed_targets(targets, model, available, expected)
    posteriors = (col("members")[i].alias(name) for i, name in enumerate(model.domains))
    documents_df = _with_rates_and_copies(memberships_df, descent).select(
        "doc_id", "n_tokens", struct(*posteriors).alias("posteriors"), "rate", "copies"
    )
    return Mix(
        targets, model, descent, available, target_tokens, expected, documents_df
    )


def resample(docs: DataFrame, mix: Mix) -> DataFrame:
    """Emit each row, unchanged, once per sampled copy. This is map-only: no text is shuffled.

    A rate of 2.3 gives two copies, plus a third for 30% of the documents. Sampling uses a hash of
    the seed, the id and the text, so it is deterministic across runs.
    """
    model, descent = mix.model, mix.descent

    # Classify and compute rates in one UDF, since each extra UDF needs its own Python worker.
    def compute_rates(texts: pa.Array, sources: pa.Array) -> pa.Array:
        tokens, posteriors = map(
            np.concatenate, zip(*map(model.classify, blocks(texts)))
        )
        return pa.array(
            descent.rates(tokens, np.hstack([posteriors, _to_matrix(sources)]))
        )

    rate = arrow_udf(compute_rates, "double")("text", _source_memberships(mix.targets))
    copies_df = docs.select(struct("*"), _copy_count(rate, _draw(mix.targets))).toDF(
        "row", "copies"
    )
    return copies_df.select(inline(array_repeat("row", "copies")))


def _compute_memberships(
    docs: DataFrame, model: DomainModel, targets: MixTargets
) -> DataFrame:
    """Return each row's id, token count, group memberships and pseudorandom draw."""
    classification = model.memberships("text")
    return docs.select(
        "doc_id",
        classification.n_words.alias("n_tokens"),
        concat(classification.posteriors, _source_memberships(targets)).alias(
            "members"
        ),
        _draw(targets).alias("draw"),
    )


def _source_memberships(targets: MixTargets) -> Column:
    indicators = [
        col("source").eqNullSafe(source).cast("double") for source in targets.sources
    ]
    return array(*indicators, lit(1.0) - sum(indicators))


def _draw(targets: MixTargets) -> Column:
    """Hash each document to a uniformly distributed value in [0, 1)."""
    return (
        shiftrightunsigned(xxhash64(lit(targets.seed), "doc_id", "text"), 11) / 2.0**53
    )


def _copy_count(rate: Column, draw: Column) -> Column:
    return floor(rate + draw).cast("int")


def _with_rates_and_copies(df: DataFrame, descent: DescentPath) -> DataFrame:
    """Add each row's sampling ``rate`` and integer number of ``copies``."""

    def compute_rates(tokens: pa.Array, members: pa.Array) -> pa.Array:
        return pa.array(descent.rates(tokens.to_numpy(), _to_matrix(members)))

    rates_df = df.withColumn(
        "rate", arrow_udf(compute_rates, "double")("n_tokens", "members")
    )
    return rates_df.withColumn("copies", _copy_count(col("rate"), col("draw")))


def _max_memberships(df: DataFrame, n_groups: int) -> np.ndarray:
    """Return each group's maximum membership over documents with at least one token."""
    max_exprs = (zeroifnull(F.max(col("members")[i])) for i in range(n_groups))
    return np.array(df.where("n_tokens > 0").agg(*max_exprs).first())


def _target_shares(targets: MixTargets, model: DomainModel) -> list[np.ndarray]:
    """Return the normalised target shares, by domain and by source."""
    unknown = set(targets.domains) - set(model.domains)
    if unknown:
        raise ValueError(f"the model does not know the domains {sorted(unknown)}")
    domain_weights = [targets.domains.get(domain, 0.0) for domain in model.domains]
    source_weights = [
        *targets.sources.values(),
        max(1 - sum(targets.sources.values()), 0.0),
    ]
    return [
        np.divide(weights, sum(weights)) for weights in (domain_weights, source_weights)
    ]


def _compute_target_tokens(
    targets: MixTargets,
    model: DomainModel,
    available: np.ndarray,
    max_memberships: np.ndarray,
) -> np.ndarray:
    """Return target token counts per group, keeping current shares if no weighted group has tokens.

    A domain that is absent from the corpus still gets small posteriors. If they are all below both
    chance level and its target share, no rates could reach that share, so it is treated as empty.
    """
    target_tokens = []
    splits = (
        np.split(values, [len(model.domains)])
        for values in (available, max_memberships)
    )
    for shares, group_tokens, max_membership in zip(
        _target_shares(targets, model), *splits
    ):
        weights = np.where(
            max_membership >= np.minimum(shares, 1 / len(shares)), shares, 0.0
        )
        target_tokens.append(
            weights / weights.sum() * group_tokens.sum()
            if weights.any()
            else group_tokens
        )
    return targets.size * np.concatenate(target_tokens)


def _warn_on_missed_targets(
    targets: MixTargets, model: DomainModel, available: np.ndarray, expected: np.ndarray
) -> None:
    total_tokens = targets.size * available[: len(model.domains)].sum()
    names = [*model.domains, *targets.sources, "other sources"]
    messages = [
        f"{name} gets {achieved:.0f} tokens for a target of {target:.0f}"
        for name, achieved, target in zip(
            names,
            expected,
            total_tokens * np.concatenate(_target_shares(targets, model)),
        )
        if abs(achieved - target) > _MISS_WARNING_THRESHOLD * total_tokens
    ]
    if messages:
        warnings.warn(
            f"the mix misses its targets: {'; '.join(messages)}", stacklevel=3
        )


def _compute_expected_tokens(
    descent: DescentPath, tokens: np.ndarray, members: np.ndarray
) -> np.ndarray:
    return (tokens * descent.rates(tokens, members)) @ members


def _total(
    df: DataFrame, batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``batch_fn(tokens, members)``, an array of ``size`` elements, over all batches."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtotal = np.zeros(size)
        for batch in batches:
            subtotal += batch_fn(
                batch["n_tokens"].to_numpy(), _to_matrix(batch["members"])
            ).ravel()
        yield pa.record_batch({"at": np.arange(size), "amount": subtotal})

    subtotals_df = df.select("n_tokens", "members").mapInArrow(
        sum_partition, "at long, amount double"
    )
    total = np.zeros(size)
    for i, amount in subtotals_df.groupBy("at").sum("amount").collect():
        total[i] = amount
    return total


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
