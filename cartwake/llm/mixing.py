"""Resampling a corpus to target mixture weights using probabilistic domain labels.

A classifier trained on a labelled table gives each document a posterior over the domains. Together with its known
source, this forms the document's *membership* vector `m`. A document with `t` tokens and sampling rate `r` adds
`r * t * m` to the expected token totals. The rates are fitted by least squares, using projected gradient descent,
so that all domain and source totals meet their targets simultaneously.

Each step takes one aggregation pass over the documents. The fitted model is the sequence of steps: replaying them on
a membership vector gives its rate, so rates are not stored between passes. The number of sources is unbounded, so
their targets and steps stay in a DataFrame. Texts are shuffled only if that DataFrame is too large to broadcast.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.llm.arrays import Ragged, group_indices
from cartwake.llm.frames import map_texts
from cartwake.llm.samples import sample_by_class
from cartwake.llm.text_classifier import (
    CHUNK_BYTES,
    FeatureConfig,
    TextClassifier,
    train_classifier,
)
from cartwake.llm.vectors import to_matrix
from cartwake.llm.words import WordSpans
from cartwake.operators.joins import Dimension, measure_size
from cartwake.session import stored

log = logging.getLogger(__name__)

MAX_STEPS = 40

# Relative tolerance. Fitting stops when every total is this close to its target, or when the totals stop changing.
TOLERANCE = 2e-3

_PROFILE_SCHEMA = "n_tokens bigint, posteriors array<double>"
_UNNAMED_SOURCE_KEY = ""


@dataclass(frozen=True)
class MixtureTargets:
    """Target weights and sampling limits for a mixture.

    `domains` and `sources` map names to weights, which need not sum to 1. The `None` key sets the combined weight of
    all unlisted sources, including null, and defaults to 0. If weights are omitted, each domain or source is weighted
    by its current token share raised to the power `flattening`, and null is treated as a regular source.

    The mixture has `budget` times as many tokens as the input, and sampling rates are capped at `max_rate`.
    """

    domains: Mapping[str, float] | None = None
    sources: Mapping[str | None, float] | None = None
    flattening: float = 0.7
    budget: float = 1.0
    max_rate: float = 4.0

    def shares(
        self, weights: Mapping | None, names: Sequence, token_counts: np.ndarray
    ) -> np.ndarray:
        """Return the normalised target share of each name. Names with no tokens get a share of 0."""
        raw_weights = (
            token_counts**self.flattening
            if weights is None
            else np.array([weights.get(name, 0.0) for name in names])
        )
        raw_weights = np.where(token_counts > 0, raw_weights, 0.0)
        return raw_weights / (raw_weights.sum() or 1)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, stored as gradient steps per domain (`steps`) and per source (`source_steps`).

    If `named` is set, all other sources are treated as null. Sources missing from `source_steps` use `other_steps`.
    """

    classifier: TextClassifier
    named: Sequence[str] | None
    max_rate: float
    steps: Sequence[np.ndarray]
    source_steps: Dimension
    other_steps: Sequence[float] = ()


def _source_join_key(source: Column, named_sources: Sequence[str] | None) -> Column:
    """Build the join key for a source. The prefix distinguishes an empty source name from the unnamed-source key."""
    name = source.cast("string")
    is_named = name.isNotNull() if named_sources is None else name.isin(named_sources)
    return F.when(is_named, F.concat(F.lit(":"), name)).otherwise(_UNNAMED_SOURCE_KEY)


def _double_array_literal(values: Iterable[float]) -> Column:
    return F.lit(list(map(float, values))).cast("array<double>")


def _parts(profiles: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack `profiles` into token counts and a matrix of domain posteriors."""
    posteriors = profiles.field("posteriors")
    return np.asarray(profiles.field("n_tokens")), to_matrix(
        posteriors, len(posteriors[0])
    )


def _compute_rates(
    steps: Sequence[np.ndarray],
    max_rate: float,
    posteriors: np.ndarray,
    source_steps: pa.Array,
) -> np.ndarray:
    rates = np.zeros(len(posteriors))
    for step, source_step in zip(
        steps, to_matrix(source_steps, len(steps)).T, strict=True
    ):
        rates = np.clip(
            rates + (posteriors * step).sum(axis=1) + source_step, 0, max_rate
        )
    return rates


def fit_domain_classifier(
    labelled: DataFrame, label_col: str, class_bytes: int = 2**21
) -> TextClassifier:
    """Train a `text` classifier on the non-null labels in `label_col`, sampling at most `class_bytes` per class."""
    return train_classifier(
        sample_by_class(labelled, label_col, class_bytes),
        FeatureConfig(ngram_sizes=(), word_pairs=False),
    )


def _compute_profiles(classifier: TextClassifier, texts: pa.Array) -> pa.Array:
    posteriors = classifier.probabilities(texts)
    posterior_lists = Ragged.of_lengths(
        posteriors.ravel(), np.full(len(texts), posteriors.shape[1])
    ).to_lists()
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(WordSpans(texts).offsets)), posterior_lists],
        ["n_tokens", "posteriors"],
    )


def _build_domain_array(
    num_domains: int, element_fn: Callable[[int], Column]
) -> Column:
    return F.array(*map(element_fn, range(num_domains))).cast("array<double>")


def _compute_second_moments(profiles: DataFrame, num_domains: int) -> np.ndarray:
    """Sum `tokens * outer(posteriors, posteriors)` over the `profile` column."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((num_domains, num_domains))
        for batch in batches:
            tokens, posteriors = _parts(batch["profile"])
            moments += posteriors.T @ (tokens[:, None] * posteriors)
        yield pa.record_batch(
            {"entry": np.flatnonzero(moments), "value": moments[moments != 0]}
        )

    partial_sums = profiles.select("profile").mapInArrow(
        compute_partial_sums, "entry bigint, value double"
    )
    totals = partial_sums.groupBy("entry").sum("value").toArrow()
    return (
        np.bincount(*map(np.asarray, totals.columns), num_domains**2)
        .reshape(num_domains, num_domains)
        .astype(np.float64)
    )


def _aggregate_by_source(
    profiles: DataFrame, num_domains: int, targets: MixtureTargets
) -> DataFrame:
    """Return one row per source `key` with its `profile` (total tokens, mean posteriors) and target `weight`."""
    tokens = F.sum("n_tokens")
    means = _build_domain_array(
        num_domains,
        lambda i: F.sum(F.col("n_tokens") * F.col("posteriors")[i])
        / F.greatest(tokens, F.lit(1)),
    )
    if targets.sources is None:
        weight = tokens**targets.flattening
    else:
        keys = F.array(
            *(_source_join_key(F.lit(name), None) for name in targets.sources)
        ).cast("array<string>")
        weights = F.map_from_arrays(
            keys, _double_array_literal(targets.sources.values())
        )
        weight = F.coalesce(F.try_element_at(weights, "key"), F.lit(0.0))
    profile = F.struct(tokens.alias("n_tokens"), means.alias("posteriors"))
    by_source = profiles.select("key", "profile.*").groupBy("key")
    return by_source.agg(
        profile.alias("profile"),
        F.when(tokens > 0, weight).otherwise(0.0).alias("weight"),
    )


def _totals(profiles: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute the expected token `total` and its `by_domain` breakdown for each source `key`."""
    steps = mixture.steps
    max_rate = mixture.max_rate
    num_domains = len(mixture.classifier.classes)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (tokens, posteriors), keys = (
                _parts(batch["profile"]),
                batch["key"].dictionary_encode(),
            )
            weights = tokens * _compute_rates(
                steps, max_rate, posteriors, batch["steps"]
            )
            groups = group_indices(np.asarray(keys.indices))
            sums = groups.sums(
                np.c_[weights, weights[:, None] * posteriors][groups.values]
            )
            by_domain = Ragged.of_lengths(
                sums[:, 1:].ravel(), np.full(len(sums), num_domains)
            ).to_lists()
            yield pa.record_batch(
                {"key": keys.dictionary, "total": sums[:, 0], "by_domain": by_domain}
            )

    joined = mixture.source_steps.attach(profiles)
    partial_sums = joined.mapInArrow(
        compute_partial_sums, "key string, total double, by_domain array<double>"
    )
    by_domain = _build_domain_array(num_domains, lambda i: F.sum(F.col("by_domain")[i]))
    return partial_sums.groupBy("key").agg(
        F.sum("total").alias("total"), by_domain.alias("by_domain")
    )


def _solve_domain_step(
    gram: np.ndarray, source_moments: np.ndarray, residuals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the domain step and the correction to subtract from a source's step per unit of its mean posteriors.

    Preconditioning the residuals with the inverse Gram matrix of the memberships makes a full gradient step safe,
    and exact unless a rate hits a bound. The source block of that matrix is diagonal, so sources are eliminated.
    This leaves the Schur complement `gram - source_moments` and the `residuals` that remain once every source meets
    its target. Where domains are collinear with sources, the residual is split between them.
    """
    scales = 1 / np.sqrt(np.maximum(np.diag(gram), 1))
    eigenvalues, eigenvectors = np.linalg.eigh(
        scales[:, None] * (gram - source_moments) * scales
    )
    is_nonzero = eigenvalues > 1e-9
    eigenvectors = scales[:, None] * eigenvectors
    free_basis = eigenvectors[:, is_nonzero]
    null_basis = eigenvectors[:, ~is_nonzero]
    metric = np.diag(scales**-2) + source_moments
    null_component = null_basis @ np.linalg.solve(
        null_basis.T @ metric @ null_basis, null_basis.T @ residuals
    )
    step = free_basis @ (
        free_basis.T @ (residuals - metric @ null_component) / eigenvalues[is_nonzero]
    )
    return step, step - null_component


def fit_mixture(
    documents: DataFrame, classifier: TextClassifier, targets: MixtureTargets
) -> Mixture:
    """Fit sampling rates for `documents` (`text`, `source`). Tokens are words, so null or empty texts have zero weight.

    If the targets are infeasible with rates from 0 to `max_rate`, log a warning and return the least-squares solution.
    """
    named_sources = (
        None
        if targets.sources is None
        else [name for name in targets.sources if name is not None]
    )
    profile = map_texts(
        "text",
        partial(_compute_profiles, classifier),
        f"struct<{_PROFILE_SCHEMA}>",
        CHUNK_BYTES,
    )
    profiles = stored(
        documents.select(
            profile.alias("profile"),
            _source_join_key(F.col("source"), named_sources).alias("key"),
        )
    )
    num_domains = len(classifier.classes)
    tokens = F.col("profile.n_tokens")
    means = F.col("profile.posteriors")
    sources = stored(_aggregate_by_source(profiles, num_domains, targets))
    gram = _compute_second_moments(profiles, num_domains)
    source_moments = _compute_second_moments(sources, num_domains)
    size = measure_size(sources.select("key"))

    def sum_by_domain(amount: Column) -> Column:
        return _build_domain_array(
            num_domains, lambda i: F.zeroifnull(F.sum(amount * means[i]))
        )

    total_tokens, total_weight, implied_weights = sources.select(
        F.sum(tokens), F.sum("weight"), sum_by_domain(F.col("weight"))
    ).first()
    budget = targets.budget * (total_tokens or 0)
    tokens_per_weight = budget / (total_weight or 1)
    target_totals = budget * targets.shares(
        targets.domains, classifier.classes, gram.sum(axis=1)
    )
    min_scale = (target_totals.sum() + budget) / (num_domains + size.rows or 1) / 10
    domain_tolerance = TOLERANCE * np.maximum(target_totals, min_scale)
    source_tolerance = TOLERANCE * F.greatest("wanted", F.lit(min_scale))
    source_residual = F.col("wanted") - F.col("total")

    sources = sources.withColumns(
        {
            "wanted": F.col("weight") * tokens_per_weight,
            "total": F.lit(0.0),
            "steps": _double_array_literal([]),
        }
    )
    steps = []
    totals = np.zeros(num_domains)
    residuals = target_totals - tokens_per_weight * np.array(implied_weights)
    for _ in range(MAX_STEPS):
        step, correction = _solve_domain_step(gram, source_moments, residuals)
        offset = F.aggregate(
            F.zip_with(means, _double_array_literal(correction), lambda a, b: a * b),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        source_step = source_residual / F.greatest(tokens, F.lit(1)) - offset
        steps = [*steps, step]
        sources = sources.withColumn("steps", F.array_append("steps", source_step))
        source_steps = Dimension(
            sources.select("key", "steps"),
            "key",
            size.total_bytes + 8 * (len(steps) + 3) * size.rows,
        )
        mixture = Mixture(
            classifier, named_sources, targets.max_rate, steps, source_steps
        )

        prev_sources = sources.select(
            "key", "profile", "wanted", "steps", F.col("total").alias("before")
        )
        sources = stored(prev_sources.join(_totals(profiles, mixture), "key"))
        stats = sources.select(
            _build_domain_array(
                num_domains, lambda i: F.zeroifnull(F.sum(F.col("by_domain")[i]))
            ).alias("totals"),
            sum_by_domain(source_residual).alias("implied"),
            F.count_if(F.abs(source_residual) > source_tolerance).alias("missing"),
            F.count_if(
                F.abs(F.col("before") - F.col("total")) > source_tolerance / 10
            ).alias("moving"),
            F.max(F.abs(source_residual)).alias("worst"),
        ).first()
        prev_totals = totals
        totals = np.array(stats.totals)
        residuals = target_totals - totals - stats.implied
        targets_met = not stats.missing and np.all(
            abs(target_totals - totals) <= domain_tolerance
        )
        if targets_met or (
            not stats.moving
            and np.all(abs(prev_totals - totals) <= domain_tolerance / 10)
        ):
            break
    if not targets_met:
        max_residual = abs(target_totals - totals).max(initial=stats.worst)
        log.warning(
            "the mixture misses a target by %.0f of %.0f tokens", max_residual, budget
        )
    unnamed_rows = (
        sources.where(F.col("key") == _UNNAMED_SOURCE_KEY).select("steps").collect()
    )
    return replace(
        mixture,
        other_steps=unnamed_rows[0].steps if unnamed_rows else [0.0] * len(steps),
    )


def _compute_sampling_plan(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each document as a `row` struct, with a `usage` struct of `n_tokens`, `posteriors`, `rate` and `copies`."""
    classifier = mixture.classifier
    steps = mixture.steps
    max_rate = mixture.max_rate

    def compute_usage(
        texts: pa.Array, source_steps: pa.Array, uniform_draws: pa.Array
    ) -> pa.Array:
        profiles = _compute_profiles(classifier, texts)
        rates = _compute_rates(steps, max_rate, _parts(profiles)[1], source_steps)
        copies = np.floor(rates + np.asarray(uniform_draws)).astype(np.int32)
        columns = [*profiles.flatten(), pa.array(rates), pa.array(copies)]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "posteriors", "rate", "copies"]
        )

    keyed = documents.select(
        F.struct("*").alias("row"),
        _source_join_key(F.col("source"), mixture.named).alias("key"),
    )
    uniform_draw = (
        F.pmod(
            F.xxhash64(
                F.coalesce("row.doc_id", F.xxhash64("row.text")), F.lit("mixing")
            ),
            F.lit(2**32),
        )
        / 2**32
    )
    resolved_steps = F.coalesce("steps", _double_array_literal(mixture.other_steps))
    usage = map_texts(
        "row.text",
        compute_usage,
        f"struct<{_PROFILE_SCHEMA}, rate double, copies int>",
        CHUNK_BYTES,
        resolved_steps,
        uniform_draw,
    )
    return mixture.source_steps.attach(keyed).select("row", usage.alias("usage"))


def assign_rates(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Add `n_tokens`, `posteriors` by domain, the most likely `domain`, the sampling `rate` and `copies` to each row.

    `copies` is the rate after stochastic rounding, which uses a hash of `doc_id` and so is the same in every run.
    Null texts are treated as empty, and sources unseen during fitting as null. Ties go to the first domain.
    Duplicate rows are kept and all count, existing columns with these names are replaced, and empty input stays empty.
    """
    domains = F.lit([str(name) for name in mixture.classifier.classes]).cast(
        "array<string>"
    )
    new_columns = {
        "rate": F.col("usage.rate"),
        "n_tokens": F.col("usage.n_tokens"),
        "posteriors": F.map_from_arrays(domains, "usage.posteriors"),
        "domain": F.get(
            domains,
            F.expr("array_position(usage.posteriors, array_max(usage.posteriors)) - 1"),
        ),
        "copies": F.col("usage.copies"),
    }
    row = reduce(
        lambda acc, field: acc.withField(*field), new_columns.items(), F.col("row")
    )
    return (
        _compute_sampling_plan(documents, mixture)
        .select(row.alias("row"))
        .select("row.*")
    )


def resample(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row `copies` times, as computed by `assign_rates`, leaving its columns unchanged."""
    return (
        _compute_sampling_plan(documents, mixture)
        .select("row", F.explode(F.array_repeat(F.lit(0), "usage.copies")))
        .select("row.*")
    )
