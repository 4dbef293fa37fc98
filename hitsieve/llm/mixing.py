"""Resample a corpus to target domain weights using soft domain assignments. Implemented entirely in Spark SQL.

A classifier gives each text a posterior over the domains, so a document sampled at a given rate contributes
``rate * tokens * posterior`` expected tokens to each. Sampling rates are initialized uniformly and fitted by
projected gradient descent on the squared residuals between these totals and their targets. Each iteration runs
one aggregation over a narrow table and returns one value per domain.

Tokens are words. Rows with identical text share a rate, but each is counted and sampled; rows that also share
an id get the same sampling outcome. Null or empty text has no tokens, and its posterior equals the priors. The
weight of a domain with no training examples is redistributed to the others. If no domain remains, or the corpus
has no tokens, every rate is 1. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    struct,
)

from hitsieve.functions.keys import hash_to_uniform
from hitsieve.llm.domains import DomainClassifier, text_key
from hitsieve.operators.joins import lookup_join
from hitsieve.sources.scratch import materialize

# Stop when the L1 error is within this fraction of the budget or, for infeasible targets, when the rates converge.
GAP_TOLERANCE = 1e-3
CONVERGENCE_TOLERANCE = 1e-5
STEPS_PER_CHECKPOINT = 8
# Overlapping domains can make the weights infeasible at any budget. The default budget never shrinks below this
# fraction of what the scarcest domain allows, so the fit approximates the weights instead of discarding the corpus.
MIN_BUDGET_FRACTION = 0.95


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling ``rates`` per text, with token ``targets`` and ``expected`` token counts per domain."""

    rates: DataFrame
    targets: dict[str | None, float]
    expected: dict[str | None, float]

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, top ``domain`` and ``membership``, ``rate`` and ``copies``."""
        names = array(*map(lit, self.targets)).cast("array<string>")
        membership = array_max("posterior")
        domain = get(names, (array_position("posterior", membership) - 1).cast("int"))
        with_rates = lookup_join(
            docs.select("doc_id", text_key().alias("key")), self.rates, "key"
        )
        top_domain_cols = domain.alias("domain"), membership.alias("membership")
        return with_rates.select(
            "doc_id", "n_tokens", *top_domain_cols, "rate", _copy_count()
        )

    def draw(self, docs: DataFrame) -> DataFrame:
        """Resample ``docs`` by emitting each row ``copies`` times, preserving all columns."""
        keyed_docs = docs.select(
            struct("*").alias("row"), "doc_id", text_key().alias("key")
        )
        with_rates = lookup_join(keyed_docs, self.rates.select("key", "rate"), "key")
        return with_rates.select(
            "row", explode(array_repeat(lit(0), _copy_count()))
        ).select("row.*")


def _copy_count() -> Column:
    """Convert the rate to a copy count with hash-based stochastic rounding, preserving its expected value."""
    return (
        floor(col("rate") + hash_to_uniform(col("doc_id"), col("key")))
        .cast("int")
        .alias("copies")
    )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    max_rate: float = 4.0,
    token_budget: float | None = None,
) -> Mixture:
    """Fit sampling rates in [0, ``max_rate``] that split ``token_budget`` across domains in proportion to ``weights``.

    The budget defaults to the corpus size, or to the largest feasible budget if a domain has too few tokens,
    so a corpus that already matches the weights is unchanged. Infeasible targets are approximated in the
    least-squares sense.
    """
    if min(weights.values(), default=0) < 0 or max_rate <= 0:
        raise ValueError("Weights must not be negative, and max_rate must be positive.")
    memberships = materialize(classifier.memberships(docs), "memberships")
    _, *totals = memberships.agg(
        count("*"), *_domain_token_totals(lit(1), len(classifier.domains))
    ).first()
    domain_sizes = [total or 0.0 for total in totals]
    shares = [
        weights.get(domain, 0.0) * (size > 0)
        for domain, size in zip(classifier.domains, domain_sizes)
    ]
    if not any(shares):
        original_totals = dict(zip(classifier.domains, domain_sizes))
        return Mixture(
            memberships.withColumn("rate", lit(1.0)), original_totals, original_totals
        )

    shares = [share / sum(shares) for share in shares]
    min_budget = token_budget
    if token_budget is None:
        max_budget = min(
            max_rate * size / share
            for size, share in zip(domain_sizes, shares)
            if share
        )
        token_budget = min(sum(domain_sizes), max_budget)
        min_budget = min(sum(domain_sizes), MIN_BUDGET_FRACTION * max_budget)
    rates, targets, expected = _optimize_rates(
        memberships, domain_sizes, shares, max_rate, token_budget, min_budget
    )
    return Mixture(
        rates,
        dict(zip(classifier.domains, targets)),
        dict(zip(classifier.domains, expected)),
    )


def _domain_token_totals(rate: Column, domain_count: int) -> list[Column]:
    return [
        F.sum(rate * col("rows") * col("n_tokens") * col("posterior")[i])
        for i in range(domain_count)
    ]


def _optimize_rates(
    memberships: DataFrame,
    domain_sizes: Sequence[float],
    shares: Sequence[float],
    max_rate: float,
    budget: float,
    min_budget: float,
) -> tuple[DataFrame, list[float], list[float]]:
    """Minimize the sum of ``(total - target) ** 2 / domain_size`` by accelerated projected gradient descent.

    With this scaling and a token-weighted norm on the rates, the curvature is at most 1, so a unit step is safe.
    The budget shrinks towards ``min_budget`` only if the rates stall before meeting the targets, or a step proves
    them infeasible by duality: for any dual prices on the domains' tokens, the value of the targets cannot exceed
    that of all positive-value texts sampled at ``max_rate``. Returns the rates, the final targets and the totals.
    """
    targets = [share * budget for share in shares]
    initial_rate = min(max_rate, budget / sum(domain_sizes))
    state = memberships.withColumns(
        {"rate": lit(initial_rate), "last_rate": lit(initial_rate)}
    )
    totals = prev_totals = [initial_rate * domain_size for domain_size in domain_sizes]
    steps, delta = 0, budget
    while (
        _l1_distance(totals, targets) > GAP_TOLERANCE * budget
        and delta > CONVERGENCE_TOLERANCE * budget
    ):
        momentum, steps = steps / (steps + 3), steps + 1
        next_rate = col("rate") + momentum * (col("rate") - col("last_rate"))
        text_price, mixture_price = lit(0.0), 0.0
        for i, domain_size in enumerate(domain_sizes):
            residual = totals[i] + momentum * (totals[i] - prev_totals[i]) - targets[i]
            next_rate -= col("posterior")[i] * (
                residual / domain_size if domain_size else 0.0
            )
            if domain_size and budget > min_budget:
                text_price -= col("posterior")[i] * (residual / domain_size)
                mixture_price -= shares[i] * residual / domain_size
        projected_rate = greatest(lit(0.0), least(lit(max_rate), next_rate))
        state = state.withColumns({"last_rate": col("rate"), "rate": projected_rate})
        if steps % STEPS_PER_CHECKPOINT == 0:
            state = materialize(state, "rates")
        delta_expr = F.sum(
            F.abs(col("rate") - col("last_rate")) * col("rows") * col("n_tokens")
        )
        value_expr = F.sum(
            max_rate * greatest(lit(0.0), text_price) * col("rows") * col("n_tokens")
        )
        prev_totals = totals
        delta, max_value, *totals = state.agg(
            delta_expr, value_expr, *_domain_token_totals(col("rate"), len(targets))
        ).first()
        budget_bound = (
            max_value / mixture_price if max_value < budget * mixture_price else budget
        )
        is_stalled = (
            delta <= CONVERGENCE_TOLERANCE * budget
            and _l1_distance(totals, targets) > GAP_TOLERANCE * budget
        )
        if budget > min_budget and (budget_bound < budget or is_stalled):
            budget = max(min_budget, (1 - GAP_TOLERANCE) * budget_bound)
            targets = [share * budget for share in shares]
            delta = budget
    return materialize(state.drop("last_rate"), "rates"), targets, totals


def _l1_distance(totals: Sequence[float], targets: Sequence[float]) -> float:
    return sum(abs(total - target) for total, target in zip(totals, targets))
