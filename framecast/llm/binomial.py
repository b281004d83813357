"""Exact binomial confidence bounds as column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from framecast.llm.corpus import bind_once

BISECTION_STEPS = 40


def log_cdf(events: Column, trials: Column, rate: Column) -> Column:
    """Return the log probability of at most ``events`` in ``trials``. ``rate`` must be strictly between 0 and 1."""

    def make_accumulator(log_term: Column, log_total: Column) -> Column:
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    def add_term(acc: Column, count: Column) -> Column:
        log_term = acc["term"] + F.log((trials - count + 1) / count * rate / (1 - rate))
        log_total = acc["total"]
        return make_accumulator(
            log_term,
            F.greatest(log_term, log_total)
            + F.log1p(F.exp(-F.abs(log_term - log_total))),
        )

    log_prob_zero = trials * F.log1p(-rate)
    counts = F.array_remove(F.sequence(F.lit(0), events), 0)
    return F.aggregate(
        counts, make_accumulator(log_prob_zero, log_prob_zero), add_term
    )["total"]


def clopper_pearson_upper_bound(events: Column, trials: Column, alpha: float) -> Column:
    """Return the Clopper-Pearson upper bound, which is below the true rate with probability at most ``alpha``.

    The bisection approaches the bound from above, so any remaining approximation error is conservative.
    With zero trials the bound is 1.
    """

    def tighten_bound(bound: Column, step: Column) -> Column:
        return bind_once(
            bound - F.pow(0.5, step),
            lambda rate: F.when(
                log_cdf(events, trials, rate) <= math.log(alpha), rate
            ).otherwise(bound),
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(BISECTION_STEPS)), F.lit(1.0), tighten_bound
    )
