"""Document priors estimated from the other documents with the same host and path.

The model is a beta-binomial hierarchy: hosts vary around the corpus mean, and paths around their
host. The variance at each level is estimated from the corpus by the method of moments (empirical Bayes)
and sets the prior strength as a pseudo-count of documents. Sparse sites shrink towards the parent mean.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framecast.operators.joins import join_dimension
from framecast.sources.scratch import materialize

# Bounds on prior strength, as a pseudo-count of documents. Levels with no excess variance get the maximum.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e6


def url_host(url: Column) -> Column:
    """Extract the lowercase host of a URL without ``www.``, or an empty string if it has none."""
    return F.regexp_extract(
        F.lower(url), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1
    )


def url_section(url: Column) -> Column:
    """Extract the first directory of a URL path, or an empty string for a top-level page."""
    return F.regexp_extract(url, r"^[^/?#]*//[^/?#]*/([^/?#]*)/", 1)


def _estimate_prior_strength(
    group_stats: DataFrame, n_parents: int, within_variance: float
) -> float:
    """Estimate prior strength from the between-group variance that ``within_variance`` does not explain."""
    size = F.col("size")
    parent_size = F.col("parent_size")
    deviation = F.col("total") / size - F.col("parent_total") / parent_size
    n_groups, ss_between, effective_size = group_stats.agg(
        F.count("*"),
        F.sum(size * deviation**2),
        F.sum(size - size / parent_size * size),
    ).first()
    ss_excess = ss_between - (n_groups - n_parents) * within_variance
    if n_groups == n_parents or ss_excess <= 0:
        return MAX_STRENGTH
    return min(
        max(within_variance * effective_size / ss_excess, MIN_STRENGTH), MAX_STRENGTH
    )


def with_site_priors(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``host_prior`` and ``path_prior``, the posterior means of the probability in ``value_col``.

    ``df`` must have non-null ``host`` and ``path`` columns. Estimates are leave-one-out to avoid double counting:
    a row's host prior comes from the host's other paths, and its path prior adds the path's other rows.
    """
    value = F.col(value_col)
    path_stats = materialize(
        df.groupBy("host", "path").agg(
            F.count("*").alias("size"),
            F.sum(value).alias("total"),
            F.var_pop(value).alias("variance"),
        )
    )
    n_paths, n_hosts, n_rows, total, ss_within = path_stats.agg(
        F.count("*"),
        F.count_distinct("host"),
        F.sum("size"),
        F.sum("total"),
        F.sum(F.col("variance") * F.col("size")),
    ).first()
    if not n_paths:
        return df.withColumns({"host_prior": value, "path_prior": value})
    mean = total / n_rows
    within_variance = (
        ss_within / (n_rows - n_paths) if n_rows > n_paths else mean * (1 - mean)
    )

    host_stats = path_stats.groupBy("host").agg(
        F.sum("size").alias("size"), F.sum("total").alias("total")
    )
    host_groups = host_stats.withColumns(
        {"parent_size": F.lit(n_rows), "parent_total": F.lit(total)}
    )
    path_groups = join_dimension(
        path_stats, host_stats.toDF("host", "parent_size", "parent_total"), ["host"]
    )
    site_priors = _compute_path_priors(
        path_stats,
        mean,
        _estimate_prior_strength(host_groups, 1, within_variance),
        _estimate_prior_strength(path_groups, n_hosts, within_variance),
    )
    site = F.col("site")
    path_prior = (site["total"] - value + site["strength"] * site["host_prior"]) / (
        site["size"] - 1 + site["strength"]
    )
    return df.join(materialize(site_priors), ["host", "path"]).select(
        *df.columns,
        site["host_prior"].alias("host_prior"),
        path_prior.alias("path_prior")
    )


def _compute_path_priors(
    path_stats: DataFrame, mean: float, host_strength: float, path_strength: float
) -> DataFrame:
    """Compute each path's prior mean and strength from the corpus mean and the host's other paths."""

    def effective_sample_size(n_documents: Column) -> Column:
        """Discount a count for between-path variance, which limits the evidence shared by a host and a path."""
        return n_documents * path_strength / (n_documents + path_strength)

    weight = effective_sample_size(F.col("size"))
    weighted_value = weight * F.col("total") / F.col("size")
    host_stats = path_stats.groupBy("host").agg(
        F.sum(weight).alias("votes"), F.sum(weighted_value).alias("voted")
    )
    total_weight = F.col("votes") - weight + host_strength
    host_prior = (F.col("voted") - weighted_value + host_strength * mean) / total_weight
    site = F.struct(
        "size",
        "total",
        host_prior.alias("host_prior"),
        effective_sample_size(total_weight).alias("strength"),
    )
    return join_dimension(path_stats, host_stats, ["host"]).select(
        "host", "path", site.alias("site")
    )
