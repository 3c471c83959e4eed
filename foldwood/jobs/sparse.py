"""Fit elastic-net models on LIBSVM files, skipping malformed lines and labels other than 0 or 1."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from foldwood.datasets import (
    parse_binary_samples,
    parse_sample_lines,
    filter_binary_samples,
)
from foldwood.operators.linear import elastic_net
from foldwood.runtime import cached, checkpoint
from foldwood.sources.text_files import (
    LINE_KEYS,
    LineSource,
    load_lines,
    load_unnumbered_lines,
)


def run_elastic_net(
    spark: SparkSession,
    source: LineSource,
    reg_params: Sequence[float] = (elastic_net.REG_PARAM,),
    l1_ratio: float = elastic_net.L1_RATIO,
    max_iterations: int = elastic_net.MAX_ITERATIONS,
) -> DataFrame:
    """Fit one model per regularisation parameter and return the coefficients and intercepts."""
    with cached(
        parse_binary_samples(load_unnumbered_lines(spark, source)).drop(*LINE_KEYS)
    ) as samples:
        models = elastic_net.fit_elastic_nets(
            samples, reg_params, l1_ratio, max_iterations
        )
    return reduce(
        DataFrame.unionByName, (model.coefficients(spark) for model in models)
    )


def run_sample_scoring(
    spark: SparkSession,
    source: LineSource,
    reg_param: float = elastic_net.REG_PARAM,
    l1_ratio: float = elastic_net.L1_RATIO,
) -> DataFrame:
    """Fit a model to convergence on all samples, then score each sample with it."""
    samples = checkpoint(
        filter_binary_samples(load_lines(spark, source, parse_sample_lines))
    )
    (model,) = elastic_net.fit_elastic_nets(
        samples, [reg_param], l1_ratio, elastic_net.CONVERGENCE_MAX_ITERATIONS
    )
    return model.score(samples).drop("positions", "values")
