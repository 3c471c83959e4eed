"""Elastic-net logistic regression on sparse samples with ``label``, ``positions`` and ``values``.

The objective is the mean log loss plus ``penalty * (l1_ratio * sum(|w * s|) + (1 - l1_ratio) / 2 *
sum((w * s) ** 2))``, where ``s`` is a feature's sample standard deviation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwood.errors import EmptyTrainingSetError
from foldwood.functions.vectors import sparse_vector
from foldwood.operators import joins
from foldwood.operators.ordering import RowOrder
from foldwood.operators.pipelines import (
    INTERCEPT_POSITION,
    get_training_loss,
    with_class_count,
)
from foldwood.runtime import cached, checkpoint, map_concurrently

REG_PARAM = 0.3
L1_RATIO = 0.8
MAX_ITERATIONS = 10
CONVERGENCE_MAX_ITERATIONS = 1_000
TOLERANCE = 1e-9

# Each iteration runs a Spark job, so first coalesce partitions with fewer stored values than this.
VALUES_PER_PARTITION = 1_000_000

_BYTES_PER_SLOT = 32


class FeatureIndexMap:
    """Maps observed feature positions, however sparse, to contiguous indices 0, 1, 2, ...

    The mapping is a ``table`` of ``(position, slot)``. It is broadcast if it is small enough, and
    otherwise joined to the exploded sample entries.
    """

    def __init__(self, positions: DataFrame, n_positions: int):
        spark = positions.sparkSession
        self.size = n_positions
        self._sorted = None
        if n_positions * _BYTES_PER_SLOT <= joins.BROADCAST_BYTES:
            sorted_pos = np.sort(positions.toArrow()["position"].to_numpy())
            slots = np.arange(n_positions, dtype=np.int32)
            self._sorted = spark.sparkContext.broadcast(sorted_pos)
            self.table = spark.createDataFrame(
                pa.table({"position": sorted_pos, "slot": slots})
            )
        else:
            numbered = RowOrder(positions, ["position"]).numbered()
            self.table = checkpoint(
                numbered.selectExpr("position", "int(row_position) AS slot")
            )

    def with_vectors(self, samples: DataFrame) -> DataFrame:
        """Add a sparse ``features`` vector indexed by slot, dropping unmapped positions."""
        # MLlib rejects zero-length vectors, which label-only samples would produce.
        size = max(self.size, 1)
        if self._sorted is not None:
            vector = sparse_vector(
                size, F.col("positions"), F.col("values"), self._sorted
            )
            return samples.withColumn("features", vector)
        samples = checkpoint(
            samples.withColumn("_sample", F.monotonically_increasing_id())
        )
        entry = F.inline(F.arrays_zip("positions", "values")).alias("position", "value")
        entries = samples.select("_sample", entry)
        agg_expr = F.sort_array(F.collect_list(F.struct("slot", "value"))).alias(
            "_entries"
        )
        mapped = (
            joins.lookup_join(entries, self.table, ["position"])
            .groupBy("_sample")
            .agg(agg_expr)
        )
        active = F.coalesce("_entries", F.array())
        joined = samples.join(mapped, "_sample", "left")
        return joined.withColumn(
            "features", sparse_vector(size, active.slot, active.value)
        )


@dataclass(frozen=True)
class SparseModel:
    """A fitted model and its index map, ``slots``, for the feature positions seen in training."""

    model: LogisticRegressionModel
    slots: FeatureIndexMap
    n_samples: int

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one coefficient row per position (-1 for the intercept), with fit statistics."""
        weights = self.model.coefficients.toArray()[: self.slots.size]
        by_slot = pa.table(
            {
                "slot": np.arange(-1, len(weights), dtype=np.int32),
                "coefficient": np.r_[self.model.intercept, weights],
            }
        )
        joined = spark.createDataFrame(by_slot).join(self.slots.table, "slot", "left")
        position = F.coalesce("position", F.lit(INTERCEPT_POSITION)).alias("position")
        return joined.select(position, "coefficient").withColumns(
            {
                "penalty": F.lit(self.model.getRegParam()),
                "n_samples": F.lit(self.n_samples).cast("bigint"),
                "n_selected": F.lit(int(np.count_nonzero(weights))),
                "objective": F.lit(get_training_loss(self.model)),
            }
        )

    def score(self, samples: DataFrame) -> DataFrame:
        """Add ``probability`` of label 1 and ``prediction``, treating unseen features as 0."""
        probability = vector_to_array(F.col("probability"))[1]
        return self.model.transform(self.slots.with_vectors(samples)).select(
            *samples.columns,
            probability.alias("probability"),
            (probability > 0.5).cast("int").alias("prediction"),
        )


def fit_elastic_nets(
    samples: DataFrame,
    penalties: Sequence[float] = (REG_PARAM,),
    l1_ratio: float = L1_RATIO,
    max_iterations: int = MAX_ITERATIONS,
) -> list[SparseModel]:
    """Fit one model per penalty concurrently. ``samples`` is read twice."""
    all_positions = F.explode(F.array_prepend("positions", INTERCEPT_POSITION)).alias(
        "position"
    )
    occurrences = checkpoint(samples.select(all_positions).groupBy("position").count())
    totals = occurrences.agg(F.count("*"), F.max("count"), F.sum("count"))
    n_terms, n_samples, n_values = totals.first()
    if n_terms == 0:
        raise EmptyTrainingSetError()
    index_map = FeatureIndexMap(
        occurrences.select("position").filter("position >= 0"), n_terms - 1
    )
    coalesced = samples.coalesce(n_values // VALUES_PER_PARTITION + 1)
    train_df = with_class_count(
        index_map.with_vectors(coalesced).select("label", "features")
    )

    def fit(penalty: float) -> SparseModel:
        classifier = LogisticRegression(
            family="binomial",
            regParam=penalty,
            elasticNetParam=l1_ratio,
            maxIter=max_iterations,
            tol=TOLERANCE,
        )
        return SparseModel(classifier.fit(train_df), index_map, n_samples)

    with cached(train_df):
        return map_concurrently(samples.sparkSession, fit, penalties)
