"""Encode numeric and categorical columns as feature vectors.

Categories are matched as exact strings, including the empty string. They are indexed by descending
frequency, with ties broken by code point order.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from foldwood.functions.expressions import all_of, array_literal
from foldwood.functions.vectors import sparse_vector
from foldwood.operators.joins import can_broadcast, lookup_join
from foldwood.operators.ordering import KeyRanges, with_running_totals
from foldwood.operators.prepare import is_complete
from foldwood.runtime import checkpoint, create_local_dataframe

# Up to this many terms, vectors are dense and category lookups are inlined in generated code.
# Above it, vectors are sparse and categories are stored in a lookup table.
DENSE_WIDTH = 128

SCORED = "scored"
UNSEEN = "unseen"
INCOMPLETE = "incomplete"


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a ``(feature, category, n, category_index)`` table for columns of any cardinality."""
    counts = checkpoint(_count_categories(df, columns))
    counts = counts.selectExpr("*", "-n AS _rarity", "1 AS _one")
    ranges = KeyRanges.over(counts, ["feature", "_rarity", "category"])
    return with_running_totals(counts, ["_one"], ["feature"], ranges).selectExpr(
        "feature", "category", "n", "int(_one_before) AS category_index"
    )


def apply_category_index(
    df: DataFrame, index: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return the lookup status in ``index`` and the one-hot position for each row and feature.

    The least frequent category is excluded from ``width`` and has a null ``hot_position``.
    """
    index = checkpoint(index.select("feature", "category", "category_index"))
    widths = dict(index.groupBy("feature").max("category_index").collect())
    width_map = F.create_map(
        *(F.lit(x) for name in columns for x in (name, widths.get(name, 0)))
    )
    unpivoted = df.unpivot(list(keys), list(columns), "feature", "category")
    status = F.when(F.isnull("category"), "missing").when(
        F.isnull("category_index"), UNSEEN
    )
    return lookup_join(unpivoted, index, ["feature", "category"], "left").select(
        *keys,
        "feature",
        status.otherwise("known").alias("status"),
        "category_index",
        width_map[F.col("feature")].alias("width"),
        F.nullif("category_index", width_map[F.col("feature")]).alias("hot_position"),
    )


def _count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted = df.unpivot([], list(columns), "feature", "category").filter(
        "category IS NOT NULL"
    )
    return unpivoted.groupBy("feature", "category").agg(F.count("*").alias("n"))


class _EncoderParams(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    dropLast = Param(
        Params._dummy(),
        "dropLast",
        "whether each feature's rarest category is all zeros rather than an indicator of its own",
        TypeConverters.toBoolean,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(dropLast=True)
        self._set(**params)


class FeatureEncoder(_EncoderParams, Estimator):
    """A pipeline stage that indexes, one-hot encodes and assembles ``inputCols``, in that order.

    String columns are treated as categorical. Unlike MLlib's three separate stages, it accepts an
    empty or a single category, and it flags rows that it cannot encode instead of failing.
    """

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        schema = dataset.schema
        string_cols = [
            c for c in self.getInputCols() if isinstance(schema[c].dataType, StringType)
        ]
        ranked = []
        if string_cols:
            counts = _count_categories(dataset, string_cols)
            ranked = (
                counts.orderBy(F.desc("n"), "category").limit(DENSE_WIDTH + 1).collect()
            )
        if len(ranked) <= DENSE_WIDTH:
            categories = {
                c: [r.category for r in ranked if r.feature == c] for c in string_cols
            }
            sizes = {name: len(values) for name, values in categories.items()}
            return self._copyValues(
                FeatureEncoderModel(sizes=sizes, categories=categories)
            )

        index = checkpoint(category_index(dataset, string_cols).drop("n"))
        sizes = dict.fromkeys(string_cols, 0) | dict(
            index.groupBy("feature").count().collect()
        )
        model = FeatureEncoderModel(sizes=sizes)
        model.index = index
        return self._copyValues(model)


class FeatureEncoderModel(_EncoderParams, Model):
    """A fitted encoder that adds ``features`` and ``status``, which is ``SCORED`` for valid rows.

    Other rows are ``INCOMPLETE`` if a feature is null, NaN or infinite, and ``UNSEEN`` otherwise.
    ``term`` and ``weighted_sum`` score ``indexed`` rows directly, without building vectors.
    """

    sizes = Param(
        Params._dummy(), "sizes", "each categorical column's number of categories"
    )
    categories = Param(
        Params._dummy(), "categories", "each one's values in order, if they are few"
    )
    # The ``category_index`` table, set when there are too many categories to store in a Param.
    index: DataFrame | None = None

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return sum(map(len, self.spans.values()))

    @property
    def spans(self) -> dict[str, range]:
        """The range of vector positions for each input column."""
        drop_last = self.getOrDefault(self.dropLast)
        cols = self.getInputCols()
        lengths = (
            max(self._sizes[c] - drop_last, 0) if c in self._sizes else 1 for c in cols
        )
        return {
            c: range(*span)
            for c, span in zip(cols, pairwise(accumulate(lengths, initial=0)))
        }

    @property
    def number_positions(self) -> dict[str, int]:
        """The vector position of each numeric column."""
        return {
            name: span.start
            for name, span in self.spans.items()
            if name not in self._sizes
        }

    def term_table(self, spark: SparkSession) -> DataFrame:
        """Map each vector ``position`` to a ``term`` such as ``age`` or ``sex=female``."""
        terms = [(position, name) for name, position in self.number_positions.items()]
        if self.index is None:
            for name, values in self.getOrDefault(self.categories).items():
                terms += zip(self.spans[name], (f"{name}={value}" for value in values))
        terms_df = create_local_dataframe(spark, terms, "position int, term string")
        for name in self._sizes if self.index is not None else ():
            span = self.spans[name]
            offset = F.col("category_index")
            categories_df = self.index.filter(
                (F.col("feature") == name) & (offset < len(span))
            )
            term = F.concat(F.lit(f"{name}="), "category")
            terms_df = terms_df.union(categories_df.select(span.start + offset, term))
        return terms_df

    def indexed(self, df: DataFrame) -> DataFrame:
        """Add a temporary index column per categorical feature, null if missing or unseen."""
        for name in self._sizes:
            index_col = self._index_column(name)
            if self.index is None:
                categories = self.getOrDefault(self.categories)[name]
                position = F.array_position(
                    array_literal(categories, "string"), F.col(name)
                )
                df = df.withColumn(index_col, F.nullifzero(position).cast("int") - 1)
                continue
            lookup = self.index.filter(F.col("feature") == name)
            lookup = lookup.select("category", "category_index").toDF(name, index_col)
            if df.isStreaming:
                df = df.join(
                    F.broadcast(lookup) if can_broadcast(lookup) else lookup,
                    name,
                    "left",
                )
            else:
                df = lookup_join(df, lookup, [name], "left")
        return df

    def status(self, indexed_df: DataFrame) -> Column:
        """Return an expression for the encoding status of each row in ``indexed_df``."""
        is_known = (F.isnotnull(self._index_column(name)) for name in self._sizes)
        return (
            F.when(
                ~is_complete(indexed_df, self.getInputCols(), finite=True), INCOMPLETE
            )
            .when(all_of(is_known), SCORED)
            .otherwise(UNSEEN)
        )

    def term(self, position: int) -> str:
        """Return the SQL expression for an indexed row's feature value at ``position``."""
        name, start = next(
            (c, span.start) for c, span in self.spans.items() if position in span
        )
        if name in self._sizes:
            return f"double({self._index_column(name)} <=> {position - start})"
        return f"coalesce(double(`{name}`), 0D)"

    def weighted_sum(self, weights: Column) -> Column:
        """Return an indexed row's dot product with ``weights``, reading one weight per column."""
        products = (
            F.coalesce(F.get(weights, position) * value, F.lit(0.0))
            for position, value in self._entries()
        )
        return reduce(operator.add, products)

    def sparse_row(self) -> tuple[Column, Column]:
        """Return an indexed row's per-column positions (null if there is no term) and values."""
        positions, values = zip(*self._entries())
        return F.array(*positions), F.array(*values)

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the parameters and the category table, if any."""
        return _EncoderWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for models saved with ``write``."""
        return _EncoderReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        width = self.width
        if width <= DENSE_WIDTH:
            terms = ", ".join(map(self.term, range(width)))
            vector = array_to_vector(F.expr(f"cast(array({terms}) AS array<double>)"))
        else:
            entries = (
                F.struct(p.alias("position"), v.alias("value"))
                for p, v in self._entries()
            )
            active = F.filter(
                F.array(*entries), lambda entry: entry["position"].isNotNull()
            )
            vector = sparse_vector(width, active["position"], active["value"])
        indexed_df = self.indexed(dataset)
        return indexed_df.select(
            *dataset.columns,
            self.status(indexed_df).alias("status"),
            vector.alias("features"),
        )

    @property
    def _sizes(self) -> dict[str, int]:
        return self.getOrDefault(self.sizes)

    def _index_column(self, name: str) -> str:
        return f"_index{self.getInputCols().index(name)}"

    def _entries(self) -> Iterator[tuple[Column, Column]]:
        """Yield ``(position, value)`` per input column; the position is null if it has no term."""
        for name, span in self.spans.items():
            if name in self._sizes:
                index = self._index_column(name)
                yield F.expr(
                    f"IF({index} < {len(span)}, {span.start} + {index}, NULL)"
                ), F.lit(1.0)
            else:
                yield F.lit(span.start), F.expr(self.term(span.start))


class _EncoderWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.instance.index is not None:
            self.instance.index.write.parquet(f"{path}/categories")


class _EncoderReader(DefaultParamsReader):
    def load(self, path: str) -> FeatureEncoderModel:
        model = super().load(path)
        if not model.isSet(model.categories):
            model.index = self.sparkSession.read.parquet(f"{path}/categories")
        return model
