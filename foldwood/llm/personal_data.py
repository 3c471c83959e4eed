"""PII detection and redaction in a single map-only pass using column expressions.

Strict rules detect unambiguous PII. Broader patterns generate additional, overlapping candidate
spans. Gradient-boosted trees score each candidate on its format and context, and a threshold
calibrated per PII kind selects those to redact. The fitted trees are compiled to a SQL expression,
so inference runs entirely in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwood.functions.expressions import hash_to_uniform
from foldwood.llm.columns import bind, make_temp_column_name
from foldwood.llm.personal_data_candidates import (
    CANDIDATE_PATTERNS,
    RULES,
    find_rule_spans,
    find_candidate_spans,
)
from foldwood.llm.spans import max_preceding_end, replace_spans
from foldwood.runtime import checkpoint

CALIBRATION_FRACTION = 0.3


@dataclass(frozen=True)
class SpanModel:
    """A SQL expression for the ensemble's margin on ``span.features``, with per-kind thresholds.

    Kinds that did not reach the target precision have no threshold and are never selected.
    """

    margin_sql: str
    thresholds: dict[str, float]


def fit_span_model(
    annotated_df: DataFrame,
    target_precision: float = 0.97,
    sample_spans: int = 50_000,
    n_trees: int = 12,
    max_depth: int = 5,
    seed: int = 0,
) -> SpanModel:
    """Fit a span classifier on ``text`` fully annotated with ``spans`` as ``(kind, start, end)``.

    A candidate is labelled positive if it exactly matches a ground-truth span. At most
    ``sample_spans`` candidates are sampled and split by text into training and calibration sets.
    Each kind gets the lowest positive threshold that reaches ``target_precision`` on the
    calibration set.
    """
    span = F.col("span")
    is_match = F.exists(
        "spans",
        lambda s: (s.kind == span.kind) & (s.start == span.start) & (s.end == span.end),
    )
    candidates_df = annotated_df.withColumn(
        "span", F.explode(find_candidate_spans(F.col("text")))
    )
    examples_df = candidates_df.select(
        "span",
        F.coalesce(is_match, F.lit(False)).cast("double").alias("label"),
        (hash_to_uniform(["text"], seed) < CALIBRATION_FRACTION).alias("held_out"),
    )
    sampled_df = checkpoint(
        examples_df.orderBy(F.xxhash64(*examples_df.columns)).limit(sample_spans)
    )

    train_df = sampled_df.filter("NOT held_out").withColumn(
        "features", array_to_vector(span.features)
    )
    if train_df.isEmpty():
        return SpanModel("0D", {})
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.4, seed=seed
    )
    gbt_model = classifier.fit(train_df)
    trees = zip(gbt_model.trees, gbt_model.treeWeights)
    margin_sql = " + ".join(
        _tree_to_sql(tree._java_obj.rootNode(), weight) for tree, weight in trees
    )
    return SpanModel(
        margin_sql,
        _calibrate_thresholds(
            sampled_df.filter("held_out"), margin_sql, target_precision
        ),
    )


def detect_pii(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Add a ``personal_data`` column of ``(kind, start, end)`` spans with code point offsets.

    Spans are sorted by start, then kind. They include all validated ``RULES`` matches and any
    model-selected candidates not contained in an earlier span. Null or empty texts have no spans.
    Each row is scanned in full and independently, including duplicates.
    """
    return _with_spans(docs, model, text_col, "personal_data")


def redact_pii(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Replace each span found by ``detect_pii`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans use the first span's placeholder. All rows are retained; null texts and texts
    without PII are unchanged.
    """
    spans_col = make_temp_column_name()
    redacted = replace_spans(
        F.col(text_col), F.col(spans_col), lambda s: F.printf(F.lit("[%S]"), s.kind)
    )
    return (
        _with_spans(docs, model, text_col, spans_col)
        .withColumn(text_col, redacted)
        .drop(spans_col)
    )


def _with_spans(
    docs: DataFrame, model: SpanModel, text_col: str, output_col: str
) -> DataFrame:
    candidates_col = make_temp_column_name()
    cases = "".join(
        f"WHEN '{kind}' THEN {threshold!r}D "
        for kind, threshold in model.thresholds.items()
    )
    predicate_sql = (
        f"{model.margin_sql} >= CASE span.kind {cases}END" if cases else "false"
    )
    selected = F.expr(f"filter({candidates_col}, span -> {predicate_sql})")
    kinds = F.array(*map(F.lit, [*RULES, *CANDIDATE_PATTERNS]))

    def add_sort_key(span: Column) -> Column:
        kind_rank = F.array_position(kinds, span.kind).alias("place")
        return F.struct(
            *_fields(span, "start"), kind_rank, *_fields(span, "kind", "end")
        )

    def null_if_nested_candidate(span: Column, preceding_end: Column) -> Column:
        output_span = F.struct(*_fields(span, "kind", "start", "end"))
        return F.when(span.kind.isin(*RULES) | (span.end > preceding_end), output_span)

    all_spans = F.concat(
        *(
            F.transform(span_array, add_sort_key)
            for span_array in (find_rule_spans(F.col(text_col)), selected)
        )
    )
    spans = bind(
        F.sort_array(all_spans),
        lambda s: F.zip_with(s, max_preceding_end(s), null_if_nested_candidate),
    )
    candidates_df = docs.withColumn(
        candidates_col, find_candidate_spans(F.col(text_col))
    )
    return candidates_df.withColumn(output_col, F.array_compact(spans)).drop(
        candidates_col
    )


def _fields(span: Column, *names: str) -> list[Column]:
    return [span[name].alias(name) for name in names]


def _calibrate_thresholds(
    calibration_df: DataFrame, margin_sql: str, target_precision: float
) -> dict[str, float]:
    """Return the lowest positive margin threshold that meets the target precision for each kind."""
    scored_df = calibration_df.selectExpr(
        "span.kind", "label", f"{margin_sql} AS margin"
    )
    cumulative_precision = F.avg("label").over(
        Window.partitionBy("kind").orderBy(F.desc("margin"))
    )
    evaluated_df = scored_df.filter("margin > 0").withColumn(
        "is_precise", cumulative_precision >= target_precision
    )
    return dict(
        evaluated_df.filter("is_precise").groupBy("kind").agg(F.min("margin")).collect()
    )


def _tree_to_sql(node, weight: float) -> str:
    """Compile a weighted regression tree to SQL. Takes a JVM node, as PySpark has no wrapper."""
    if node.numDescendants() == 0:
        return f"{weight * node.prediction()!r}D"
    left_sql = _tree_to_sql(node.leftChild(), weight)
    right_sql = _tree_to_sql(node.rightChild(), weight)
    split = node.split()
    return f"IF(span.features[{split.featureIndex()}] <= {split.threshold()!r}D, {left_sql}, {right_sql})"
