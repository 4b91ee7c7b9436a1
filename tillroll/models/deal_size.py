"""Impute missing and misspelt deal sizes from each line's sales amount."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    right,
    trim,
    when,
)

from tillroll.sources.workspace import checkpoint
from tillroll.store.cleaning import cast_columns

DEAL_SIZES = ["Small", "Medium", "Large"]


def prepare_priced_lines(raw_lines: DataFrame) -> DataFrame:
    """Return lines with a parseable amount, flagging the holdout set with ``held_out``.

    Order numbers ending in 0 or 5 are held out, so no order is split between training and holdout.
    """
    held_out = coalesce(right(trim("ordernumber"), lit(1)).isin("0", "5"), lit(False))
    return (
        cast_columns(raw_lines, "sales")
        .dropna(subset="sales")
        .select(
            "ordernumber",
            "orderlinenumber",
            "sales",
            "dealsize",
            held_out.alias("held_out"),
        )
    )


def fit(lines: DataFrame) -> PipelineModel | None:
    """Fit a deal size classifier, or return None if there are no labelled training lines.

    Deal sizes are ranges of the amount, which a shallow tree learns despite wrong labels and typos.
    """
    label = array_position(lit(DEAL_SIZES), col("dealsize")) - 1
    training_set = checkpoint(
        lines.filter(col("dealsize").isin(DEAL_SIZES) & ~col("held_out")).select(
            "sales", label.alias("label")
        )
    )
    if training_set.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=["sales"], outputCol="features")
    tree = DecisionTreeClassifier(maxDepth=3, maxBins=256, seed=0)
    return Pipeline(stages=[assembler, tree]).fit(training_set)


def fill_deal_sizes(lines: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted`` and ``filled_dealsize``, which keeps the original size if it is valid."""
    if model is None:
        scored = lines.withColumn("prediction", lit(None))
    else:
        scored = model.transform(lines)
    predicted = get(lit(DEAL_SIZES), col("prediction").cast("int"))
    filled = when(col("dealsize").isin(DEAL_SIZES), col("dealsize")).otherwise(
        predicted
    )
    return scored.select(
        *lines.columns, predicted.alias("predicted"), filled.alias("filled_dealsize")
    )
