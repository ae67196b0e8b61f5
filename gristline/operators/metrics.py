"""Exact evaluation metrics, computed per group from DataFrames of labels and predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    zeroifnull,
)

from gristline.functions.columns import column, array_literal, ratio_or_zero
from gristline.operators.joins import skew_aware_join
from gristline.operators.ordering import with_running_totals
from gristline.operators.statistics import stable_stddev
from gristline.sources.storage import materialize

PROBABILITY_FLOOR = 1e-15


def accuracy(label: str, prediction: str = "prediction") -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return avg((column(label) == column(prediction)).cast("int"))


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Return the harmonic mean of precision and recall, or 0 if all counts are zero."""
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def binary_confusion_counts(label: str, prediction: str = "prediction") -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates for class 1, ignoring nulls."""
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return [
        count_if((column(label) == actual) & (column(prediction) == predicted)).alias(
            name
        )
        for name, (actual, predicted) in cells.items()
    ]


def precision_recall_f1() -> dict[str, Column]:
    """Return precision, recall and F1 from ``tp``, ``fp`` and ``fn``; 0 on a zero denominator."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": f1_score(tp, fp, fn),
    }


def weighted_binary_f1() -> Column:
    """Return support-weighted F1 from ``binary_confusion_counts``; null if all counts are zero."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    weighted_sum = (tp + fn) * f1_score(tp, fp, fn) + (tn + fp) * f1_score(tn, fn, fp)
    return try_divide(weighted_sum, tp + fp + fn + tn)


def confusion_rates(
    df: DataFrame, label: str, prediction: str, n_classes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix row, counts and error rates per group and ``class_index``."""
    cell_index = (
        (column(label) * n_classes + column(prediction)).cast("int").alias("cell")
    )
    cell_counts = df.groupBy(*by, cell_index).count().filter("cell IS NOT NULL")
    matrices = cell_counts.groupBy(*by).agg(
        map_from_entries(collect_list(struct("cell", "count"))).alias("matrix"),
        zeroifnull(F.sum("count")).alias("n"),
    )
    classes = sequence(lit(0), lit(n_classes - 1))
    class_index = col("class_index")

    def get_count(actual: Column, predicted: Column) -> Column:
        return coalesce(
            try_element_at("matrix", actual * n_classes + predicted), lit(0)
        )

    zero = lit(0).cast("bigint")
    tp = get_count(class_index, class_index)
    fp = (
        aggregate(
            classes, zero, lambda acc, actual: acc + get_count(actual, class_index)
        )
        - tp
    )
    fn = (
        aggregate(
            classes,
            zero,
            lambda acc, predicted: acc + get_count(class_index, predicted),
        )
        - tp
    )
    class_counts = matrices.withColumn("class_index", explode(classes)).select(
        *by,
        "class_index",
        transform(classes, lambda predicted: get_count(class_index, predicted)).alias(
            "predicted_counts"
        ),
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        (col("n") - tp - fp - fn).alias("tn"),
    )
    return class_counts.withColumns(
        {
            "fpr": ratio_or_zero(col("fp"), expr("fp + tn")),
            "fnr": ratio_or_zero(col("fn"), expr("fn + tp")),
        }
    )


def classification_report(
    df: DataFrame,
    label: str,
    prediction: str,
    class_names: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, macro/weighted averages and accuracy."""
    metrics = precision_recall_f1()
    per_class = confusion_rates(
        df, label, prediction, len(class_names), by
    ).withColumns(
        {
            **metrics,
            "entry": array_literal(class_names, "array<string>")[col("class_index")],
            "support": expr("tp + fn"),
        }
    )
    window = Window.partitionBy(*by)
    per_class = per_class.withColumn(
        "accuracy", try_divide(F.sum("tp").over(window), F.sum("support").over(window))
    )
    # Expand each class into three weighted rows: its own entry and one for each average.
    entries = expr("stack(3, entry, 1L, 'macro avg', 1L, 'weighted avg', support)")
    weighted = per_class.select(
        *by, *metrics, "support", "accuracy", entries.alias("entry", "weight")
    )
    weight = col("weight")
    return weighted.groupBy(*by, "entry").agg(
        *[
            ratio_or_zero(F.sum(weight * col(name)), F.sum(weight)).alias(name)
            for name in metrics
        ],
        F.sum("support").alias("support"),
        F.max("accuracy").alias("accuracy"),
    )


def count_labels_by_score(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct ``score``."""
    counts = df.groupBy(*by, column(score).alias("score")).agg(
        count_if(column(label) == 1).alias("positives"),
        count_if(column(label) == 0).alias("negatives"),
    )
    return materialize(counts)


def _with_cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    count_cols = {f"{name}_above": col(name) for name in ("positives", "negatives")}
    return with_running_totals(counts, [-col("score")], count_cols, by)


def _with_class_totals(
    df: DataFrame, counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    sums = [
        zeroifnull(F.sum(name)).alias(f"all_{name}")
        for name in ("positives", "negatives")
    ]
    if not by:
        global_totals = counts.agg(*sums).first().asDict()
        return df.withColumns(
            {name: lit(total) for name, total in global_totals.items()}
        )
    # A struct is never null and its null fields compare as equal, so the join key is null-safe.
    totals = materialize(counts.groupBy(struct(*by).alias("_group")).agg(*sums))
    return skew_aware_join(df.withColumn("_group", struct(*by)), totals, ["_group"])


def roc_curve(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute TP and FP counts and rates at every threshold from ``count_labels_by_score``."""
    curve = _with_class_totals(_with_cumulative_counts(counts, by), counts, by)
    tp = expr("positives_above + positives")
    fp = expr("negatives_above + negatives")
    return curve.select(
        *by,
        col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, col("all_positives")).alias("tpr"),
        try_divide(fp, col("all_negatives")).alias("fpr"),
    )


def ranking_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC (ties count as half) and log loss from ``count_labels_by_score``."""
    positives = col("positives").cast("double")
    negatives = col("negatives").cast("double")
    u_statistic = F.sum(negatives * (col("positives_above") + positives / 2))

    def negative_log(probability: Column) -> Column:
        return -log(greatest(probability, lit(PROBABILITY_FLOOR)))

    loss = positives * negative_log(col("score")) + negatives * negative_log(
        1 - col("score")
    )
    return (
        _with_cumulative_counts(counts, by)
        .groupBy(*by)
        .agg(
            F.sum(expr("positives + negatives")).alias("n"),
            F.sum("positives").alias("n_positive"),
            try_divide(u_statistic, F.sum(positives) * F.sum(negatives)).alias("auc"),
            try_divide(F.sum(loss), F.sum(positives + negatives)).alias("log_loss"),
        )
    )


def regression_metrics(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Compute MSE, RMSE, MAE and R squared, skipping rows with a null label or prediction."""
    actual = column(label)
    error = column(prediction) - column(label)
    mse = avg(error * error)
    return (
        df.filter(error.isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            mse.alias("mse"),
            sqrt(mse).alias("rmse"),
            avg(F.abs(error)).alias("mae"),
            (1 - try_divide(mse, stable_stddev(actual) ** 2)).alias("r2"),
        )
    )


def compute_slice_metrics(
    df: DataFrame, label: str, prediction: str, slices: Sequence[str]
) -> DataFrame:
    """Compute counts and F1 for class 1, ``overall`` and per slice (a boolean column each)."""
    actual = column(label) == 1
    predicted = column(prediction) == 1
    slice_filters = {"overall": lit(True), **{name: column(name) for name in slices}}
    summaries = [
        struct(
            lit(name).alias("slice_name"),
            count_if(in_slice).alias("n_rows"),
            count_if(in_slice & actual).alias("n_positive"),
            count_if(in_slice & actual & predicted).alias("tp"),
            count_if(in_slice & ~actual & predicted).alias("fp"),
        )
        for name, in_slice in slice_filters.items()
    ]
    counts = df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))
    return counts.withColumn(
        "f1", f1_score(col("tp"), col("fp"), expr("n_positive - tp"))
    )
