"""Classification metrics, computed from counts pre-aggregated per group."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.numbers import ratio_or_zero
from ordermill.operators.ranking import with_counts_below


@dataclass(frozen=True)
class ClassificationMetrics:
    """Metrics for a DataFrame whose ``truth`` and ``predicted`` columns contain labels from ``classes``."""

    truth: str
    predicted: str
    classes: Sequence[int]

    def confusion_matrix(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Return each group's confusion matrix, including empty cells, with each cell's share of its true class."""
        cells_sql = ", ".join(
            f"struct({t} AS _true, {p} AS _guess)"
            for t in self.classes
            for p in self.classes
        )
        grid = self._counts(df, group_cols).selectExpr(
            "*", f"inline(array({cells_sql}))"
        )
        cell_counts = grid.groupBy(*group_cols, "_true", "_guess").agg(
            F.expr(
                f"sum(if({self.truth} = _true AND {self.predicted} = _guess, n, 0)) AS n"
            ),
            F.expr(f"sum(if({self.truth} = _true, n, 0)) AS support"),
        )
        shares = cell_counts.select(
            *group_cols,
            "_true",
            "_guess",
            "n",
            ratio_or_zero("n", "support").alias("share_of_true"),
        )
        return shares.withColumnsRenamed(
            {"_true": self.truth, "_guess": self.predicted}
        )

    def class_report(
        self, df: DataFrame, group_cols: Sequence[str], weight: str = "1"
    ) -> DataFrame:
        """Return one row per group and class with per-class and group-level metrics. Division by zero yields 0.

        Macro F1 averages over the classes in the group's true or predicted labels. Rows are weighted by ``weight``.
        """
        is_actual = f"{self.truth} = _class"
        is_predicted = f"{self.predicted} = _class"
        prediction_counts_sql = ", ".join(
            f"sum(if({is_actual} AND {self.predicted} = {label}, n, 0))"
            for label in self.classes
        )
        class_stats = (
            self._counts(df, group_cols, weight)
            .withColumn("_class", F.explode(F.lit(list(self.classes))))
            .groupBy(*group_cols, "_class")
            .agg(
                F.expr(f"sum(if({is_actual}, n, 0)) AS support"),
                F.expr(f"sum(if({is_predicted}, n, 0)) AS guessed"),
                F.expr(f"sum(if({is_actual} AND {is_predicted}, n, 0)) AS hits"),
                F.expr(f"array({prediction_counts_sql}) AS predicted_as"),
            )
            .withColumn(
                "class_f1",
                ratio_or_zero(F.expr("2 * hits"), F.expr("support + guessed")),
            )
        )
        over_group = f"OVER (PARTITION BY {', '.join(group_cols)})"
        return class_stats.select(
            *group_cols,
            F.col("_class").alias(self.truth),
            "support",
            "predicted_as",
            ratio_or_zero("hits", "guessed").alias("class_precision"),
            ratio_or_zero("hits", "support").alias("class_recall"),
            "class_f1",
            ratio_or_zero(F.expr("support - hits"), "support").alias("error_rate"),
            F.expr(f"sum(hits) {over_group} / sum(support) {over_group} AS accuracy"),
            F.expr(
                f"avg(if(support + guessed > 0, class_f1, null)) {over_group} AS macro_f1"
            ),
            F.expr(
                f"sum(class_f1 * support) {over_group} / sum(support) {over_group} AS weighted_f1"
            ),
        )

    def overall(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Return the row count ``n``, accuracy, macro F1 and weighted F1 for each group."""
        metrics = (
            F.max(name).alias(name) for name in ("accuracy", "macro_f1", "weighted_f1")
        )
        return (
            self.class_report(df, group_cols)
            .groupBy(*group_cols)
            .agg(F.sum("support").alias("n"), *metrics)
        )

    def roc_auc(
        self, df: DataFrame, group_cols: Sequence[str], scores_col: str
    ) -> DataFrame:
        """Compute the exact one-vs-rest ROC AUC from an array column with one score per class.

        A positive outranks negatives with a lower score and ties with those at the same
        score, so counting rows per distinct score avoids pairwise comparisons.
        """
        class_scores = df.select(
            *group_cols,
            self.truth,
            F.posexplode(scores_col).alias("_index", "strength"),
        )
        counts = (
            class_scores.withColumn(
                "_class", F.get(F.lit(list(self.classes)), "_index")
            )
            .groupBy(*group_cols, "_class", "strength")
            .agg(
                F.expr(f"count_if({self.truth} = _class) AS positives"),
                F.expr(f"count_if({self.truth} != _class) AS negatives"),
            )
        )
        auc_df = (
            with_counts_below(
                counts, [*group_cols, "_class"], "strength", ["negatives"]
            )
            .groupBy(*group_cols, F.col("_class").alias(self.truth))
            .agg(
                F.expr("sum(positives) AS n_positive"),
                F.expr("sum(negatives) AS n_negative"),
                F.expr("sum(positives * (negatives_below + negatives / 2)) AS wins"),
            )
            .withColumn(
                "auc",
                F.expr("try_divide(wins, cast(n_positive AS double) * n_negative)"),
            )
        )
        group_window = Window.partitionBy(*group_cols)
        macro_auc = F.when(
            F.count("auc").over(group_window) == len(self.classes),
            F.avg("auc").over(group_window),
        )
        return auc_df.withColumn("macro_auc", macro_auc).drop("wins")

    def _counts(
        self, df: DataFrame, group_cols: Sequence[str], weight: str = "1"
    ) -> DataFrame:
        return df.groupBy(*group_cols, self.truth, self.predicted).agg(
            F.expr(f"sum({weight}) AS n")
        )


def argmax_class(scores_col: str, classes: Sequence[int]) -> Column:
    """Return the highest-scoring class from an array of per-class scores. Ties go to the first class."""
    position = f"cast(array_position({scores_col}, array_max({scores_col})) AS int)"
    return F.element_at(F.lit(list(classes)), F.expr(position))
