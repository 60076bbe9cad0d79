"""Classification metrics as aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def numeric_label(label_col: str):
    """Class 1 for label text '1', class 0 for '0', NULL for anything else."""
    lab = F.col(label_col)
    return F.when(lab == F.lit("1"), 1).when(lab == F.lit("0"), 0).cast("int")


def confusion_matrix(df: DataFrame, actual="actual", predicted="predicted",
                     classes=(0, 1)) -> DataFrame:
    """Counts by (actual, predicted) over every class pair, empty cells as 0.

    Rows with a NULL actual class are left out. The class grid is a literal
    table of len(classes)^2 rows joined to the grouped counts.
    """
    spark = df.sparkSession
    counts = (df.filter(F.col(actual).isNotNull())
              .groupBy(actual, predicted).agg(F.count(F.lit(1)).alias("count")))
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes],
                                 f"{actual} int, {predicted} int")
    return (grid.join(F.broadcast(counts), [actual, predicted], "left")
            .select(actual, predicted,
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def accuracy(df: DataFrame, actual="actual", predicted="predicted") -> DataFrame:
    """test_rows, correct and their ratio over rows with a known actual class."""
    known = df.filter(F.col(actual).isNotNull())
    return known.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col(actual) == F.col(predicted)).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"),
                                          F.col("test_rows").cast("double")))


def with_accuracy(matrix: DataFrame, actual="actual", predicted="predicted") -> DataFrame:
    """Add the diagonal share of a confusion matrix to every cell row.

    The matrix has one row per class pair (a fixed, tiny table), so a
    whole-table window over it is bounded.
    """
    whole = Window.partitionBy()
    diag = F.sum(F.when(F.col(actual) == F.col(predicted), F.col("count"))
                 .otherwise(F.lit(0))).over(whole)
    total = F.sum("count").over(whole)
    return matrix.withColumn(
        "accuracy", F.try_divide(diag.cast("double"), total.cast("double")))


def calibration(df: DataFrame, probability="Probability", actual="actual", bins=10) -> DataFrame:
    """Per fixed-width probability bin: rows, mean predicted probability and
    observed share of class 1, over rows with a known actual class.

    Bin i holds probabilities in [i / bins, (i + 1) / bins); 1.0 falls in the
    last bin. A grouped aggregate with partial aggregation; no sort.
    """
    p = F.col(probability)
    b = F.least(F.floor(p * F.lit(bins)), F.lit(bins - 1)).cast("int")
    known = df.filter(F.col(actual).isNotNull())
    return known.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(p).alias("mean_probability"),
        F.avg(F.col(actual).cast("double")).alias("observed_rate"),
    ).select((F.col("bin") / F.lit(float(bins))).alias("bin_start"),
             ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_end"),
             "rows", "mean_probability", "observed_rate")
