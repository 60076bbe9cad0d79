"""How much the forest's ranking of customers depends on each feature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.operators import ranking
from churnkit.operators.forest import score_with_forest
from churnkit.plans.forest_scoring import holdout_features, supplied_forest
from churnkit.schema import KEY
from churnkit.session import new_work_dir, reliable_checkpoint


def shuffled_values(rows: DataFrame, features, seed=42) -> DataFrame:
    """(feature, CustomerId, value): each feature's values dealt to other rows.

    Rows are ordered by a hash of seed, feature and key; each takes the value of the
    next one, and the last that of the first.
    """
    stacked = rows.select(KEY, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features])).alias("s")).select(KEY, "s.*")
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), "feature", F.col(KEY).cast("string")).cast("binary"))
    stacked = reliable_checkpoint(stacked.withColumn("digest", digest))
    place = F.struct("digest", KEY)
    ends = stacked.groupBy("feature").agg(F.max(place).alias("last"), F.min_by(F.struct("value"), place).alias("first"))
    backwards = ranking.in_order(stacked, "feature", F.desc("digest"), F.desc(KEY))
    dealt = ranking.with_previous(backwards, ["feature"], "value", "next")
    return dealt.join(F.broadcast(ends), "feature").select(  # a row for each feature
        "feature", KEY, F.when(place == F.col("last"), F.col("first.value")).otherwise(F.col("next")).alias("value"))


def permutation_importance(rows: DataFrame, forest, seed=42) -> DataFrame:
    """feature, evaluated, auc, shuffled_auc and importance, from CustomerId, actual
    and the features of the rows to evaluate."""
    features = forest.feature_names
    rows = reliable_checkpoint(rows.select(KEY, "actual", *features))
    changed = (shuffled_values(rows, features, seed).join(rows, KEY)
               .select("feature", "actual", *[F.when(F.col("feature") == f, F.col("value")).otherwise(F.col(f)).alias(f) for f in features]))
    after = ranking.auc(score_with_forest(changed, forest), ["feature"]).withColumnRenamed("auc", "shuffled_auc")
    before = ranking.auc(score_with_forest(rows, forest).withColumn("all", F.lit(1)), ["all"])
    whole = before.join(rows.agg(F.count("*").alias("evaluated"), F.lit(1).alias("all")), "all")
    return (after.withColumn("all", F.lit(1)).join(F.broadcast(whole), "all")  # a single row
            .select("feature", "evaluated", "auc", "shuffled_auc",
                    (F.round("auc", 9) - F.round("shuffled_auc", 9)).alias("importance")))


def permutation_importance_job(spark, data_dir, out_dir=None, seed=42):
    """Write how much of the supplied forest's AUC on the hold-out is lost when one
    feature at a time is shuffled. A feature that carries nothing has importance 0."""
    out_dir = out_dir or new_work_dir(spark, "permutation_importance_job")
    rows = holdout_features(spark, data_dir, seed).filter(F.col("actual").isNotNull())
    permutation_importance(rows, supplied_forest(spark, data_dir), seed).write.parquet(out_dir)
    return spark.read.parquet(out_dir)
