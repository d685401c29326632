"""Scoring summaries: argmax labels, soft vote, confusion matrices, accuracy, loss curves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandline.functions.arrays import argmax


def vote(members: Column) -> Column:
    """Unweighted mean of the probability vectors of an array of members (see ``network.score``); NULL without members."""
    vectors = F.transform(members, lambda m: m["probability"])
    zeros = F.transform(F.element_at(vectors, 1), lambda _: F.lit(0.0))
    total = F.aggregate(vectors, zeros, lambda acc, p: F.zip_with(acc, p, lambda a, b: a + b))
    return F.when(F.size(members) > 0, F.transform(total, lambda v: v / F.size(members)))


def soft_vote(predictions: DataFrame) -> DataFrame:
    """Mean of the members' probability vectors per ``id``, and its argmax, from one row per member.

    A group holds one vector per member, so its size is bounded by the ensemble size, not by the data.
    """
    members = predictions.groupBy("id").agg(F.collect_list(F.struct("probability")).alias("members"))
    return members.select("id", vote(F.col("members")).alias("probability")).withColumn("prediction", argmax(F.col("probability")))


def confusion_matrix(labelled: DataFrame, model_ids: list[int] | None = None, classes: int = 10) -> DataFrame:
    """Counts per true and predicted label, every cell of the grid included; per model with ``model_ids``."""
    cells = [F.explode(F.sequence(F.lit(0), F.lit(classes - 1))).alias(c) for c in ("label", "prediction")]
    keys = [] if model_ids is None else ["model_id"]
    grid = labelled.sparkSession.createDataFrame([(m,) for m in model_ids or [0]], "model_id int")
    for cell in cells:
        grid = grid.select("*", cell)
    counts = labelled.groupBy(*keys, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, [*keys, "label", "prediction"], "left").select(
        *keys, "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def accuracy(labelled: DataFrame, keys: tuple[str, ...] = ("model_id",)) -> DataFrame:
    """Share of rows whose prediction equals the label, per key."""
    return labelled.groupBy(*keys).agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy")
    )


def learning_curve(log: DataFrame) -> DataFrame:
    """Loss per model, series and epoch, with each series' length, minimum and maximum.

    Rows equal in model and epoch count once; NULL and NaN values are left out.
    """
    distinct = log.dropDuplicates(["model_id", "epoch"])
    long = distinct.select(
        "model_id",
        "epoch",
        F.explode(
            F.array(
                F.struct(F.lit("loss").alias("series"), F.col("loss").alias("value")),
                F.struct(F.lit("val_loss").alias("series"), F.col("val_loss").alias("value")),
            )
        ).alias("s"),
    ).select("model_id", F.col("s.series").alias("series"), "epoch", F.col("s.value").alias("value"))
    present = long.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    series = Window.partitionBy("model_id", "series")
    return present.select(
        "model_id",
        "series",
        "epoch",
        "value",
        F.count(F.lit(1)).over(series).alias("n_epochs"),
        F.min("value").over(series).alias("min_value"),
        F.max("value").over(series).alias("max_value"),
    )
