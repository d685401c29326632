"""Linear-model jobs on two-dimensional sector data generated from the digit record ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.operators import linear
from strandline.operators.images import plus_minus_to_binary
from strandline.plans import digits

# Epochs and learning rates of the batch-trained binary classifiers.
PERCEPTRON_EPOCHS = 1000
NEURON_EPOCHS, NEURON_ALPHA = 800, 0.001
SVM_EPOCHS, SVM_ALPHA = 100, 0.5
LOGISTIC_EPOCHS, LOGISTIC_ALPHA = 100, 2.0
# Epochs of each gradient-trained model in the side-by-side comparison.
COMPARISON_EPOCHS = 50


def binary_segments(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Two half-plane classes with ``y = 2 * label - 1`` in {-1, +1}."""
    points = digits.generate_segments(spark, tables_dir, classes=2, noise=0.0, seed=seed)
    return points.withColumn("y", (F.col("label") * 2 - 1).cast("double"))


def fit_perceptron(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = linear.fit_perceptron(binary_segments(spark, tables_dir), "y", PERCEPTRON_EPOCHS)
    return spark.createDataFrame(
        [(r["bias"], r["weights"], r["epochs_run"], r["training_errors"])],
        "bias double, weights array<double>, epochs_run int, training_errors bigint",
    )


def fit_linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = digits.generate_segments(spark, tables_dir, classes=4, noise=0.0)
    r = linear.fit_least_squares(points.withColumn("target", F.col("label").cast("double")), "target")
    return spark.createDataFrame([(r["bias"], r["weights"])], "bias double, weights array<double>")


_NEURON_SCHEMA = "bias double, weights array<double>, final_loss double, accuracy double"


def _neuron_frame(spark: SparkSession, r: dict) -> DataFrame:
    return spark.createDataFrame([(r["bias"], r["weights"], r["final_loss"], r["accuracy"])], _NEURON_SCHEMA)


def fit_neuron(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = linear.fit_neuron(binary_segments(spark, tables_dir), "y", "tanh", "mean_squared_error", NEURON_EPOCHS, NEURON_ALPHA)
    return _neuron_frame(spark, r)


def fit_linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = linear.fit_neuron(binary_segments(spark, tables_dir), "y", "linear", "hinge", SVM_EPOCHS, SVM_ALPHA)
    return _neuron_frame(spark, r)


def fit_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression on 0/1 targets made from the -1/+1 ones by ``(y + 1) / 2``."""
    points = binary_segments(spark, tables_dir).withColumn("binary", plus_minus_to_binary(F.col("y")))
    r = linear.fit_logistic(points, "binary", LOGISTIC_EPOCHS, LOGISTIC_ALPHA)
    return _neuron_frame(spark, r)


def linear_model_comparison(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The table behind a side-by-side plot of six small model types.

    Each model is fitted on sector points generated from the digit record ids
    and then scores every point: ``model, id, x1, x2, label, score,
    prediction``.  Binary models (perceptron, tanh neuron, linear SVM,
    logistic regression) see two half-plane classes; least squares and a small
    softmax network see four sectors.
    """
    from strandline.operators import network as nw

    binary = binary_segments(spark, tables_dir, seed).cache()
    four = digits.generate_segments(spark, tables_dir, classes=4, noise=0.0, seed=seed).cache()

    def scored(name: str, df: DataFrame, bias: float, weights: list[float], link: str) -> DataFrame:
        z = F.lit(bias) + F.lit(weights[0]) * F.col("features")[0] + F.lit(weights[1]) * F.col("features")[1]
        prediction = {
            "sign": F.when(z > 0, 1).otherwise(0),
            "probability": F.when(1 / (1 + F.exp(-z)) >= 0.5, 1).otherwise(0),
            "round": F.least(F.greatest(F.round(z), F.lit(0)), F.lit(3)).cast("int"),
        }[link]
        return df.select(
            F.lit(name).alias("model"), "id", F.col("features")[0].alias("x1"), F.col("features")[1].alias("x2"),
            "label", z.alias("score"), prediction.cast("int").alias("prediction"),
        )

    p = linear.fit_perceptron(binary, "y", PERCEPTRON_EPOCHS)
    n = linear.fit_neuron(binary, "y", "tanh", "mean_squared_error", COMPARISON_EPOCHS, 0.1)
    s = linear.fit_neuron(binary, "y", "linear", "hinge", COMPARISON_EPOCHS, SVM_ALPHA)
    lg = linear.fit_logistic(binary, "label", COMPARISON_EPOCHS, LOGISTIC_ALPHA)
    ls = linear.fit_least_squares(four.withColumn("target", F.col("label").cast("double")), "target")
    parts = [
        scored("perceptron", binary, p["bias"], p["weights"], "sign"),
        scored("neuron_tanh", binary, n["bias"], n["weights"], "sign"),
        scored("linear_svm", binary, s["bias"], s["weights"], "sign"),
        scored("logistic_regression", binary, lg["bias"], lg["weights"], "probability"),
        scored("least_squares", four, ls["bias"], ls["weights"], "round"),
    ]
    rows = four.select(
        F.lit(1).alias("member"), "features",
        F.transform(F.sequence(F.lit(0), F.lit(3)), lambda k: F.when(k == F.col("label"), 1.0).otherwise(0.0)).alias("target"),
        F.lit(1.0).alias("weight"), F.lit(True).alias("train"),
    )
    net = nw.Network.initial(2, [(16, "tanh"), (4, "softmax")], seed)
    fitted, _ = nw.fit_full_batch(rows, {1: net}, COMPARISON_EPOCHS, 1.0)
    probs = nw.predict(four, fitted, keep=("features", "label"))
    parts.append(
        probs.select(
            F.lit("network").alias("model"), "id", F.col("features")[0].alias("x1"), F.col("features")[1].alias("x2"),
            "label", F.array_max("probability").alias("score"),
            (F.array_position("probability", F.array_max("probability")) - 1).cast("int").alias("prediction"),
        )
    )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
