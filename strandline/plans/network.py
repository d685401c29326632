"""Network jobs over the stored digit records, network weights and training logs.

Scoring jobs use the four stored networks; training jobs fit new networks on
the digit features with the distributed gradient passes of
:mod:`strandline.operators.network`.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.functions import activations as act
from strandline.functions.arrays import argmax, one_hot, softmax
from strandline.functions.losses import summed_loss
from strandline.functions.network_math import Activation, Loss
from strandline.operators import evaluation as ev
from strandline.operators import sampling
from strandline.operators import network as nw
from strandline.operators.estimators import DenseNetwork, DenseNetworkModel
from strandline.plans import digits
from strandline.session import read_table, scratch_path

BAGGED_ALPHA = 0.3
BAGGED_EPOCHS = 30


def weight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored network weights, one row per unit; repeated rows count once."""
    return read_table(spark, tables_dir, "network_weights").dropDuplicates(["model_id", "layer", "unit"])


def stored_networks(spark: SparkSession, tables_dir: str) -> dict[int, nw.Network]:
    return nw.load_networks(read_table(spark, tables_dir, "network_weights"))


# ------------------------------------------------------------ array functions


def activate(spark: SparkSession, tables_dir: str, activation: str = "swish") -> DataFrame:
    rows = weight_rows(spark, tables_dir)
    return rows.select("model_id", "layer", "unit", act.apply_to_array(F.col("weights"), activation).alias("activated"))


def softmax_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = weight_rows(spark, tables_dir)
    return rows.select("model_id", "layer", "unit", softmax(F.col("weights")).alias("probability"))


def slopes(spark: SparkSession, tables_dir: str, activation: str = "sigmoid", delta: float = 0.001) -> DataFrame:
    rows = weight_rows(spark, tables_dir)
    return rows.select("model_id", "layer", "unit", act.slopes_of_array(F.col("weights"), activation, delta).alias("slope"))


# ------------------------------------------------------------ stored networks


def dense_projection(spark: SparkSession, tables_dir: str, model_id: int = 1) -> DataFrame:
    networks = stored_networks(spark, tables_dir)
    return nw.dense_projection(digits.features(spark, tables_dir), networks[model_id], layer=1)


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nw.predict(digits.features(spark, tables_dir), stored_networks(spark, tables_dir))


def scored_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, label, members`` of every digit image: its label and the outputs of all stored networks."""
    return nw.score(digits.features(spark, tables_dir), stored_networks(spark, tables_dir), keep=("label",))


def _voted(scored: DataFrame, *keep: str) -> DataFrame:
    voted = scored.select("id", *keep, ev.vote(F.col("members")).alias("probability"))
    return voted.withColumn("prediction", argmax(F.col("probability")))


def _with_vote(members: Column) -> Column:
    """The members and their vote as one more, with ``model_id`` 0."""
    return F.concat(members, F.array(F.struct(F.lit(0).alias("model_id"), ev.vote(members).alias("probability"))))


def soft_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _voted(scored_digits(spark, tables_dir))


def predicted_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first index of the largest probability, per stored network and image."""
    outputs = scored_digits(spark, tables_dir).select("id", "label", F.inline("members"))
    return outputs.select("model_id", "id", "label", argmax(F.col("probability")).alias("prediction"))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.confusion_matrix(predicted_labels(spark, tables_dir), sorted(stored_networks(spark, tables_dir)))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored network, plus ``model_id`` 0 for their soft vote."""
    outputs = scored_digits(spark, tables_dir).select("label", F.inline(_with_vote(F.col("members"))))
    return ev.accuracy(outputs.withColumn("prediction", argmax(F.col("probability"))))


def ensemble_scoring_fixed_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.confusion_matrix(_voted(scored_digits(spark, tables_dir), "label"))


def prediction_loss(spark: SparkSession, tables_dir: str, loss: str = "categorical_crossentropy", model_id: int = 1) -> DataFrame:
    networks = stored_networks(spark, tables_dir)
    outputs = nw.predict(digits.features(spark, tables_dir), {model_id: networks[model_id]}, keep=("label",))
    return outputs.select("id", summed_loss(F.col("probability"), one_hot(F.col("label")), loss).alias("loss"))


def mean_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    outputs = scored_digits(spark, tables_dir).select("label", F.inline("members"))
    loss = summed_loss(F.col("probability"), one_hot(F.col("label")), "categorical_crossentropy")
    return outputs.groupBy("model_id").agg(F.avg(loss).alias("mean_loss"))


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.learning_curve(read_table(spark, tables_dir, "training_log"))


# ------------------------------------------------------------ training


def gradient_step(spark: SparkSession, tables_dir: str, model_id: int = 1, alpha: float = 0.3) -> DataFrame:
    """One full-batch update of a stored network on all digit images."""
    network = stored_networks(spark, tables_dir)[model_id]
    data = nw.training_table(digits.features(spark, tables_dir).withColumn("target", one_hot(F.col("label"))), member=model_id)
    result = nw.gradient_pass(data, {model_id: network}, "categorical_crossentropy")[model_id]
    loss_before = result.train_loss / result.train_weight
    updated = network.with_vector(network.vector() - alpha * result.gradient / result.train_weight)
    rows = nw.network_rows(spark, {model_id: updated})
    return rows.select("model_id", "layer", "unit", "bias", "weights", F.lit(loss_before).alias("loss_before"))


def split_training_table(spark: SparkSession, tables_dir: str, ratio: float = 0.8, seed: int = 42) -> DataFrame:
    """Train rows of the split for training and test rows for evaluation, for any number of networks."""
    rows = digits.features(spark, tables_dir, seed, digits.train_test_split(spark, tables_dir, ratio, seed))
    return rows.select(
        F.lit(nw.EVERY_NETWORK).alias("member"),
        "id",
        "features",
        one_hot(F.col("label")).alias("target"),
        F.lit(1.0).alias("weight"),
        (F.col("split") == "train").alias("train"),
    )


def fit_network(
    spark: SparkSession,
    tables_dir: str,
    epochs: int = 30,
    alpha: float = 0.3,
    seed: int = 42,
    start_from: str | None = None,
    save_to: str | None = None,
) -> DataFrame:
    """Train the preset network full-batch, save its weights and print where they are.

    With ``start_from``, the place of saved weights, training goes on from them.
    """
    network = nw.load_networks(spark.read.parquet(start_from))[1] if start_from else None
    trainer = nw.DenseNetworkTrainer(seed=seed, alpha=alpha, network=network)
    trainer.fit(split_training_table(spark, tables_dir, seed=seed), epochs, save_to)
    print(f"Fitted network: {trainer.saved_path}")
    return trainer.history_frame(spark)


def train_networks(
    spark: SparkSession,
    tables_dir: str,
    networks: dict[int, nw.Network],
    epochs: int = 30,
    alpha: float = 0.1,
    loss: Loss = "categorical_crossentropy",
    first_epoch: int = 1,
    save_to: str | None = None,
) -> DataFrame:
    """Train networks side by side on the digit images: ``model_id, epoch, loss, val_loss``.

    All networks learn from the same stored rows in the same passes.  The trained ones are saved and
    their place is printed.
    """
    data = nw.TrainingBlocks(split_training_table(spark, tables_dir), "digits")
    trained, history = nw.fit_full_batch(data, networks, epochs, alpha, loss)
    data.unpersist()
    print(f"Trained networks: {nw.save_networks(spark, trained, save_to)}")
    rows = [
        (m, first_epoch + e, history.loss[m][e], history.val_loss[m][e]) for m in sorted(trained) for e in range(epochs)
    ]
    return spark.createDataFrame(rows, "model_id int, epoch int, loss double, val_loss double")


def continue_network_training(
    spark: SparkSession, tables_dir: str, epochs: int = 30, start_from: str | None = None, first_epoch: int = 1, save_to: str | None = None
) -> DataFrame:
    """Train the stored networks, or those saved at ``start_from``, further."""
    networks = nw.load_networks(spark.read.parquet(start_from)) if start_from else stored_networks(spark, tables_dir)
    return train_networks(spark, tables_dir, networks, epochs, first_epoch=first_epoch, save_to=save_to)


def focal_loss(p: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Cross-entropy that counts outputs less the surer they are."""
    return -y * (1 - p) ** 2 * np.log(p + 0.01)


def train_with_own_functions(
    spark: SparkSession,
    tables_dir: str,
    activation: Activation = np.arctan,
    loss: Loss = focal_loss,
    epochs: int = 30,
    save_to: str | None = None,
) -> DataFrame:
    """Train the stored networks with the caller's hidden activation and loss, given as NumPy functions."""
    networks = {
        m: nw.Network([*[(w, b, activation) for w, b, _ in net.layers[:-1]], net.layers[-1]])
        for m, net in stored_networks(spark, tables_dir).items()
    }
    return train_networks(spark, tables_dir, networks, epochs, loss=loss, save_to=save_to)


def fit_network_minibatch(
    spark: SparkSession,
    tables_dir: str,
    epochs: int = 3,
    batch_size: int = 32,
    alpha: float = 0.3,
    seed: int = 42,
    save_to: str | None = None,
) -> DataFrame:
    """Train the preset network with one update per shuffled batch, save its weights and print where they are."""
    data = split_training_table(spark, tables_dir, seed=seed)
    train = data.filter(F.col("train"))
    batches = sampling.shuffled_batches(train.select("id"), batch_size, epochs, seed)
    batched = train.join(batches, "id").unionByName(
        data.filter(~F.col("train")).select(*data.columns, F.lit(None).cast("int").alias("epoch"), F.lit(None).cast("int").alias("batch"))
    )
    network = nw.Network.initial(nw.PRESET_INPUTS, nw.PRESET_LAYERS, seed)
    network, history = nw.fit_minibatch(batched, network, epochs, alpha)
    print(f"Fitted network: {nw.save_networks(spark, {1: network}, save_to)}")
    return spark.createDataFrame(history, "epoch int, loss double, val_loss double")


#: Steps of a small network for a curve over two features.
CURVE_STEPS = [20, "tanh", 10, "tanh", 1, "linear"]


def predict_held_out(rows: DataFrame, steps: list[int | str] | None = None, epochs: int = 200, alpha: float = 0.05, save_to: str | None = None) -> DataFrame:
    """Learn real-valued targets from the train rows, save the model, and predict the test rows with the loaded copy.

    ``rows`` holds ``id, features, target, split``.  Returns ``id, target, prediction`` of the test rows; the model's
    place is printed, and the loss of every epoch is saved with it.
    """
    network = DenseNetwork(steps=steps or CURVE_STEPS, loss="squared", batchSize=16, maxIter=epochs, stepSize=alpha, labelCol="target")
    path = save_to or scratch_path(rows.sparkSession, "regression")
    network.fit(rows.filter("split = 'train'")).save(path)
    print(f"Fitted network: {path}")
    return DenseNetworkModel.load(path).transform(rows.filter("split = 'test'")).select("id", "target", "prediction")


def train_bagged_members(
    spark: SparkSession, tables_dir: str, bags: DataFrame, epochs: int = BAGGED_EPOCHS, alpha: float = BAGGED_ALPHA, seed: int = 42
) -> dict[int, nw.Network]:
    """One preset network per bag, all trained in the same passes.

    Each row's loss is weighted by its draw count and divided by its bag's total
    weight; member ``b`` starts from initial weights drawn with seed ``seed + b``.
    An image drawn into several bags is expanded once.
    """
    draw = F.struct(F.col("bag_id").alias("member"), F.col("weight").cast("double").alias("weight"))
    drawn = digits.features(spark, tables_dir, seed, bags.groupBy("id").agg(F.collect_list(draw).alias("draws")))
    rows = drawn.select("features", one_hot(F.col("label")).alias("target"), F.lit(True).alias("train"), F.inline("draws"))
    data = nw.TrainingBlocks(rows, "bagged")
    members = [r.bag_id for r in bags.select("bag_id").distinct().collect()]
    networks = {int(b): nw.Network.initial(nw.PRESET_INPUTS, nw.PRESET_LAYERS, seed + int(b)) for b in members}
    fitted, _ = nw.fit_full_batch(data, networks, epochs, alpha)
    data.unpersist()
    return fitted


def fit_bagged_ensemble(spark: SparkSession, tables_dir: str, bag_count: int = 4, seed: int = 42) -> DataFrame:
    bags = digits.bootstrap_bags(spark, tables_dir, bag_count=bag_count, seed=seed)
    members = train_bagged_members(spark, tables_dir, bags, seed=seed)
    return nw.network_rows(spark, members).drop("activation")


def out_of_bag_evaluation(
    spark: SparkSession, tables_dir: str, bag_count: int = 4, seed: int = 42, save_to: str | None = None
) -> DataFrame:
    """Train a bagged ensemble and judge it on the training rows that its bags left out.

    One row per member and one, with ``model_id`` 0, for the vote of just those members that did not
    learn from a row.  The members are saved and their place is printed.
    """
    bags = digits.bootstrap_bags(spark, tables_dir, bag_count=bag_count, seed=seed).cache()
    members = train_bagged_members(spark, tables_dir, bags, seed=seed)
    print(f"Member networks: {nw.save_networks(spark, members, save_to)}")
    drawn = bags.groupBy("id").agg(F.collect_set("bag_id").alias("drawn"))
    rows = digits.training_rows(spark, tables_dir, seed=seed).join(drawn, "id", "left")
    scored = nw.score(digits.features(spark, tables_dir, seed, rows), members, keep=("label", "drawn"))
    unseen = F.filter("members", lambda m: ~F.array_contains(F.coalesce("drawn", F.array().cast("array<int>")), m["model_id"]))
    judges = scored.select("label", unseen.alias("judges")).filter(F.size("judges") > 0)
    outputs = judges.select("label", F.inline(_with_vote(F.col("judges"))))
    right = (argmax(F.col("probability")) == F.col("label")).cast("double")
    found = outputs.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_rows"), F.avg(right).alias("accuracy"))
    models = spark.range(bag_count + 1).select(F.col("id").cast("int").alias("model_id"))
    return models.join(found, "model_id", "left").select("model_id", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "accuracy")


def bagged_ensemble_evaluation(
    spark: SparkSession,
    tables_dir: str,
    rows: int = 5000,
    networks: int = 4,
    bag_size: int = 0,
    ratio: float = 0.8,
    epochs: int = BAGGED_EPOCHS,
    seed: int = 42,
    output_path: str | None = None,
    save_to: str | None = None,
) -> DataFrame:
    """The whole bagging job: sample, split, bag, train one network per bag, soft-vote the test rows.

    The member networks are written as a weight table to ``save_to``, the confusion matrix over the
    test rows to ``output_path`` (fresh folders below the checkpoint folder by default).  Prints the
    accuracy and the place of the members, and returns the confusion matrix as written.
    """
    if not 0 < ratio < 1:
        raise ValueError("train ratio must lie in (0, 1)")
    if rows <= 0 or networks <= 0 or epochs <= 0 or bag_size < 0:
        raise ValueError("rows, networks and epochs must be positive")
    sample = digits.sample_instances(spark, tables_dir, rows, seed).cache()
    split = sampling.train_test_split(sample, ratio, seed).cache()
    train = split.filter(F.col("split") == "train").select("id", "label")
    bags = sampling.bootstrap_bags(train, networks, bag_size or split.count(), seed).cache()
    members = train_bagged_members(spark, tables_dir, bags, epochs=epochs, seed=seed)
    print(f"Member networks: {nw.save_networks(spark, members, save_to)}")
    test = digits.features(spark, tables_dir, seed, split.filter(F.col("split") == "test").select("id"))
    output_path = output_path or scratch_path(spark, "bagged-confusion")
    labelled = _voted(nw.score(test, members, keep=("label",)), "label")
    ev.confusion_matrix(labelled).write.mode("errorifexists").parquet(output_path)
    matrix = spark.read.parquet(output_path)
    hits = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0))
    print(f"Test accuracy: {matrix.agg(F.try_divide(hits, F.sum('n'))).first()[0]}")
    for table in (bags, split, sample):
        table.unpersist()
    return matrix


# The tuned digit network: hidden layers, epochs and learning rate.
TUNED_LAYERS = [(64, "tanh"), (10, "softmax")]
TUNED_EPOCHS = 40
TUNED_ALPHA = 1.0


def digit_network_training(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Train the tuned network on the 0.9 / 0.05 / 0.05 slices; loss history and test accuracy."""
    slices = digits.train_validation_test_split(spark, tables_dir, seed)
    table = digits.features(spark, tables_dir, seed, slices).withColumn("target", one_hot(F.col("label")))
    data = nw.TrainingBlocks(
        table.filter(F.col("split") != "test").select(
            F.lit(1).alias("member"), "features", "target", F.lit(1.0).alias("weight"), (F.col("split") == "train").alias("train")
        ),
        "digit-tuned",
    )
    trainer = nw.DenseNetworkTrainer(layers=TUNED_LAYERS, seed=seed, alpha=TUNED_ALPHA)
    trainer.fit(data, TUNED_EPOCHS)
    data.unpersist()
    outputs = nw.predict(table.filter(F.col("split") == "test"), {1: trainer.network}, keep=("label",))
    labelled = outputs.withColumn("prediction", argmax(F.col("probability")))
    test_accuracy = ev.accuracy(labelled).first()["accuracy"]
    return trainer.history_frame(spark).withColumn("test_accuracy", F.lit(test_accuracy))
