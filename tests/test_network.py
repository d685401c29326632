"""Network scoring against a brute-force forward pass, gradients against finite differences."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from strandline.functions import network_math as nm
from strandline.operators import evaluation as ev
from strandline.plans import digits, network as plans
from strandline.plans.annotations import physical_plan


def _brute_forward(layers, x):
    """Plain loops, independent of the vectorised kernels."""
    a = list(x)
    for w, b, act in layers:
        z = [b[u] + sum(w[u][i] * a[i] for i in range(len(a))) for u in range(len(b))]
        if act == "softmax":
            m = max(z)
            e = [math.exp(v - m) for v in z]
            a = [v / sum(e) for v in e]
        elif act == "hard_tanh":
            a = [max(-1.0, min(1.0, v)) for v in z]
        elif act == "swish":
            a = [v / (1 + math.exp(-v)) for v in z]
        elif act == "tanh":
            a = [math.tanh(v) for v in z]
        else:
            raise AssertionError(act)
    return a


def test_confusion_matrix_has_every_cell(spark, sf001):
    cm = plans.confusion_matrix(spark, sf001).collect()
    assert len(cm) == 400
    total = digits.labelled_rows(spark, sf001).count()
    for m in (1, 2, 3, 4):
        assert sum(r.n for r in cm if r.model_id == m) == total


def test_learning_curve_drops_nan_and_repeats(spark):
    log = spark.createDataFrame(
        [(1, 1, 2.0, None), (1, 1, 2.0, None), (1, 2, 1.0, float("nan")), (1, 3, float("nan"), 0.5)],
        "model_id bigint, epoch int, loss double, val_loss double",
    )
    rows = {(r.series, r.epoch): r for r in ev.learning_curve(log).collect()}
    assert set(rows) == {("loss", 1), ("loss", 2), ("val_loss", 3)}
    assert rows[("loss", 1)].n_epochs == 2 and rows[("loss", 1)].min_value == 1.0


def test_scoring_jobs_match_plain_numpy(spark, odd):
    networks = plans.stored_networks(spark, odd)
    rows = digits.features(spark, odd).orderBy("id").collect()
    x, label = np.array([r.features for r in rows]), np.array([r.label for r in rows])
    outputs = {m: nm.predict(net.layers, x) for m, net in networks.items()}
    mean = np.mean(list(outputs.values()), axis=0)
    picked = {m: p.argmax(axis=1) for m, p in outputs.items()} | {0: mean.argmax(axis=1)}
    loss = {m: nm.loss_rows("categorical_crossentropy", p, np.eye(10)[label]) for m, p in outputs.items()}

    projected = {r.id: r.projection for r in plans.dense_projection(spark, odd).collect()}
    w, b, _ = networks[1].layers[0]
    assert np.allclose([projected[r.id] for r in rows], x @ w.T + b)
    voted = {r.id: (r.probability, r.prediction) for r in plans.soft_vote(spark, odd).collect()}
    assert np.allclose([voted[r.id][0] for r in rows], mean) and [voted[r.id][1] for r in rows] == picked[0].tolist()
    named = {(r.model_id, r.id): (r.label, r.prediction) for r in plans.predicted_labels(spark, odd).collect()}
    assert named == {(m, r.id): (r.label, picked[m][i]) for m in networks for i, r in enumerate(rows)}
    accuracy = {r.model_id: r.accuracy for r in plans.accuracy(spark, odd).collect()}
    assert accuracy == pytest.approx({m: (p == label).mean() for m, p in picked.items()})
    losses = {r.id: r.loss for r in plans.prediction_loss(spark, odd).collect()}
    assert np.allclose([losses[r.id] for r in rows], loss[1])
    means = {r.model_id: r.mean_loss for r in plans.mean_loss(spark, odd).collect()}
    assert means == pytest.approx({m: v.mean() for m, v in loss.items()})
    cells = {(r.label, r.prediction): r.n for r in plans.ensemble_scoring_fixed_weights(spark, odd).collect()}
    assert cells == {(t, p): ((label == t) & (picked[0] == p)).sum() for t in range(10) for p in range(10)}


def test_scoring_needs_one_pass_and_no_join(spark, sf001):
    plan = physical_plan(plans.accuracy(spark, sf001)).split("Initial Plan")[-1]
    assert "Join" not in plan and len(set(re.findall(r"MapInArrow \((\d+)\)", plan))) == 1


def _rows(history):
    return {(r.model_id, r.epoch): (r.loss, r.val_loss) for r in history.collect()}


def test_training_goes_on_from_saved_networks(spark, odd, tmp_path):
    whole = _rows(plans.continue_network_training(spark, odd, epochs=5))
    first = _rows(plans.continue_network_training(spark, odd, epochs=2, save_to=str(tmp_path / "saved")))
    rest = _rows(plans.continue_network_training(spark, odd, epochs=3, start_from=str(tmp_path / "saved"), first_epoch=3))
    assert whole.keys() == (first | rest).keys()
    assert np.allclose([whole[k] for k in sorted(whole)], [(first | rest)[k] for k in sorted(whole)])


def test_fit_network_goes_on_from_saved_weights(spark, odd, tmp_path):
    whole = [r.loss for r in plans.fit_network(spark, odd, epochs=4).collect()]
    first = [r.loss for r in plans.fit_network(spark, odd, epochs=2, save_to=str(tmp_path / "saved")).collect()]
    rest = [r.loss for r in plans.fit_network(spark, odd, epochs=2, start_from=str(tmp_path / "saved")).collect()]
    assert np.allclose(whole, first + rest)


def test_out_of_bag_rows_were_never_drawn(spark, odd):
    found = {r.model_id: r for r in plans.out_of_bag_evaluation(spark, odd).collect()}
    train = {r.id for r in digits.training_rows(spark, odd).collect()}
    drawn: dict[int, set] = {}
    for r in digits.bootstrap_bags(spark, odd).collect():
        drawn.setdefault(r.bag_id, set()).add(r.id)
    assert {m: r.n_rows for m, r in found.items() if m} == {m: len(train - ids) for m, ids in drawn.items()}
    assert found[0].n_rows == len(train - set.intersection(*drawn.values()))
    assert all(r.accuracy is None or 0 <= r.accuracy <= 1 for r in found.values())


def _batched_rows(spark, n=90, size=8, epochs=2):
    rng = np.random.default_rng(6)
    x, y = rng.normal(size=(n, 3)), np.eye(2)[rng.integers(0, 2, n)]
    orders = [rng.permutation(n) for _ in range(epochs)]
    rows = [(e + 1, k // size, x[i].tolist(), y[i].tolist(), 1.0, True) for e, order in enumerate(orders) for k, i in enumerate(order)]
    frame = spark.createDataFrame(rows, "epoch int, batch int, features array<double>, target array<double>, weight double, train boolean")
    return frame, x, y, [np.split(order, range(size, n, size)) for order in orders]
