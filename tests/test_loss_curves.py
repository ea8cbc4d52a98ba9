"""Fitted loss curves against a fine search with numpy."""

import numpy as np
import pytest

from sftloom.operators.loss_curves import fit_loss_curves
from sftloom.plans import training


def least_error(steps, losses):
    """Smallest root of the mean squared error over a fine range of decays."""
    best = np.inf
    for decay in np.linspace(0.1, 2, 4001):
        x = (steps / steps.min()) ** -decay
        a = np.stack([np.ones_like(x), x], axis=1)
        free = np.linalg.lstsq(a, losses, rcond=None)[0]
        options = [free] if (free >= 0).all() else []
        options += [np.array([max(losses.mean(), 0), 0]), np.array([0, max(x @ losses / (x @ x), 0)])]
        best = min(best, *(np.sqrt(np.mean((a @ o - losses) ** 2)) for o in options))
    return best


def check(rows, points):
    assert {r.run_id for r in rows} == set(points)
    for r in rows:
        steps, losses = (np.array(x, float) for x in zip(*points[r.run_id]))
        assert (r.n_points, r.last_step) == (len(steps), steps.max())
        assert r.floor >= 0 and r.scale >= 0 and 0.1 <= r.decay <= 2
        assert r.rmse == pytest.approx(np.sqrt(np.mean((r.floor + r.scale * steps ** -r.decay - losses) ** 2)), rel=1e-6, abs=1e-12)
        assert r.rmse <= 1.01 * least_error(steps, losses) + 1e-6


def test_made_up_runs(spark):
    rng = np.random.default_rng(8)
    steps = range(10, 2000, 10)
    curves = {1: lambda s: 1.2 + 3 * s ** -0.5432, 2: lambda s: 0.7 + 9 * s ** -1.3 + rng.normal(0, 0.05), 3: lambda s: 2.0, 4: lambda s: 1 + s / 1000,
              5: lambda s: 4 * s ** -0.31 - 0.2, 6: lambda s: -1.0, 7: lambda s: 1e3 * s ** -2.0}
    points = {run: [(s, float(f(s))) for s in steps] for run, f in curves.items()}
    table = spark.createDataFrame([(run, s, y) for run, p in points.items() for s, y in p], "run_id long, step long, loss double")
    check(fit_loss_curves(table).collect(), points)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_logged_runs(spark, data_root, which):
    tables, points = f"{data_root}/{which}", {}
    runs = {r.run_id: r for r in spark.read.parquet(f"{tables}/runs.parquet").collect()}
    for r in training.resolve_restarted_log(spark, tables).where("kind = 'train' and step > 0").collect():
        if r.run_id in runs and r.loss is not None and np.isfinite(r.loss):
            points.setdefault(r.run_id, []).append((r.step, r.loss))
    rows = training.forecast_training_loss(spark, tables).collect()
    check(rows, {run: p for run, p in points.items() if len(p) >= 4})
    for r in rows:
        c = runs[r.run_id]
        assert r.epoch_steps == pytest.approx(c.n_train / (c.batch_size * c.grad_accum))
        assert r.forecast_loss == pytest.approx(r.floor + r.scale * r.epoch_steps ** -r.decay)
