"""What a training monitor remembers of each run, so that new log entries never make it read old ones."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# The processor runs in tasks with this module's code, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT = "run_id long, last_step long, last_loss double, last_eval_step long, last_eval_loss double, overfit_alert boolean"
ENTRY_KEY, ENTRY = "step long, kind string", "ts long, metric double"
SUMMARY = "last_step long, loss_step long, steps array<long>, train array<double>, eval array<double>"


def _known(x) -> float | None:
    return None if x is None or math.isnan(x) else float(x)


def _weight(ts: int, metric) -> tuple[int, bool, float]:
    """Orders entries of one step: the latest counts, then the greatest metric; a missing one is the least."""
    return ts, _known(metric) is not None, _known(metric) or 0.0


class RunMonitor(StatefulProcessor):
    """Keeps, per run, the entry that counts for each step and kind, and its evaluations in order of step.

    An entry is looked up by its key alone. The evaluations, a few hundred at most, stand together, since an alert
    depends on neighbours among them. Input rows are ``run_id, step, kind, ts, metric`` with ``ts`` in microseconds.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._entries = handle.getMapState("entries", ENTRY_KEY, ENTRY)
        self._summary = handle.getValueState("summary", SUMMARY)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        newest: dict[tuple[int, str], tuple] = {}
        for batch in rows:
            for step, kind, ts, metric in batch[["step", "kind", "ts", "metric"]].itertuples(index=False, name=None):
                newest[step, kind] = max(newest.get((step, kind), _weight(ts, None)), _weight(ts, metric))
        last_step, loss_step, *columns = self._summary.get() or (None, None, [], [], [])
        evals = {int(step): (_known(train), _known(ev)) for step, train, ev in zip(*columns)}
        for (step, kind), found in newest.items():
            if kind == "train":
                last_step = step if last_step is None else max(last_step, step)
            held = self._entry(step, kind)
            if held is not None and held >= found:
                continue
            metric = found[2] if found[1] else None
            self._entries.updateValue((step, kind), (found[0], metric))
            if kind == "eval":
                evals[step] = (self._metric(step, "train"), metric)
            elif kind == "train":
                if step in evals:
                    evals[step] = (metric, evals[step][1])
                if metric is not None:
                    loss_step = step if loss_step is None else max(loss_step, step)
                elif step == loss_step:
                    # The run's last loss was withdrawn, so the one before it is looked for.
                    loss_step = max((k[0] for k, v in self._entries.iterator() if k[1] == "train" and _known(v[1]) is not None), default=None)
        steps = sorted(evals)
        self._summary.update((last_step, loss_step, steps, [evals[s][0] for s in steps], [evals[s][1] for s in steps]))
        points = [evals[s] for s in steps if None not in evals[s]]
        alert = any(b[1] - a[1] > 0 and b[0] - a[0] < 0 for a, b in pairwise(points))
        eval_step = max((s for s in steps if evals[s][1] is not None), default=None)
        row = (key[0], last_step, None if loss_step is None else self._metric(loss_step, "train"), eval_step,
               None if eval_step is None else evals[eval_step][1], alert)
        names = [c.split()[0] for c in OUTPUT.split(", ")]
        yield pd.DataFrame([row], columns=names).astype({"last_step": "Int64", "last_eval_step": "Int64", "last_loss": float, "last_eval_loss": float})

    def _entry(self, step: int, kind: str) -> tuple[int, bool, float] | None:
        return _weight(*self._entries.getValue((step, kind))) if self._entries.containsKey((step, kind)) else None

    def _metric(self, step: int, kind: str) -> float | None:
        held = self._entry(step, kind)
        return held[2] if held and held[1] else None

    def close(self) -> None:
        pass
