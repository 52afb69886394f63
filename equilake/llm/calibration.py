"""From the bytes that a dictionary saves in each window of a text to a probability.

Savings above a threshold are summed, and divided by the window count to some power, the damping,
since a long text collects some by chance. The logarithm of that, in hundredths, is the evidence,
and a logistic curve makes it a probability.

Evidence is a whole number below 2,500, so the labelled texts of any corpus add up to a tally of
bounded size. The threshold, the damping and the curve are chosen from that tally.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_THRESHOLDS = np.array([1, 2, 3, 4], np.int16)
_DAMPINGS = np.array([0.0, 0.25, 0.5])
SETTINGS = list(product(_THRESHOLDS.tolist(), _DAMPINGS.tolist()))

_STEPS = 100

# How many texts there are for each place in ``SETTINGS``, evidence under that setting, and label.
TrialCounts = Counter[tuple[int, int, bool]]


class Calibration(NamedTuple):
    """One of the ``SETTINGS``, and the logistic curve for its evidence."""

    threshold: int
    damping: float
    slope: float
    intercept: float

    def probability(self, evidence: Column) -> Column:
        """The probability of the label, given a column of ``weigh_evidence`` results."""
        chosen = evidence[SETTINGS.index((self.threshold, self.damping))] / _STEPS
        return (1 + F.tanh((self.slope * chosen + self.intercept) / 2)) / 2


def compute_evidence(savings: np.ndarray) -> np.ndarray:
    """The evidence of one text's windows under each of the ``SETTINGS``."""
    excess = np.maximum(savings - _THRESHOLDS[:, None], 0).sum(axis=1)
    damped = excess[:, None] / (1 + len(savings) / 8) ** _DAMPINGS
    return np.rint(_STEPS * np.log1p(damped)).astype(np.int16).ravel()


def count_trials(trials: Iterable[tuple[np.ndarray, bool]]) -> TrialCounts:
    """The tally of some texts' evidence and labels."""
    return Counter(
        (setting, value, label)
        for evidence, label in trials
        for setting, value in enumerate(evidence.tolist())
    )


def count_trials_distributed(trials: DataFrame) -> TrialCounts:
    """``tally_trials`` for a table of any size, with ``evidence`` and a boolean ``label``."""
    spread = trials.select(F.posexplode("evidence").alias("setting", "value"), "label")
    counts = spread.groupBy(*spread.columns).count()
    return Counter({row[:3]: row["count"] for row in counts.collect()})


def _fit_logistic_curve(cells: np.ndarray) -> tuple[float, float, float]:
    """The loss, slope and intercept of a lightly regularised logistic regression."""
    evidence, label, count = cells.T
    inputs = np.stack([evidence / _STEPS, np.ones(len(cells))])
    weights = np.zeros(2)
    penalty = 0.01
    for _ in range(50):
        chance = (1 + np.tanh(weights @ inputs / 2)) / 2
        curvature = (
            inputs * count * chance * (1 - chance)
        ) @ inputs.T + penalty * np.eye(2)
        gradient = inputs @ (count * (chance - label)) + penalty * weights
        weights -= np.linalg.solve(curvature, gradient)
    loss = count @ np.logaddexp(0, np.where(label, -1, 1) * (weights @ inputs))
    return float(loss), *weights.tolist()


def calibrate(tally: TrialCounts) -> Calibration:
    """The setting and the curve that best explain the labels. Of equal ones the first wins."""
    fits = []
    for place, setting in enumerate(SETTINGS):
        cells = sorted(
            (*cell[1:], count) for cell, count in tally.items() if cell[0] == place
        )
        # One text without evidence counts against the label, which settles an empty tally.
        loss, *curve = _fit_logistic_curve(np.array([*cells, (0, False, 1)], float))
        fits.append((loss, Calibration(*setting, *curve)))
    return min(fits)[1]
