"""Exchange clustering: assign units to classes so that class bigrams predict best.

Starting from classes by frequency, every unit in turn moves to the class that raises the
likelihood of the observed unit bigrams most, until a sweep moves few. The input is a matrix
of bounded size, so this runs in memory; it gives the classes that all words start from.
"""

from __future__ import annotations

import numpy as np


def _information(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1.0))


def exchange_classes(bigrams: np.ndarray, n_classes: int, fixed: int, sweeps: int = 8) -> np.ndarray:
    """The class of every unit. ``bigrams[a, b]`` counts unit b after unit a.

    Unit ``fixed`` (the end of a text) keeps class 0 for itself.
    """
    bigrams = bigrams.astype(np.float64)
    totals = bigrams.sum(0) + bigrams.sum(1)
    order = [int(u) for u in np.argsort(-totals, kind="stable") if u != fixed and totals[u] > 0]
    classes = np.ones(len(bigrams), np.int64)
    classes[order] = np.arange(len(order)) % (n_classes - 1) + 1
    classes[fixed] = 0
    member = np.zeros((len(bigrams), n_classes))
    member[np.arange(len(bigrams)), classes] = 1.0
    after, before = bigrams @ member, bigrams.T @ member  # unit to class, class to unit
    joint = member.T @ after
    every = np.arange(n_classes)
    for _ in range(sweeps):
        moved = 0
        for unit in order:
            old, own = classes[unit], bigrams[unit, unit]
            right, left = after[unit].copy(), before[unit].copy()
            right[old] -= own  # neighbours other than the unit itself
            left[old] -= own
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= own
            # Every class keeps its links with the unit, wherever that goes.
            rows, columns = joint.sum(1) + left, joint.sum(0) + right
            n_right, n_left = right.sum() + own, left.sum() + own
            diagonal = np.diag(joint)
            gain = (
                (_information(joint + right) - _information(joint)).sum(1)
                + (_information(joint.T + left) - _information(joint.T)).sum(1)
                - (_information(diagonal + right) - _information(diagonal))
                - (_information(diagonal + left) - _information(diagonal))
                + _information(diagonal + right + left + own) - _information(diagonal)
                - (_information(rows + n_right) - _information(rows))
                - (_information(columns + n_left) - _information(columns))
            )
            gain[0] = -np.inf
            new = int(every[np.argmax(gain)])
            if gain[new] <= gain[old] + 1e-9:
                new = old
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += own
            if new != old:
                moved += 1
                classes[unit] = new
                after[:, old] -= bigrams[:, unit]
                after[:, new] += bigrams[:, unit]
                before[:, old] -= bigrams[unit]
                before[:, new] += bigrams[unit]
        if moved <= len(order) // 200:
            break
    return classes
