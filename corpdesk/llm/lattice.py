"""Hashing of vectors by the cells of the E8 lattice, the densest packing of eight dimensions."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np


def _shortest() -> np.ndarray:
    """The 240 steps from a lattice point to its nearest others."""
    whole = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    halves = [np.array(signs) / 2 for signs in product((1, -1), repeat=8) if np.prod(signs) > 0]
    return np.array(whole + halves)


STEPS = _shortest()


def _even(points: np.ndarray) -> np.ndarray:
    """Nearest points with whole coordinates of even sum: where the sum is odd, the worst rounding goes the other way."""
    rounded = np.rint(points)
    odd = np.flatnonzero(rounded.sum(1) % 2)
    off = points[odd] - rounded[odd]
    worst = np.abs(off).argmax(1)
    rounded[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return rounded


def nearest_points(points: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: the better of the even whole points and the same shifted by a half."""
    whole, half = _even(points), _even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(1) < ((points - whole) ** 2).sum(1)
    return np.where(closer[:, None], half, whole)


def cells(projected: np.ndarray, probes: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each row's own cell, and of the ``probes`` neighbouring cells nearest to the row.

    Rows have a multiple of eight coordinates; each eight are decoded on their own, and a
    neighbouring cell differs by one shortest step in one of them.
    """
    n, width = projected.shape
    blocks = projected.reshape(n, width // 8, 8)
    own = nearest_points(blocks.reshape(-1, 8)).reshape(blocks.shape)
    factors = np.random.default_rng(1).integers(1, 1 << 62, (width // 8, 8), np.int64) | 1
    with np.errstate(over="ignore"):
        home = ((2 * own).astype(np.int64) * factors).sum((1, 2))
        steps = np.stack([(2 * STEPS).astype(np.int64) @ f for f in factors]).ravel()
        gain = np.einsum("nbi,ri->nbr", blocks - own, STEPS).reshape(n, -1)
        near = np.argpartition(-gain, probes - 1, axis=1)[:, :probes] if probes else np.zeros((n, 0), np.int64)
        return home, home[:, None] + steps[near]
