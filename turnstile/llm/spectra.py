"""Eigendecompositions of scatter matrices that grow by one row at a time.

A spectrum is kept for each of several lanes at once, so that one call of NumPy serves them all: ``n``
rows with their ``sums``, and the eigenvalues (ascending) and eigenvectors (in columns) of their
scatter about the mean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = np.finfo(np.float64).eps
STEPS = 40
# Relative change at which a root counts as found; the error then is about the square of it.
CLOSE = 1e-8


@dataclass
class Spectra:
    n: np.ndarray  # lanes
    sums: np.ndarray  # lanes, dimensions
    values: np.ndarray  # lanes, dimensions
    vectors: np.ndarray  # lanes, dimensions, dimensions

    @staticmethod
    def empty(lanes: int, dimensions: int) -> Spectra:
        shape = (lanes, dimensions)
        return Spectra(np.zeros(lanes), np.zeros(shape), np.zeros(shape), np.tile(np.eye(dimensions), (lanes, 1, 1)))

    def part(self, lanes: slice) -> Spectra:
        return Spectra(self.n[lanes], self.sums[lanes], self.values[lanes], self.vectors[lanes])

    def add_rows(self, rows: np.ndarray) -> None:
        """Add one row to each of the first ``len(rows)`` lanes."""
        own = self.part(slice(len(rows)))
        n = own.n[:, None]
        away = np.where(n > 0, (rows - own.sums / np.maximum(n, 1)) * np.sqrt(n / (n + 1)), 0)
        own.values[:], own.vectors[:] = updated(own.values, own.vectors, away)
        own.sums += rows
        own.n += 1

    def to_bytes(self) -> list[bytes]:
        return [np.concatenate([[n], s, v, u.ravel()]).tobytes() for n, s, v, u in zip(self.n, self.sums, self.values, self.vectors, strict=True)]

    @staticmethod
    def from_bytes(states: list[bytes], dimensions: int) -> Spectra:
        flat = np.array([np.frombuffer(s, np.float64) for s in states])
        d = dimensions
        return Spectra(flat[:, 0], flat[:, 1 : d + 1], flat[:, d + 1 : 2 * d + 1], flat[:, 2 * d + 1 :].reshape(-1, d, d))

    def combined(self) -> Spectra:
        """One spectrum of the rows of all lanes: half the lanes take in the others, again and again."""
        left = self
        while len(left.n) > 1:
            half = len(left.n) // 2
            a, b, rest = left.part(slice(half)), left.part(slice(half, 2 * half)), left.part(slice(2 * half, None))
            both = np.maximum(a.n + b.n, 1)[:, None]
            apart = a.sums / np.maximum(a.n, 1)[:, None] - b.sums / np.maximum(b.n, 1)[:, None]
            values, vectors = updated(a.values, a.vectors, apart * np.sqrt(a.n * b.n)[:, None] / np.sqrt(both))
            for k in range(b.values.shape[1]):
                values, vectors = updated(values, vectors, b.vectors[:, :, k] * np.sqrt(np.maximum(b.values[:, k], 0))[:, None])
            merged = Spectra(a.n + b.n, a.sums + b.sums, values, vectors)
            left = Spectra(*(np.concatenate([getattr(merged, f), getattr(rest, f)]) for f in ("n", "sums", "values", "vectors")))
        return left


def updated(values: np.ndarray, vectors: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of each lane's matrix after adding ``x`` times itself transposed.

    In the basis of the old eigenvectors the matrix is diagonal plus ``z`` times itself transposed. Its
    eigenvalues are the roots of the secular equation ``1 + sum(z**2 / (values - root)) = 0``, one
    after each old eigenvalue. Deflation comes first: an eigenvalue with a ``z`` of nothing stays as
    it is, and of equal eigenvalues all but one are given such a ``z`` by turning their vectors.
    """
    z = (x[:, None, :] @ vectors)[:, 0]
    scale = np.maximum(np.abs(values).max(axis=1), (z * z).sum(axis=1))[:, None] + 1e-300
    close = np.diff(values, axis=1) <= 8 * EPS * scale
    if close.any():
        vectors = vectors.copy()
        for k in np.flatnonzero(close.any(axis=0)):
            length = np.hypot(z[:, k], z[:, k + 1])
            turn = close[:, k] & (length > 0)
            cos = np.where(turn, z[:, k + 1] / np.where(turn, length, 1), 1.0)
            sin = np.where(turn, z[:, k] / np.where(turn, length, 1), 0.0)
            low, high = vectors[:, :, k].copy(), vectors[:, :, k + 1].copy()
            vectors[:, :, k] = cos[:, None] * low - sin[:, None] * high
            vectors[:, :, k + 1] = sin[:, None] * low + cos[:, None] * high
            z[:, k], z[:, k + 1] = np.where(turn, 0.0, z[:, k]), np.where(turn, length, z[:, k + 1])
    live = np.abs(z) > 4 * EPS * np.sqrt(scale)
    if not live.any():
        return values, vectors
    z = np.where(live, z, 0.0)
    origin, shift = _roots(values, z * z, live)
    parts = np.where(live, values, np.inf)[:, None, :] - origin[:, :, None] - shift[:, :, None]
    turned = z[:, None, :] / np.where(parts == 0, EPS * scale[:, None], parts)
    turned /= np.sqrt((turned * turned).sum(axis=2, keepdims=True)) + 1e-300
    still = ~live
    turned[still] = 0
    lane, place = np.nonzero(still)
    turned[lane, place, place] = 1
    values = np.where(live, origin + shift, values)
    vectors = vectors @ turned.transpose(0, 2, 1)
    order = np.argsort(values, axis=1, kind="stable")
    if (np.diff(order, axis=1) < 0).any():
        values = np.take_along_axis(values, order, axis=1)
        vectors = np.take_along_axis(vectors, order[:, None, :], axis=2)
    return values, vectors


def _roots(values: np.ndarray, weights: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The root after each live eigenvalue, as the nearer pole and the distance from it.

    Each step replaces the terms below and above the root by one pole each, with the same sum and
    slope, and solves that for the next estimate, which is kept within the bounds known so far.
    """
    d = values.shape[1]
    poles = np.where(live, values, np.inf)
    after = np.minimum.accumulate(np.concatenate([poles[:, 1:], np.full((len(poles), 1), np.inf)], axis=1)[:, ::-1], axis=1)[:, ::-1]
    last = ~np.isfinite(after)
    width = np.where(last, weights.sum(axis=1, keepdims=True), after - values)
    below = np.tri(d)
    above = 1 - below
    apart = poles[:, None, :] - values[:, :, None]
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        middle = 1 + (weights[:, None, :] / (apart - width[:, :, None] / 2)).sum(axis=2)
        right = (middle < 0) & ~last
        origin = np.where(right, after, values)
        apart = poles[:, None, :] - origin[:, :, None]
        low = np.where(right, -width / 2, np.where(last & (middle < 0), width / 2, 0.0))
        high = np.where(right, 0.0, np.where(last & (middle < 0), width * (1 + 4 * EPS), width / 2))
        one, two = np.where(right, -width, 0.0), np.where(right, 0.0, width)
        shift = (low + high) / 2
        parts, terms = np.empty_like(apart), np.empty_like(apart)
        for _ in range(STEPS):
            np.subtract(apart, shift[:, :, None], out=parts)
            np.divide(weights[:, None, :], parts, out=terms)
            f_low, f_high = np.vecdot(terms, below), np.vecdot(terms, above)
            slopes = np.divide(terms, parts, out=terms)
            s_low, s_high = np.vecdot(slopes, below), np.vecdot(slopes, above)
            f = 1 + f_low + f_high
            low, high = np.where(f < 0, shift, low), np.where(f < 0, high, shift)
            to_one, to_two = one - shift, two - shift
            pole_one, pole_two = s_low * to_one**2, np.where(last, 0, s_high * to_two**2)
            flat = 1 + f_low - s_low * to_one + np.where(last, 0, f_high - s_high * to_two)
            b = flat * (one + two) + pole_one + pole_two
            c = flat * one * two + pole_one * two + pole_two * one
            root = np.sqrt(np.maximum(b * b - 4 * flat * c, 0))
            found = np.where(last, one + pole_one / flat, np.where(b > 0, 2 * c / (b + root), (b - root) / (2 * flat)))
            found = np.clip(found, low, high)
            found = np.where((found > one) & (found < np.where(last, np.inf, two)), found, (low + high) / 2)
            done = ~live | (np.abs(found - shift) <= CLOSE * np.abs(found))
            shift = found
            if done.all():
                break
    return origin, np.where(live, shift, 0.0)
