"""Exact inner product search over candidate lists shared by similar anchors (Abuzaid et al., 2019).

Anchors are clustered by direction. Every anchor lies within its cluster's angular radius of the
centroid, so its angle to a candidate is at least the candidate's angle to the centroid minus that
radius. This gives an upper bound on the scores of all anchors in the cluster. Candidates are sorted
by this bound once per cluster, and each anchor scans the list until the bound drops below its score
threshold, at which point the remaining candidates can safely be pruned.
"""

import math
from dataclasses import dataclass

import numpy as np

LOWEST, HIGHEST = -(2**63), 2**63 - 1

# Results do not depend on clustering quality, so a few iterations are enough.
_KMEANS_ROUNDS = 4

# Outliers beyond this angle go into a separate cluster so they do not inflate the core's radius.
_CORE_COSINE = math.cos(math.radians(25))

# Safety margin added to each bound's cosine, well above the floating-point error in the angles.
_TOLERANCE = 1e-5

# Initial and maximum number of candidates scanned per step. The stride doubles after each step.
_STRIDES = (128, 2048)


def cluster_by_direction(vectors: np.ndarray, cluster_size: int) -> np.ndarray:
    """Assign cluster ids using spherical k-means with about `cluster_size` vectors per centroid."""
    directions, _ = _directions(vectors)
    centroids = directions[::cluster_size].copy()
    for _ in range(_KMEANS_ROUNDS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (directions @ centroids.T).argmax(axis=1), directions)
        centroids, _ = _directions(sums)
    cosines = directions @ centroids.T
    return 2 * cosines.argmax(axis=1) + (cosines.max(axis=1) < _CORE_COSINE)


@dataclass(frozen=True)
class AnchorCluster:
    """Anchors that share a candidate list, with one row per anchor.

    Each anchor retrieves its top candidates in each score band, bounded by `lows` and `highs`.
    Candidates that match the anchor on any of its `keys` are excluded.
    """

    vectors: np.ndarray
    keys: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


@dataclass(frozen=True)
class Hits:
    """Each hit's anchor row, band, candidate row and score, plus the count of inner products."""

    anchors: np.ndarray
    bands: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    products: int


class CandidateIndex:
    """Index of integer vectors and keys, one row per candidate. Score ties go to the earlier row."""

    def __init__(self, vectors: np.ndarray, keys: np.ndarray) -> None:
        self._vectors, self._keys = vectors, keys
        self._directions, self._norms = _directions(vectors)

    def shared_list(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate rows and their upper bounds on score / anchor norm, highest bound first."""
        directions, _ = _directions(anchors)
        [centroid], _ = _directions(directions.sum(axis=0, keepdims=True))
        radius = _angles(directions, centroid).max()
        min_angles = np.maximum(_angles(self._directions, centroid) - radius, 0)
        bounds = self._norms * (np.cos(min_angles) + _TOLERANCE)
        order = np.argsort(-bounds, kind="stable")
        return order, bounds[order]

    def walk(self, cluster: AnchorCluster, k: int) -> Hits:
        """Return the top `k` candidates for each anchor and score band."""
        order, bounds = self.shared_list(cluster.vectors)
        _, norms = _directions(cluster.vectors)
        fits_float64 = norms.max() * self._norms.max() < 2**52
        top_k = _TopKHits(cluster, k)
        active = np.arange(len(norms))
        offset = 0
        stride = _STRIDES[0]
        num_products = 0
        while offset < len(order):
            min_scores = top_k.least_wanted()
            active = active[
                np.maximum(norms[active] * bounds[offset], LOWEST) >= min_scores[active]
            ]
            if not len(active):
                break
            rows = order[offset : offset + stride]
            scores = _inner_products(
                cluster.vectors[active], self._vectors[rows], fits_float64
            )
            max_scores = cluster.highs[active].max(axis=1, keepdims=True)
            anchor_idx, candidate_idx = np.nonzero(
                (scores >= min_scores[active, None]) & (scores <= max_scores)
            )
            keys_differ = (
                cluster.keys[active[anchor_idx]] != self._keys[rows[candidate_idx]]
            ).all(axis=1)
            anchor_idx = anchor_idx[keys_differ]
            candidate_idx = candidate_idx[keys_differ]
            top_k.offer(
                active[anchor_idx],
                rows[candidate_idx],
                scores[anchor_idx, candidate_idx],
            )
            offset = offset + stride
            stride = min(2 * stride, _STRIDES[1])
            num_products += scores.size
        return Hits(*top_k.held, num_products)


class _TopKHits:
    """Running top `k` hits per anchor and band, with the k-th hit as the threshold for new ones."""

    def __init__(self, cluster: AnchorCluster, k: int) -> None:
        self.held = np.empty((4, 0), np.int64)
        self._k, self._highs = k, cluster.highs
        self._last_scores = cluster.lows.copy()
        self._last_rows = np.full(cluster.lows.shape, HIGHEST)

    def least_wanted(self) -> np.ndarray:
        """Return each anchor's minimum score that could still enter the top `k` of any band."""
        return np.where(
            self._last_scores <= self._highs, self._last_scores, HIGHEST
        ).min(axis=1)

    def offer(self, anchors: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored candidates into the top `k` of each anchor band they qualify for."""
        new_scores = scores[:, None]
        thresholds = self._last_scores[anchors]
        ranks_higher = (new_scores > thresholds) | (
            (new_scores == thresholds) & (rows[:, None] < self._last_rows[anchors])
        )
        accepted, bands = np.nonzero(
            ranks_higher & (new_scores <= self._highs[anchors])
        )
        if not len(accepted):
            return
        hits = np.hstack(
            [self.held, [anchors[accepted], bands, rows[accepted], scores[accepted]]]
        )
        group_ids = hits[0] * self._highs.shape[1] + hits[1]
        order = np.lexsort((hits[2], ~hits[3], group_ids))
        ranks = np.arange(len(order)) - np.searchsorted(
            group_ids[order], group_ids[order]
        )
        self.held = hits[:, order[ranks < self._k]]
        anchor, band, row, score = hits[:, order[ranks == self._k - 1]]
        self._last_scores[anchor, band], self._last_rows[anchor, band] = score, row


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their norms. Zero vectors stay zero."""
    norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def _angles(directions: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return np.arccos((directions @ centroid).clip(-1, 1))


def _inner_products(
    left: np.ndarray, right: np.ndarray, fits_float64: bool
) -> np.ndarray:
    """Compute exact inner products clipped to int64, using float64 when every sum fits exactly."""
    if fits_float64:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return (
        (left.astype(object) @ right.astype(object).T)
        .clip(LOWEST, HIGHEST)
        .astype(np.int64)
    )
