"""Density clustering (DBSCAN) of one device's points, as a NumPy kernel.

Written from the definition (Ester et al., 1996): a point's neighbours are the
points within ``eps`` (itself included); a core point has at least
``min_samples`` neighbours; clusters are the connected groups of core points
linked by neighbour pairs; a non-core point with a core neighbour joins the
cluster of its earliest core neighbour, other points are noise (-1).

Memory stays linear in the number of points: neighbour pairs are never stored.
Points are bucketed on a grid of side ``eps`` and compared block by block with
the 27 surrounding cells, first to count neighbours, then to spread the
smallest core index through each connected group (min-label propagation with
pointer jumping, repeated until nothing changes), and last to attach border
points.  A device of many fixes at one place therefore costs time, not memory.
"""

from __future__ import annotations

import numpy as np

_ROWS = 128


class _Blocks:
    """Point indices per grid cell and the candidate indices around each cell."""

    def __init__(self, x: np.ndarray, eps: float):
        cells = np.floor(x / eps).astype(np.int64)
        cells -= cells.min(axis=0)
        dims = cells.max(axis=0) + 3
        key = ((cells[:, 0] + 1) * dims[1] + (cells[:, 1] + 1)) * dims[2] + (cells[:, 2] + 1)
        order = np.argsort(key, kind="stable")
        skey = key[order]
        uniq, start = np.unique(skey, return_index=True)
        end = np.append(start[1:], len(skey))
        where = {int(k): (int(s), int(e)) for k, s, e in zip(uniq, start, end)}
        offsets = [(dx * dims[1] + dy) * dims[2] + dz
                   for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]
        self.blocks = []
        for k, (s, e) in where.items():
            cand = np.concatenate([order[slice(*where[k + o])] for o in offsets if (k + o) in where])
            self.blocks.append((order[s:e], np.sort(cand)))
        self.x = x
        self.eps2 = eps * eps

    def hits(self, rows: np.ndarray, cand: np.ndarray):
        """Boolean matrix: ``rows`` x ``cand`` pairs within ``eps``, in row chunks."""
        xc = self.x[cand]
        for lo in range(0, len(rows), _ROWS):
            r = rows[lo:lo + _ROWS]
            xr = self.x[r]
            d2 = np.zeros((len(r), len(cand)))
            for k in range(self.x.shape[1]):
                d2 += (xr[:, k, None] - xc[None, :, k]) ** 2
            yield r, d2 <= self.eps2


def dbscan(x: np.ndarray, eps: float, min_samples: int) -> np.ndarray:
    """Cluster labels (0..c-1, noise -1) of points ``x`` given in visiting order.

    Points are expected sorted by time: clusters are numbered by their earliest
    core point and a border point joins its earliest core neighbour's cluster.
    """
    n = len(x)
    labels = np.full(n, -1, dtype=np.int64)
    if n == 0:
        return labels
    blocks = _Blocks(np.asarray(x, dtype=float), eps)
    counts = np.zeros(n, dtype=np.int64)
    for rows, cand in blocks.blocks:
        for r, hit in blocks.hits(rows, cand):
            counts[r] += hit.sum(axis=1)
    core = counts >= min_samples
    big = np.int64(n)
    lab = np.where(core, np.arange(n), big)
    while True:
        changed = False
        for rows, cand in blocks.blocks:
            rows = rows[core[rows]]
            cand = cand[core[cand]]
            if len(rows) == 0 or len(cand) == 0:
                continue
            for r, hit in blocks.hits(rows, cand):
                best = np.where(hit, lab[cand][None, :], big).min(axis=1)
                better = best < lab[r]
                if better.any():
                    lab[r[better]] = best[better]
                    changed = True
        while True:
            jumped = np.where(core, lab[np.minimum(lab, n - 1)], big)
            if (jumped == lab).all():
                break
            lab = jumped
        if not changed:
            break
    roots = np.unique(lab[core])
    labels[core] = np.searchsorted(roots, lab[core])
    for rows, cand in blocks.blocks:
        rows = rows[~core[rows]]
        cand = cand[core[cand]]
        if len(rows) == 0 or len(cand) == 0:
            continue
        for r, hit in blocks.hits(rows, cand):
            first = np.where(hit, cand[None, :], big).min(axis=1)
            found = first < big
            labels[r[found]] = labels[first[found]]
    return labels
