"""BagMinHash: signatures whose agreement estimates the weighted Jaccard similarity of multisets.

Every element of a multiset throws points onto the slots of a signature by a
Poisson process in time, and each slot keeps the earliest.  Weights are
discretised into the nested ranges (0, 1], (1, 2], (2, 4], (4, 8], ...; each
range has a process of its own with a rate as large as the range is wide, so a
heavy element needs a few processes instead of one per unit of weight.  An
element of weight w owns the points at levels up to w.  Two multisets thus see
the same points for the weight they share, and a slot of both holds the same
point with a probability equal to their weighted Jaccard similarity.

Points arrive in time order, so a text needs only those up to the time at which
its last slot fills: about n + m log m points for n elements and m slots.
"""

from __future__ import annotations

import numpy as np

from .words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from 64-bit hashes."""
    return ((bits >> np.uint64(11)).astype(np.float64) + 1.0) * 2.0 ** -53


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, n_owners: int, slots: int) -> np.ndarray:
    """One row of ``slots`` 64-bit values per owner; owners without elements get zeros.

    ``owner``, ``element`` and ``weight`` list each owner's distinct elements with whole weights from 1.
    """
    result = np.zeros((n_owners, slots), dtype=np.uint64)
    total = np.bincount(owner, weights=weight, minlength=n_owners)
    pending = total > 0
    per_slot = np.log(slots) + 3.0
    while pending.any():
        chosen = pending[owner]
        horizon = np.zeros(n_owners)
        horizon[pending] = per_slot * slots / total[pending]
        earliest = _fill(owner[chosen], element[chosen], weight[chosen], horizon, n_owners, slots)
        full = pending & np.isfinite(earliest).all(axis=1)
        result[full] = earliest[full].view(np.uint64)
        pending &= ~full
        per_slot *= 2.0
    return result


def _fill(owner, element, weight, horizon, n_owners, slots) -> np.ndarray:
    """The time of the earliest point on every slot, up to each owner's horizon."""
    earliest = np.full(n_owners * slots, np.inf)
    level, low, high = 0, 0, 1
    while len(owner):
        seed = mix(element * _STEP + np.uint64(level))
        who, most, time = owner, weight, np.zeros(len(owner))
        width = float(high - low)
        while len(who):
            seed = seed + _STEP
            draw = mix(seed)
            time = time - np.log(_uniform(draw)) / width
            near = time <= horizon[who]
            who, most, time, seed, draw = who[near], most[near], time[near], seed[near], draw[near]
            place = mix(draw ^ _STEP)
            at, own = who * slots + (place >> np.uint64(40)).astype(np.int64) % slots, time
            if width > 1:
                owned = low + width * ((place & np.uint64(0xFFFFFFFF)).astype(np.float64) + 1.0) * 2.0 ** -32 <= most
                at, own = at[owned], time[owned]
            np.minimum.at(earliest, at, own)
        level, low, high = level + 1, high, high * 2
        heavier = weight > low
        owner, element, weight = owner[heavier], element[heavier], weight[heavier]
    return earliest.reshape(n_owners, slots)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for every ``rows`` neighbouring slots; equal keys mean equal slots."""
    n_owners, slots = signature.shape
    parts = signature.reshape(n_owners, slots // rows, rows)
    keys = np.broadcast_to(np.arange(1, slots // rows + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for row in range(rows):
        keys = mix(keys * _STEP + parts[:, :, row])
    return keys
