"""BagMinHash (Ertl, 2018): signature components match with probability equal to the bags' weighted Jaccard similarity.

An element with integer weight w represents levels 1 to w. Each level of each element has its own Poisson process,
whose points are assigned to random components, and each component keeps its minimum arrival time. The processes for
a range of levels are first simulated as one, and bisected only while they could still lower the signature, so the
cost is logarithmic in the weight. A process is pruned as soon as its time exceeds the maximum component.

All randomness is seeded from the element and its level range. Times are integers, so sums do not depend on how the
work is batched.
"""

from typing import NamedTuple

import numpy as np

from ratehouse.llm import arrays

TICKS_PER_UNIT = 2.0**44
EMPTY_SIGNATURE_VALUE = np.iinfo(np.int64).max

# When few processes are active, each samples several points per step to amortise the fixed cost of a step.
POINTS_PER_STEP = 1 << 14
MAX_POINTS_PER_PROCESS = 256


class _Processes(NamedTuple):
    """Poisson processes for the levels in (`low`, `low + width`], each with its next arrival at `time`."""

    bag: np.ndarray
    state: np.ndarray
    time: np.ndarray
    low: np.ndarray
    width: np.ndarray
    weight: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(column[indices] for column in self))


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_components: int
) -> np.ndarray:
    """Compute one signature per bag of distinct 64-bit `elements` with positive integer `weights`.

    Each signature is a row of `num_components` values. An empty bag has `EMPTY_SIGNATURE_VALUE` in every component.
    """
    signatures = np.full((len(offsets) - 1, num_components), EMPTY_SIGNATURE_VALUE)
    processes = _init_processes(elements, weights, arrays.segment_ids(offsets))
    while len(processes.bag):
        leaf_processes = processes.where(processes.width == 1)
        _update_signatures(
            signatures, leaf_processes.bag, leaf_processes.state, leaf_processes.time
        )
        processes = _split_processes(
            processes.where(
                (processes.width > 1)
                & (processes.time < signatures.max(1)[processes.bag])
            )
        )
    return signatures


def _init_processes(
    elements: np.ndarray, weights: np.ndarray, bag_ids: np.ndarray
) -> _Processes:
    """Create processes for the ranges (0, 1], (1, 2], (2, 4] ... covering each weight; most elements need only the first."""
    range_counts = np.frexp(weights - 1)[1] + 1
    low = (1 << arrays.concat_ranges(0, range_counts)) >> 1
    state = arrays.mix64(
        np.repeat(elements, range_counts)
        + low.view(np.uint64) * arrays.MIX_MULTIPLIER_2
    )
    width = np.maximum(low, 1)
    return _Processes(
        np.repeat(bag_ids, range_counts),
        state,
        _sample_waiting_time(state, width),
        low,
        width,
        np.repeat(weights, range_counts),
    )


def _sample_waiting_time(
    random_bits: np.ndarray, rate: np.ndarray | int = 1
) -> np.ndarray:
    """Sample an exponential waiting time from the high bits of each random number."""
    uniform = ((random_bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52
    return (np.log(uniform) * (-TICKS_PER_UNIT / rate)).astype(np.int64)


def _split_processes(parents: _Processes) -> _Processes:
    """Bisect each process. One half, chosen uniformly, inherits the next point; the other restarts from that time."""
    lower_state = arrays.mix64(parents.state ^ arrays.MIX_MULTIPLIER_1)
    upper_state = arrays.mix64(parents.state ^ arrays.MIX_MULTIPLIER_2)
    is_lower = arrays.mix64(parents.state ^ arrays.GOLDEN_GAMMA) & np.uint64(1) == 0
    width = parents.width // 2
    lower_half = parents._replace(
        state=lower_state,
        time=parents.time + ~is_lower * _sample_waiting_time(lower_state, width),
        width=width,
    )
    upper_half = lower_half._replace(
        state=upper_state,
        time=parents.time + is_lower * _sample_waiting_time(upper_state, width),
        low=parents.low + width,
    )
    children = _Processes(*map(np.concatenate, zip(lower_half, upper_half)))
    return children.where(children.low < children.weight)


def _update_signatures(
    signatures: np.ndarray, bag_ids: np.ndarray, state: np.ndarray, time: np.ndarray
) -> None:
    """Update `signatures` in place, advancing single-level processes until none can lower its bag's signature."""
    num_components = signatures.shape[1]
    while len(active := np.flatnonzero(time < signatures.max(1)[bag_ids])):
        bag_ids = bag_ids[active]
        state = state[active]
        time = time[active]
        num_points = int(
            np.clip(POINTS_PER_STEP // len(active), 1, MAX_POINTS_PER_PROCESS)
        )
        states = (
            state
            + arrays.GOLDEN_GAMMA
            * np.arange(1, num_points + 1, dtype=np.uint64)[:, None]
        )
        random_bits = arrays.mix64(states)
        waiting_times = _sample_waiting_time(random_bits)
        next_times = time + (
            waiting_times if num_points == 1 else waiting_times.cumsum(axis=0)
        )
        component = (
            (random_bits & np.uint64(0xFFFFFF)).view(np.int64) * num_components
        ) >> 24
        np.minimum.at(
            signatures.reshape(-1),
            (bag_ids * num_components + component).ravel(),
            (next_times - waiting_times).ravel(),
        )
        state, time = states[-1], next_times[-1]
