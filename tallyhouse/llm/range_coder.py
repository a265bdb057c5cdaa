"""An adaptive context-mixing range coder for blocks of token ids.

The probability of the next id mixes four prediction sources: the id that last followed the same two
ids (order 2), the id that last followed the same id (order 1), the block's id frequencies so far
(order 0), and a uniform distribution over the vocabulary. The mixing weights count each source's
hits, conditioned on the confidence of the two contexts. An id is coded in the interval of the
highest order that predicts it.

The model is reset for every block, so blocks can be decoded independently. The block format is
little-endian: the id count, the vocabulary size and the CRC-32 of the ids as 32-bit integers, then
the coder's 32-bit digits. To make NumPy fast enough, coding is vectorized across blocks, with one
block per array lane. The decoder maintains a context table for each lane. The encoder knows all ids
up front, and derives the same predictions by sorting a few blocks at a time.
"""

import struct
import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, pairwise, repeat

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets

_ID_BITS = 18
MAX_VOCABULARY = 2**_ID_BITS
MAX_BLOCK_IDS = 4096

_HEADER = struct.Struct("<III")
# The steps at which order-0 frequencies are recomputed and the mixing weights are halved.
_EPOCH_STARTS = (0, 24, 48, 96, 192, 384, 768, 1536, 2816)
_SLOT_BITS = _TAG_BITS = 11
# Multiplicative context hash. The top bits give the table slot, followed by a tag that detects collisions.
_HASH_FACTOR = np.array(0x2545F4914F6CDD1D)
_N_STATES = 32
# Four cumulative weights are packed into one integer, 16 bits each: order 2, 1, 0 and uniform.
_PACKED_ONES = 0x0001_0001_0001_0001
_MIN_TOTALS = 0x0004_0003_0002_0001
_WEIGHT_INCREMENTS = _PACKED_ONES << 16 * np.arange(4)
# Bounds of the coder's range. It renormalizes and emits a digit whenever the range falls below 2**_LOW_BITS.
_LOW_BITS, _FULL_RANGE = 30, 2**62
# Ids per chunk for order-independent work, sized so that the arrays fit in a core's cache.
_CACHED_IDS = 2**14
# Steps per tile when transposing between lane-major and step-major arrays.
_TILE_STEPS = 80

# Hot-loop constants, stored as arrays because NumPy would convert a Python scalar on every use.
_FIELD_LOG, _FIELD_SIGN, _FIELD_BITS, _LAST_FIELD, _FIELD_MASK = map(
    np.array, (4, 15, 16, 48, 0xFFFF)
)
_FIELD_ONES, _LAST_ONE, _MAX_TOTAL, _SOURCES, _ORDER_0 = map(
    np.array, (_PACKED_ONES, 1 << 48, 0x7FFF, 4, 2)
)
_ID_SHIFT, _REPEATS_SHIFT, _ID_MASK = map(
    np.array, (_ID_BITS, 2 * _ID_BITS, MAX_VOCABULARY - 1)
)
_DIGIT_BITS, _LEAST_RANGE, _ONE = map(np.array, (32, 2**_LOW_BITS, 1))


class CorruptBlockError(ValueError):
    """Raised when a block is truncated, has an invalid header or fails its checksum."""


def _epoch_ranges(n_steps: int) -> list[tuple[int, int]]:
    return list(
        pairwise([*(step for step in _EPOCH_STARTS if step < n_steps), n_steps])
    )


def _cache_sized_slices(begin: int, end: int, ids_per_row: int) -> list[slice]:
    """Split the rows from ``begin`` to ``end`` into slices of about ``_CACHED_IDS`` ids."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*range(begin, end, max(_CACHED_IDS // ids_per_row, 1)), end]
        )
    ]


def _mixer_states(
    predicted: Sequence[np.ndarray], confidence: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the index of the weight set to use for the given order-2 and order-1 predictions."""
    return confidence[0] * 8 + confidence[1] * 2 + (predicted[0] == predicted[1])


def _decay_weights(weights: np.ndarray) -> np.ndarray:
    """Halve the weights so that they adapt to changing statistics within the block."""
    return (weights >> 1 & 0x7FFF * _PACKED_ONES) + _MIN_TOTALS


def _source_interval(
    totals: np.ndarray, sources: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each lane's source interval within the packed cumulative weights."""
    shifts = sources << _FIELD_LOG
    starts = totals << _FIELD_BITS >> shifts & _FIELD_MASK
    return starts, (totals >> shifts & _FIELD_MASK) - starts


def _find_runs(sorted_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat start index and the length of each run of equal ids within a lane."""
    is_first = np.ones(sorted_ids.shape, bool)
    is_first[:, 1:] = sorted_ids[:, 1:] != sorted_ids[:, :-1]
    bounds = np.append(is_first, True).nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def _sort_lanes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort each lane and return the sorted values with their original positions."""
    keys = values << 13 | np.arange(values.shape[1], dtype=np.int32)
    keys.sort(axis=1)
    return keys >> 13, (keys & 0x1FFF).astype(np.intp)


def _unsigned_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Floor-divide non-negative integers using unsigned division, which is faster than signed."""
    return (values.view(np.uint64) // divisors.view(np.uint64)).view(np.int64)


def _approximate_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide in floating point. Much faster than ``_unsigned_divide``, but a quotient may be off by one."""
    return (values.astype(np.float64) / divisors.astype(np.float64)).astype(np.int64)


def _inner_units(
    widths: np.ndarray,
    source_idx: np.ndarray,
    n_seen: int,
    vocabulary_size: int | np.ndarray,
) -> np.ndarray:
    """Divide each lane's subrange width by its source's total frequency. ``source_idx`` is source * n_lanes + lane.

    Dividing all lanes by each total in turn is faster than using a separate divisor per lane.
    """
    return np.concatenate(
        (widths, widths, widths // n_seen, widths // vocabulary_size)
    )[source_idx]


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def _compute_predictions(
    hashes: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the predictions and confidences that ``_ContextTables`` would produce, by lane and step.

    Sorting a lane's steps by slot puts each step directly after the one that wrote the entry it would read.
    """
    hashes = (hashes.view(np.uint64) >> 64 - _SLOT_BITS - _TAG_BITS).astype(np.int32)
    lane_idx = np.arange(len(ids))[:, None]
    order = (_sort_lanes(hashes >> _TAG_BITS)[1] + lane_idx * ids.shape[1]).ravel()
    hashes = hashes.ravel()[order]
    next_ids = ids.ravel()[order]
    hash_diff = hashes[1:] ^ hashes[:-1]
    # Treat lane boundaries as slot changes so that no lane reads the previous lane's entries.
    hash_diff[ids.shape[1] - 1 :: ids.shape[1]] = 2**_TAG_BITS
    is_same_context = hash_diff == 0
    is_hit = (is_same_context & (next_ids[1:] == next_ids[:-1])).view(np.int8)
    streak = np.ones(len(hash_diff), np.int8)
    streak[1:] += is_hit[:-1]
    streak[2:] += is_hit[1:-1] & is_hit[:-2]
    entries = np.zeros(ids.shape, np.int32)
    entries.ravel()[order[1:]] = (
        next_ids[:-1] * (hash_diff < 2**_TAG_BITS) << 2 | streak * is_same_context
    )
    return entries >> 2, entries & 3


def _order_0_counters(n_steps: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build lookup tables for 12-bit counters packed five epochs per integer, latest group first.

    For each history position up to a group's end, they give its packed increment and the shift of the counter it reads.
    """
    counters = []
    for epochs in batched(_epoch_ranges(n_steps), 5):
        is_seen = np.arange(epochs[-1][1] + 1)[:, None] <= [
            begin for begin, _ in epochs
        ]
        counters.append(
            (
                (is_seen << 12 * np.arange(len(epochs))).sum(axis=1),
                12 * (~is_seen[:, 1:]).sum(axis=1),
            )
        )
    return counters[::-1]


def _order_0_intervals(
    history: np.ndarray, counters: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return each id's ``cumulative_frequency << 12 | frequency`` as of its epoch's start, by lane and step."""
    intervals = np.empty(history.shape, np.int64)
    for increments, shifts in counters:
        sorted_ids, positions = _sort_lanes(history[:, : len(increments)])
        run_starts, run_lengths = _find_runs(sorted_ids)
        sorted_increments = increments[positions]
        shift = shifts[positions.ravel()]
        prefix_sums = sorted_increments.cumsum(axis=1).ravel()
        cum_freq = prefix_sums[run_starts] - sorted_increments.ravel()[run_starts]
        freq = prefix_sums[run_starts + run_lengths - 1] - cum_freq
        positions += np.arange(len(history))[:, None] * history.shape[1]
        run_idx = np.arange(len(run_starts)).repeat(run_lengths)
        intervals.ravel()[positions.ravel()] = (
            cum_freq[run_idx] >> shift & 0xFFF
        ) << 12 | freq[run_idx] >> shift & 0xFFF
    return intervals[:, 1:].astype(np.int32)


def _choose_sources(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each id's ``state << 2 | source`` and its ``start << 12 | size`` within that source, by lane and step."""
    n_lanes = len(history)
    n_steps = history.shape[1] - 1
    choices = np.empty((n_lanes, n_steps), np.int8)
    intervals = np.empty((n_lanes, n_steps), np.int32)
    counters = _order_0_counters(n_steps)
    for chunk in _cache_sized_slices(0, n_lanes, n_steps):
        ids = history[chunk, 1:].copy()
        id_hashes = history[chunk, :-1].astype(np.int64) * _HASH_FACTOR
        pair_hashes = id_hashes.copy()
        pair_hashes[:, 1:] += id_hashes[:, :-1] << _ID_BITS
        predicted, confidence = zip(
            _compute_predictions(pair_hashes, ids), _compute_predictions(id_hashes, ids)
        )
        order_0_intervals = _order_0_intervals(history[chunk], counters)
        order_2_miss = predicted[0] != ids
        context_miss = order_2_miss & (predicted[1] != ids)
        is_unseen = context_miss & (order_0_intervals & 0xFFF == 0)
        choices[chunk] = (
            _mixer_states(predicted, confidence) << 2
            | order_2_miss.view(np.int8) + context_miss + is_unseen
        )
        intervals[chunk] = (
            (order_0_intervals - 1) * (context_miss ^ is_unseen)
            + (ids << 12) * is_unseen
            + 1
        )
    return choices, intervals


def _iter_step_major(values: np.ndarray) -> Iterator[np.ndarray]:
    """Transpose a lane-major array and yield it in step-major chunks."""
    for start in range(0, values.shape[1], _TILE_STEPS):
        tile = values[:, start : start + _TILE_STEPS].copy().T
        yield from (
            tile[chunk].astype(np.int64, order="C")
            for chunk in _cache_sized_slices(0, *tile.shape)
        )


def _iter_coding_intervals(history: np.ndarray) -> Iterator[tuple]:
    """Yield, per step, the source's start and weight, the total weight, and the id's start and size within the source.

    Each tuple ends with the ``source_idx`` and ``n_seen`` arguments for ``_inner_units``.
    """
    n_lanes, (all_choices, all_intervals) = len(history), _choose_sources(history)
    weights = np.full(_N_STATES * n_lanes, _MIN_TOTALS)
    lane_idx = np.arange(n_lanes)
    for begin, end in _epoch_ranges(history.shape[1] - 1):
        weights = _decay_weights(weights)
        for choices, intervals in zip(
            _iter_step_major(all_choices[:, begin:end]),
            _iter_step_major(all_intervals[:, begin:end]),
        ):
            sources = choices & 3
            totals = np.empty_like(choices)
            for step, (states, increments) in enumerate(
                zip((choices >> 2) * n_lanes + lane_idx, _WEIGHT_INCREMENTS[sources])
            ):
                totals[step] = prev_weights = weights[states]
                weights[states] = prev_weights + increments
            id_fields = (
                intervals >> 12,
                intervals & 0xFFF,
                sources * n_lanes + lane_idx,
                repeat(begin + 1),
            )
            yield from zip(
                *_source_interval(totals, sources), totals >> _LAST_FIELD, *id_fields
            )


def encode_blocks(blocks: Sequence[np.ndarray], vocabulary_size: int) -> list[bytes]:
    """Encode blocks of 1 to ``MAX_BLOCK_IDS`` ids. Each block's output is independent of the other blocks."""
    n_lanes = len(blocks)
    lengths = np.array([len(block) for block in blocks])
    if not 0 < lengths.min() <= lengths.max() <= MAX_BLOCK_IDS:
        raise ValueError(f"A block must hold 1 to {MAX_BLOCK_IDS} ids.")
    # Prefix each lane with a zero so that the order-0 model is non-empty at the first step.
    history = np.zeros((n_lanes, lengths.max() + 1), np.int32)
    for lane, block in enumerate(blocks):
        history[lane, 1 : len(block) + 1] = block
    if not 0 <= history.min() <= history.max() < vocabulary_size <= MAX_VOCABULARY:
        raise ValueError(f"Ids must lie in a vocabulary of at most {MAX_VOCABULARY}.")

    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, _FULL_RANGE)
    # Interleave the lanes' digits so that consecutive steps write to nearby memory.
    digits = np.zeros(n_lanes * (lengths.max() + 3), np.int64)
    offsets = np.arange(n_lanes)
    ends = np.arange(n_lanes)
    lanes_by_last_step = {
        length - 1: np.flatnonzero(lengths == length)
        for length in set(lengths.tolist())
    }
    for step, (
        start,
        weight,
        total,
        id_start,
        id_size,
        source_idx,
        n_seen,
    ) in enumerate(_iter_coding_intervals(history)):
        unit = _unsigned_divide(width, total)
        inner_unit = _inner_units(unit * weight, source_idx, n_seen, vocabulary_size)
        low += unit * start + inner_unit * id_start
        width = inner_unit * id_size

        renorm_lanes = (width < _LEAST_RANGE).nonzero()[0]
        renorm_low = low[renorm_lanes]
        write_offsets = offsets[renorm_lanes]
        digits[write_offsets], offsets[renorm_lanes] = (
            renorm_low >> _LOW_BITS,
            write_offsets + n_lanes,
        )
        low[renorm_lanes] = (renorm_low & 2**_LOW_BITS - 1) << _DIGIT_BITS
        width[renorm_lanes] <<= _DIGIT_BITS
        if step in lanes_by_last_step:
            finished = lanes_by_last_step[step]
            digits[offsets[finished]] = low[finished] >> _LOW_BITS
            digits[offsets[finished] + n_lanes] = (
                low[finished] & 2**_LOW_BITS - 1
            ) << 32 - _LOW_BITS
            offsets[finished] += 2 * n_lanes
            ends[finished], low[finished], width[finished] = (
                offsets[finished],
                0,
                _FULL_RANGE,
            )

    headers = (
        _HEADER.pack(len(block), vocabulary_size, _checksum(block)) for block in blocks
    )
    return [
        header + _propagate_carries(digits[lane : ends[lane] : n_lanes].copy())
        for lane, header in enumerate(headers)
    ]


def _propagate_carries(digits: np.ndarray) -> bytes:
    """Carry each digit's overflow into the preceding digit and serialize the result."""
    while (overflow := digits >> 32).any():
        digits = digits & 0xFFFF_FFFF
        digits[:-1] += overflow[1:]
    return digits.astype("<u4").tobytes()


class _ContextTables:
    """Per-lane hash tables mapping each order-2 and order-1 context to the id that last followed it.

    Entries are packed as ``tag << 21 | id << 2 | confidence``. All lanes' entries for a slot are
    contiguous, so that frequent contexts stay in the cache.
    """

    def __init__(self, n_lanes: int):
        self.hashes = np.zeros((2, n_lanes), np.uint64)
        self.pair_hashes, self.id_hashes = self.hashes.view(np.int64)
        self.columns = np.arange(2 * n_lanes, dtype=np.uint32)
        self.entries = np.zeros(2 * n_lanes << _SLOT_BITS, np.uint32)

    def predict(self) -> None:
        """Set the ``predicted`` ids for orders 2 and 1, and the ``confidence`` (0 to 3) of each."""
        hashes = (self.hashes >> 64 - _SLOT_BITS - _TAG_BITS).astype(np.uint32)
        self.slots = (
            (hashes.ravel() >> _TAG_BITS) * len(self.columns) + self.columns
        ).astype(np.intp)
        self.tags = hashes << 32 - _TAG_BITS
        entries = self.entries[self.slots].reshape(2, -1) ^ self.tags
        self.confidence = (entries.astype(np.uint8) & 3) * (
            entries < 4 * MAX_VOCABULARY
        ).view(np.uint8)
        self.predicted = entries >> 2 & MAX_VOCABULARY - 1

    def learn(self, ids_64: np.ndarray, ids_32: np.ndarray) -> None:
        """Update the tables with the decoded ids, passed as both 64-bit and 32-bit arrays."""
        prev_hashes = self.id_hashes << _ID_SHIFT
        np.multiply(ids_64, _HASH_FACTOR, self.id_hashes)
        np.add(prev_hashes, self.id_hashes, self.pair_hashes)
        streak = self.confidence * (self.predicted == ids_32).view(np.uint8)
        streak += (streak < 3).view(np.uint8)
        self.entries[self.slots] = (
            self.tags | ids_32 << 2 | streak.astype(np.uint32)
        ).ravel()


class _IntervalTable:
    """Per-lane lookup from cumulative frequency to interval, packed as ``(frequency - 1) << 36 | start << 18 | id``."""

    def __init__(self, vocabulary_sizes: np.ndarray):
        self.lanes = np.array(len(vocabulary_sizes))
        self.lane_numbers = np.arange(len(vocabulary_sizes))
        self.vocabulary_size = (
            vocabulary_sizes
            if np.ptp(vocabulary_sizes)
            else np.array(vocabulary_sizes[0])
        )
        self.last_id = np.array(self.vocabulary_size - 1)
        self.seen = np.zeros(self.lanes * (_EPOCH_STARTS[-1] + 1), np.int64)

    def recount(self, history: np.ndarray) -> None:
        """Rebuild the order-0 table with one entry per id occurrence in each lane's history, sorted by id."""
        self.n_seen = size = history.shape[1]
        self.first_places = self.lane_numbers * size
        for chunk in _cache_sized_slices(0, *history.shape):
            sorted_ids = np.sort(history[chunk], axis=1)
            starts, counts = _find_runs(sorted_ids)
            intervals = (
                counts - 1 << _ID_BITS | starts - starts // size * size
            ) << _ID_BITS | sorted_ids.ravel()[starts]
            self.seen[chunk.start * size : chunk.stop * size] = intervals.repeat(counts)

    def find(
        self,
        code: np.ndarray,
        unit: np.ndarray,
        totals: np.ndarray,
        predicted: np.ndarray,
        divide: Callable,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Decode one id per lane. Return the ids, weight increments, and the code and width within each id's interval."""
        # Compare against all packed totals in one subtraction. The last always counts as greater, even for invalid input.
        increments = (
            totals + (_MAX_TOTAL - divide(code, unit)) * _FIELD_ONES
        ) >> _FIELD_SIGN & _FIELD_ONES | _LAST_ONE
        sources = _SOURCES - (increments * _FIELD_ONES >> _LAST_FIELD)
        start, weight = _source_interval(totals, sources)
        code = code - unit * start
        source_idx = sources * self.lanes + self.lane_numbers
        unit = _inner_units(
            unit * weight, source_idx, self.n_seen, self.vocabulary_size
        )
        cum_freq = divide(code, unit)
        order_0 = self.seen.take(
            (self.first_places + cum_freq) * (sources == _ORDER_0).astype(np.int64),
            mode="clip",
        )
        uniform = np.minimum(cum_freq, self.last_id) * (MAX_VOCABULARY + 1)
        interval = np.concatenate((predicted.ravel(), order_0, uniform))[source_idx]
        code -= unit * (interval >> _ID_SHIFT & _ID_MASK)
        return (
            interval & _ID_MASK,
            increments,
            code,
            unit + unit * (interval >> _REPEATS_SHIFT),
        )


def decode_blocks(blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Decode each block into its ids. Raises ``CorruptBlockError`` if any block is corrupt."""
    if any(len(block) < _HEADER.size + 8 or len(block) % 4 for block in blocks):
        raise CorruptBlockError("A block is cut off.")
    lengths, vocabulary_sizes, checksums = np.array(
        [_HEADER.unpack_from(block) for block in blocks]
    ).T
    if (
        lengths.max() > MAX_BLOCK_IDS
        or not 0 < vocabulary_sizes.min() <= vocabulary_sizes.max() <= MAX_VOCABULARY
    ):
        raise CorruptBlockError("A block has an impossible header.")
    digits = np.frombuffer(b"".join(block[_HEADER.size :] for block in blocks), "<u4")
    offsets = (
        lengths_to_offsets([(len(block) - _HEADER.size) // 4 for block in blocks])[:-1]
        + 1
    )
    code = (
        digits[offsets - 1].astype(np.int64) << _LOW_BITS
        | digits[offsets] >> 32 - _LOW_BITS
    )
    digits = digits << _LOW_BITS | np.roll(digits, -1) >> 32 - _LOW_BITS

    n_lanes = len(blocks)
    lane_idx = np.arange(len(blocks))
    tables = _ContextTables(n_lanes)
    weights = np.full(_N_STATES * n_lanes, _MIN_TOTALS)
    width = np.full(n_lanes, _FULL_RANGE)
    history = np.zeros((n_lanes, lengths.max() + 1), np.uint32)
    intervals = _IntervalTable(vocabulary_sizes)
    for begin, end in _epoch_ranges(lengths.max()):
        weights = _decay_weights(weights)
        intervals.recount(history[:, : begin + 1])
        for steps in batched(range(begin + 1, end + 1), _TILE_STEPS):
            tile = np.empty((len(steps), n_lanes), np.uint32)
            for row in tile:
                tables.predict()
                states = (
                    _mixer_states(tables.predicted, tables.confidence).astype(np.intp)
                    * intervals.lanes
                    + lane_idx
                )
                totals = weights[states]
                find_args = (
                    code,
                    _unsigned_divide(width, totals >> _LAST_FIELD),
                    totals,
                    tables.predicted,
                )
                ids, increments, code, width = intervals.find(
                    *find_args, _approximate_divide
                )
                # Intervals are disjoint, so the approximation is correct if and only if its interval contains the code.
                if np.count_nonzero(code.view(np.uint64) >= width.view(np.uint64)):
                    ids, increments, code, width = intervals.find(
                        *find_args, _unsigned_divide
                    )
                    # A lane reads garbage past its end or in a corrupt block, so clamp the code to the range.
                    code = np.clip(code, 0, width - 1)
                weights[states], row[:] = totals + increments, ids
                tables.learn(ids, row)

                renorm_lanes = (width < _LEAST_RANGE).nonzero()[0]
                read_offsets = offsets[renorm_lanes]
                code[renorm_lanes] = code[renorm_lanes] << _DIGIT_BITS | digits.take(
                    read_offsets, mode="clip"
                ).astype(np.int64)
                offsets[renorm_lanes] = read_offsets + _ONE
                width[renorm_lanes] <<= _DIGIT_BITS
            history[:, steps[0] : steps[-1] + 1] = tile.T

    decoded = [lane[1 : length + 1] for lane, length in zip(history, lengths)]
    if any(_checksum(ids) != checksum for ids, checksum in zip(decoded, checksums)):
        raise CorruptBlockError("A block does not match its checksum.")
    return decoded
