"""Build segmentation lattices and sample distinct segmentations with perturbed A* search.

Adding Gumbel noise to each segmentation's log probability and taking the top k samples k of them
without replacement (Kool, van Hoof and Welling, 2019). The noise is sampled top-down, as in
A* sampling (Maddison, Tarlow and Minka, 2014): an agenda holds prefixes, each keyed by the best
perturbed score among its completions, for which the backward sums are an exact heuristic. The best
prefix is completed, and its unexplored branches are added to the agenda with lower keys.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reprobe.llm import batches
from reprobe.llm.pieces import SEPARATOR, Vocabulary, byte_pairs

# Once a path's log probability has dropped by this much, its later branches have a combined
# probability below 10^-13, so they are pruned from the agenda. The path itself is still completed.
_NEGLIGIBLE_LOG_PROB = -30.0

# Units are processed byte by byte, so longer unbroken runs are split into several units.
_MAX_UNIT_BYTES = 1024

# Score the branches of this many steps first to get a pruning threshold for the later ones.
_EARLY_STEPS = 24
_FIXED_POINT_SCALE = 2.0**32
_BRANCH_DTYPE = np.dtype(
    [("text", int), ("key", float), ("path", int), ("place", int), ("piece", int)]
)


class Sample(NamedTuple):
    """One sampled segmentation for each text index in ``texts``."""

    texts: np.ndarray
    pieces: pa.Array
    log_probability: np.ndarray


class _Steps(NamedTuple):
    """Pieces along paths, with their starting byte positions in the concatenated texts."""

    places: np.ndarray
    pieces: np.ndarray


class _PathSegment(NamedTuple):
    """Steps with their path indices (``owners``) and prefix log probabilities (``before``)."""

    steps: _Steps
    owners: np.ndarray
    before: np.ndarray


class _Candidates(NamedTuple):
    """Unexplored branches with their parent path indices (``owners``) and perturbed scores."""

    places: np.ndarray
    pieces: np.ndarray
    owners: np.ndarray
    perturbed: np.ndarray


def _uniform(seeds: np.ndarray) -> np.ndarray:
    return ((batches.mix(seeds) >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52


def _gumbel(draws: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(draws))


def _least_draw(noise: np.ndarray) -> np.ndarray:
    """Return a lower bound on the uniform draw needed to reach the given Gumbel noise.

    The bound includes a margin for rounding error.
    """
    return 1 - 2 * np.exp(-noise.clip(0))


def _derive_seeds(seeds: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    return batches.mix(batches.mix(seeds).view(np.int64) + salt).view(np.int64)


def _unit_bounds(
    vocabulary: Vocabulary, data: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable.take(byte_pairs(data))
    is_boundary[text_bounds] = True
    bounds = np.flatnonzero(is_boundary)
    oversized = np.flatnonzero(np.diff(bounds) > _MAX_UNIT_BYTES)
    n_splits = (bounds[oversized + 1] - bounds[oversized] - 1) // _MAX_UNIT_BYTES
    splits = np.repeat(
        bounds[oversized], n_splits
    ) + _MAX_UNIT_BYTES * batches.concat_ranges(1, n_splits)
    while (is_continuation_byte := data[splits] & 0xC0 == 0x80).any():
        splits -= is_continuation_byte
    return np.insert(bounds, np.repeat(oversized + 1, n_splits), splits)


class Lattice:
    """A lattice of the pieces that can start at each byte of a batch of concatenated texts.

    Texts are split into *units*, mostly words, at byte boundaries that no piece spans. Each
    distinct unit is analysed once and has one node per byte plus a terminal node.

    Attributes:
        shifts: The offset to add to each byte position to get its node index.
        longest: The longest piece that starts at each node, or -1 at a terminal node.
        longest_chance: The probability of that piece, given that a segmentation reaches the node.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array) -> None:
        self.vocabulary = vocabulary
        bounds, data = batches.flatten_string_array(texts)
        is_nonempty = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][is_nonempty], ord(" "))
        self.bounds = bounds + batches.counts_to_offsets(is_nonempty)

        self.cuts = _unit_bounds(vocabulary, data, self.bounds)
        buffers = [None, pa.py_buffer(self.cuts), pa.py_buffer(data)]
        units = pa.Array.from_buffers(pa.large_binary(), len(self.cuts) - 1, buffers)
        units = units.dictionary_encode()

        offsets, unit_bytes = batches.flatten_string_array(units.dictionary)
        unit_bytes = np.insert(unit_bytes, offsets[1:], SEPARATOR)
        ends = offsets[1:] + np.arange(len(offsets) - 1)
        self.first_nodes = (ends - np.diff(offsets)).take(units.indices.to_numpy())
        shifts = (self.first_nodes - self.cuts[:-1]).astype(np.int32)
        self.shifts = np.repeat(shifts, np.diff(self.cuts))
        self.longest = vocabulary.longest_pieces(unit_bytes)
        self.longest[ends] = -1
        self.ahead = np.zeros(len(unit_bytes))
        self.longest_chance = np.ones(len(unit_bytes))
        self._sum_backward(ends, np.diff(offsets))

    def _sum_backward(self, ends: np.ndarray, lengths: np.ndarray) -> None:
        """Run the backward pass, filling in ``ahead`` and ``longest_chance``.

        ``ahead`` is the log of the total weight of all paths from a node to the end of its unit.
        """
        for distance in range(1, lengths.max(initial=0) + 1):
            active_units = np.flatnonzero(lengths >= distance)
            ends = ends.take(active_units)
            lengths = lengths.take(active_units)
            nodes = ends - distance
            active = np.arange(len(nodes))
            pieces = self.longest.take(nodes)
            longest_weights = self._weights(nodes, pieces)
            log_total = longest_weights.copy()
            while len(active):
                pieces = self.vocabulary.shorter.take(pieces)
                remaining = np.flatnonzero(pieces >= 0)
                active = active.take(remaining)
                pieces = pieces.take(remaining)
                weights = self._weights(nodes.take(active), pieces)
                log_total[active] = np.logaddexp(log_total.take(active), weights)
            self.ahead[nodes] = log_total
            self.longest_chance[nodes] = np.exp(longest_weights - log_total)

    def _weights(self, nodes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        next_nodes = nodes + self.vocabulary.lengths.take(pieces)
        return self.vocabulary.scores.take(pieces) + self.ahead.take(next_nodes)

    def _log_chances(self, nodes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the log transition probability of each piece from its node."""
        return self._weights(nodes, pieces) - self.ahead.take(nodes)

    def _nodes_at(self, positions: np.ndarray) -> np.ndarray:
        return positions + self.shifts.take(positions)

    def _choose(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Sample one piece per node by inverse transform sampling, trying the longest first."""
        chosen, draws = self.longest.take(nodes), draws - self.longest_chance.take(
            nodes
        )
        active = np.flatnonzero(draws > 0)
        nodes, draws = nodes.take(active), draws.take(active)
        pieces = self.vocabulary.shorter.take(chosen.take(active))
        while len(active):
            chosen[active] = pieces
            draws -= np.exp(self._log_chances(nodes, pieces))
            pieces = self.vocabulary.shorter.take(pieces)
            remaining = np.flatnonzero((draws > 0) & (pieces >= 0))
            active, nodes, pieces, draws = (
                arr.take(remaining) for arr in (active, nodes, pieces, draws)
            )
        return chosen

    def _complete(
        self,
        path: np.ndarray,
        texts: np.ndarray,
        prefix_ends: np.ndarray,
        seeds: np.ndarray,
    ):
        """Sample the pieces from ``prefix_ends`` onward into ``path``, vectorised over units."""
        first_units = np.searchsorted(self.cuts, prefix_ends, side="right") - 1
        counts = np.searchsorted(self.cuts, self.bounds[texts + 1]) - first_units
        units = batches.concat_ranges(first_units, counts)
        unit_starts = self.cuts.take(units)
        positions = np.maximum(unit_starts, np.repeat(prefix_ends, counts))
        nodes = self.first_nodes.take(units) + positions - unit_starts
        seeds = np.repeat(seeds[texts] - self.bounds[texts], counts)
        while len(positions):
            path[positions] = pieces = self._choose(
                nodes, _uniform((seeds + positions).view(np.uint64))
            )
            lengths = self.vocabulary.lengths.take(pieces)
            positions = positions + lengths
            nodes = nodes + lengths
            remaining = np.flatnonzero(self.longest.take(nodes) >= 0)
            positions = positions.take(remaining)
            nodes = nodes.take(remaining)
            seeds = seeds.take(remaining)

    def _within_reach(
        self, path: _Steps, texts: np.ndarray, prefix_ends: np.ndarray
    ) -> Iterator[_PathSegment]:
        """Yield each path's steps from ``prefix_ends`` until branch probabilities are negligible.

        Steps are yielded in segments of increasing length, and each is scored only once.
        """
        byte_bounds = [self.bounds[texts], prefix_ends, self.bounds[texts + 1]]
        start, suffix_start, end = np.searchsorted(path.places, byte_bounds)
        cursors = start.copy()
        totals = np.zeros(len(texts), np.int64)

        def advance(active: np.ndarray, stop: np.ndarray) -> _PathSegment:
            counts = (np.minimum(stop, end) - cursors)[active]
            step_idx = batches.concat_ranges(cursors[active], counts)
            offsets = batches.counts_to_offsets(counts)
            steps = _Steps(path.places.take(step_idx), path.pieces.take(step_idx))
            log_probs = self._log_chances(self._nodes_at(steps.places), steps.pieces)
            # Fixed-point addition is exact, so a text's sums don't depend on the preceding texts.
            cumsum = batches.counts_to_offsets(
                np.rint(log_probs * _FIXED_POINT_SCALE).astype(np.int64)
            )
            prefix_sums = cumsum[:-1] + np.repeat(
                totals[active] - cumsum[offsets[:-1]], counts
            )
            cursors[active] += counts
            totals[active] += np.diff(cumsum[offsets])
            return _PathSegment(
                steps, np.repeat(active, counts), prefix_sums / _FIXED_POINT_SCALE
            )

        active = np.arange(len(texts))
        advance(active, suffix_start)
        prefix_totals = totals.copy()
        window = suffix_start - start + 128
        yield advance(active, suffix_start + _EARLY_STEPS)
        while len(active):
            yield advance(active, start + window)
            suffix_log_probs = (totals - prefix_totals) / _FIXED_POINT_SCALE
            active, window = (
                np.flatnonzero(
                    (suffix_log_probs > _NEGLIGIBLE_LOG_PROB) & (cursors < end)
                ),
                2 * window,
            )

    def _other_pieces(
        self, nodes: np.ndarray, chosen: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into ``nodes`` and the pieces starting there, excluding ``chosen``."""
        active = np.arange(len(nodes))
        pieces = self.longest.take(nodes)
        alternatives = [(active[:0], pieces[:0])]
        while len(active):
            alternative_idx = np.flatnonzero(pieces != chosen.take(active))
            alternatives.append(
                (active.take(alternative_idx), pieces.take(alternative_idx))
            )
            pieces = self.vocabulary.shorter.take(pieces)
            remaining = np.flatnonzero(pieces >= 0)
            active = active.take(remaining)
            pieces = pieces.take(remaining)
        return tuple(map(np.concatenate, zip(*alternatives)))

    def _candidates(
        self,
        segment: _PathSegment,
        texts: np.ndarray,
        seeds: np.ndarray,
        thresholds: np.ndarray,
    ) -> _Candidates:
        """Return a segment's branches, pruning any with too little noise to pass the threshold."""
        (positions, chosen), path_idx, prefix_log_probs = segment
        nodes = self._nodes_at(positions)
        step_idx, pieces = self._other_pieces(nodes, chosen)
        seeds = _derive_seeds(
            seeds[texts].take(path_idx), positions - self.bounds[texts].take(path_idx)
        )
        draws = _uniform(seeds.take(step_idx) + pieces)
        viable = np.flatnonzero(
            draws
            >= _least_draw(thresholds.take(path_idx) - prefix_log_probs).take(step_idx)
        )
        step_idx, pieces, draws = (
            arr.take(viable) for arr in (step_idx, pieces, draws)
        )
        perturbed = (
            prefix_log_probs.take(step_idx)
            + self._log_chances(nodes.take(step_idx), pieces)
            + _gumbel(draws)
        )
        return _Candidates(
            positions.take(step_idx), pieces, path_idx.take(step_idx), perturbed
        )

    def _turns(
        self,
        steps: _Steps,
        popped: np.ndarray,
        prefix_ends: np.ndarray,
        seeds: np.ndarray,
        count: int,
    ) -> np.ndarray:
        """Return agenda entries for each completed path's top ``count`` unexplored branches."""
        texts = popped["text"]
        thresholds = np.full(len(popped), -np.inf)
        top_k = _Candidates(*np.zeros((3, 0), int), np.zeros(0))
        for segment in self._within_reach(steps, texts, prefix_ends):
            candidates = self._candidates(segment, texts, seeds, thresholds)
            candidates = _Candidates(*map(np.append, top_k, candidates))
            best_idx = _top_k_per_group(candidates.owners, candidates.perturbed, count)
            top_k = _Candidates(*(arr[best_idx] for arr in candidates))
            # Once a path has `count` branches, a new one must outscore the lowest of them.
            thresholds[np.bincount(top_k.owners, minlength=len(popped)) == count] = (
                np.inf
            )
            np.minimum.at(thresholds, top_k.owners, top_k.perturbed)
        branches = popped[top_k.owners]
        branches["place"], branches["piece"] = top_k.places, top_k.pieces
        branches["key"] = -np.logaddexp(-branches["key"], -top_k.perturbed)
        return branches

    def sample(self, seeds: np.ndarray, count: int) -> tuple[list[Sample], np.ndarray]:
        """Sample up to ``count`` distinct segmentations per text.

        Returns:
            The samples and each text's threshold: the key of its best unsampled segmentation, or
            negative infinity if all of its segmentations were sampled.
        """
        texts = np.arange(len(seeds))
        unit_texts = batches.offsets_to_parent_indices(
            np.searchsorted(self.cuts, self.bounds)
        )
        log_total = np.bincount(
            unit_texts, self.ahead.take(self.first_nodes), len(texts)
        )
        paths = np.full((count, self.bounds[-1]), -1, np.int32)
        popped = np.zeros(len(texts), _BRANCH_DTYPE)
        agenda = np.zeros(0, _BRANCH_DTYPE)
        samples = []
        popped["text"], popped["key"] = texts, _gumbel(_uniform(seeds))
        for sample_idx, path in enumerate(paths):
            texts = popped["text"]
            starts = self.bounds[texts]
            if sample_idx:
                prefix = batches.concat_ranges(starts, popped["place"] - starts)
                path[prefix] = paths[
                    np.repeat(popped["path"], popped["place"] - starts), prefix
                ]
                path[popped["place"]] = popped["piece"]
                starts = popped["place"] + self.vocabulary.lengths[popped["piece"]]
            self._complete(path, texts, starts, _derive_seeds(seeds, 2 * sample_idx))

            positions = np.flatnonzero(path >= 0)
            pieces = path.take(positions)
            offsets = np.append(
                np.searchsorted(positions, self.bounds[texts]), len(positions)
            )
            scores = self.vocabulary.scores.take(pieces)
            log_weight = np.bincount(
                batches.offsets_to_parent_indices(offsets), scores, len(texts)
            )
            log_probability = np.minimum(log_weight - log_total[texts], 0.0)
            samples.append(
                Sample(texts, batches.to_list_array(offsets, pieces), log_probability)
            )

            popped["path"] = sample_idx
            noise_seeds = _derive_seeds(seeds, 2 * sample_idx + 1)
            branches = self._turns(
                _Steps(positions, pieces),
                popped,
                starts,
                noise_seeds,
                count - sample_idx,
            )
            agenda = np.concatenate([agenda, branches])
            best_idx = _top_k_per_group(agenda["text"], agenda["key"], 1)
            popped = agenda[best_idx]
            agenda = np.delete(agenda, best_idx)
        thresholds = np.full(len(seeds), -np.inf)
        thresholds[popped["text"]] = popped["key"]
        return samples, thresholds


def _top_k_per_group(group_ids: np.ndarray, keys: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the top ``count`` keys per group, ordered by rank and then group."""
    keys, top_indices = keys.copy(), []
    for _ in range(count):
        group_max = np.full(group_ids.max(initial=0) + 1, np.finfo(float).min)
        np.maximum.at(group_max, group_ids, keys)
        max_idx = np.flatnonzero(keys == group_max[group_ids])
        top_indices.append(max_idx[np.unique(group_ids[max_idx], return_index=True)[1]])
        keys[top_indices[-1]] = -np.inf
    return np.concatenate(top_indices)


def log_inclusion(log_probability: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """Return the log probability that a segmentation's perturbed score exceeds the threshold."""
    margin = log_probability - threshold
    return np.where(
        margin < -30, margin, np.log(-np.expm1(-np.exp(margin.clip(-30, 30))))
    )
