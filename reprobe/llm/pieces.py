"""A SentencePiece vocabulary stored as flat arrays for vectorized prefix matching."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from reprobe.llm import batches

# This byte never occurs in UTF-8 text, so no piece can match across it.
SEPARATOR = 0xFF

_SPACE_MARK = "▁"


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Encode each pair of adjacent bytes as ``256 * first + second``."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


@dataclass(frozen=True)
class _Trie:
    """An array-backed byte trie rooted at node 0.

    ``children[bases[node] + byte]`` is a valid child only if its ``parents`` entry is ``node``.
    """

    bases: np.ndarray
    children: np.ndarray
    parents: np.ndarray

    def deepest(self, data: np.ndarray) -> np.ndarray:
        """Return the deepest node matched from each position. ``data`` must end in a separator."""
        deepest = np.zeros(len(data), np.int32)
        deepest[:-1] = self._by_pair.take(byte_pairs(data))
        return self._descend(
            data, deepest, np.flatnonzero(self.parents.take(deepest) > 0), 2
        )

    @cached_property
    def _by_pair(self) -> np.ndarray:
        """Lookup table of the deepest node per byte pair, to skip the two most expensive steps."""
        data = np.full((1 << 16, 3), SEPARATOR, np.uint8)
        data[:, 0], data[:, 1] = np.divmod(np.arange(1 << 16), 256)
        roots = np.zeros(data.size, np.int32)
        positions = np.arange(0, data.size, 3)
        return self._descend(data.ravel(), roots, positions, 0).take(positions)

    def _descend(
        self, data: np.ndarray, deepest: np.ndarray, positions: np.ndarray, depth: int
    ) -> np.ndarray:
        """Extend the ``depth``-byte matches at ``positions``, updating ``deepest`` in place."""
        nodes = deepest.take(positions)
        while len(positions):
            next_nodes = self.children.take(
                self.bases.take(nodes) + data[depth:].take(positions)
            )
            matched = np.flatnonzero(self.parents.take(next_nodes) == nodes)
            positions = positions.take(matched)
            nodes = next_nodes.take(matched)
            depth = depth + 1
            deepest[positions] = nodes
        return deepest


def _build_trie(nodes: dict[bytes, int]) -> _Trie:
    """Build a trie from a mapping of byte strings to node ids, which must include every prefix."""
    parents = np.array(
        [nodes[prefix[:-1]] if prefix else -1 for prefix in nodes], np.int32
    )
    labels = np.array([prefix[-1] for prefix in nodes if prefix], np.int64)
    min_labels = np.full(len(nodes), 256)
    max_labels = np.full(len(nodes), -1)
    np.minimum.at(min_labels, parents[1:], labels)
    np.maximum.at(max_labels, parents[1:], labels)
    offsets = batches.counts_to_offsets((max_labels - min_labels + 1).clip(0)) + 256
    bases = (offsets[:-1] - min_labels).astype(np.int32)
    children = np.zeros(offsets[-1] + 256, np.int32)
    children[bases[parents[1:]] + labels] = np.arange(1, len(nodes))
    return _Trie(bases, children, parents)


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or convert BPE ranks to log probabilities by Zipf's law."""
    if (scores != np.round(scores)).any():
        return scores
    ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
    return -np.log(ranks * (1 / ranks).sum())


class Vocabulary:
    """A model's pieces, indexed by id. Spaces are stored literally to keep encoding unambiguous.

    Attributes:
        surfaces: The bytes that each piece represents; empty for control pieces.
        lengths: The length of each surface in bytes.
        scores: Each piece's log probability multiplied by ``alpha``. A lower ``alpha`` gives more
            varied sampled segmentations. Byte pieces get the minimum score.
        shorter: The id of the longest piece that is a proper prefix of each piece, or -1.
        joinable: Whether any piece contains a byte pair, indexed by ``256 * first + second``.
    """

    def __init__(self, model_file: str, alpha: float = 1.0) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        surfaces = [b""] * model.get_piece_size()
        normal_ids = {}
        fallback_ids = {}
        for piece_id in range(len(surfaces)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces[piece_id] = bytes.fromhex(piece[3:-1])
                fallback_ids[surfaces[piece_id]] = piece_id
            elif not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces[piece_id] = piece.replace(_SPACE_MARK, " ").encode()
                normal_ids[surfaces[piece_id]] = piece_id
        if len(fallback_ids) != 256:
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text"
            )

        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.lengths = np.array([len(surface) for surface in surfaces])
        normal_scores = alpha * _log_probabilities(
            np.array(model.get_score(list(normal_ids.values())))
        )
        self.scores = np.full(len(surfaces), normal_scores.min())
        self.scores[list(normal_ids.values())] = normal_scores
        self.joinable = np.zeros(1 << 16, bool)
        self.joinable[
            [a << 8 | b for text in normal_ids for a, b in zip(text, text[1:])]
        ] = True

        longest_match = {b"": -1}
        for prefix in sorted(
            {text[: end + 1] for text in normal_ids for end in range(len(text))}
        ):
            longest_match[prefix] = normal_ids.get(prefix, longest_match[prefix[:-1]])
        self.shorter = np.array(
            [longest_match[surface[:-1]] for surface in surfaces], np.int32
        )
        self._trie = _build_trie(
            {prefix: node for node, prefix in enumerate(longest_match)}
        )
        self._longest = np.array(list(longest_match.values()), np.int32)
        self._fallback = np.array(
            [piece_id for _, piece_id in sorted(fallback_ids.items())], np.int32
        )

    def longest_pieces(self, data: np.ndarray) -> np.ndarray:
        """Return the id of the longest piece starting at each byte, or its byte fallback id."""
        piece_ids = self._longest.take(self._trie.deepest(data))
        return np.where(piece_ids >= 0, piece_ids, self._fallback.take(data))

    def decode(self, piece_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added by encoding."""
        counts = pc.list_value_length(piece_ids).fill_null(0).to_numpy()
        piece_offsets, data = batches.flatten_string_array(
            self.surfaces.take(pc.list_flatten(piece_ids))
        )
        text_offsets = piece_offsets[batches.counts_to_offsets(counts)]
        buffers = [None, pa.py_buffer(text_offsets), pa.py_buffer(data)]
        texts = pa.Array.from_buffers(pa.large_binary(), len(counts), buffers)
        without_first_byte = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), without_first_byte, texts)
