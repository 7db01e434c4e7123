"""Test segmentation sampling against exhaustive enumeration, and encode/decode round trips."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from reprobe.llm import lattice, queries, segmentation
from reprobe.llm.lattice import Lattice, log_inclusion
from reprobe.llm.pieces import SEPARATOR
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_records, collect_sorted_rows


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return queries.read_vocabulary(tokenizer_dir)


def enumerate_segmentations(vocabulary, text):
    """Return the probability of each segmentation of an ASCII text into normal pieces."""
    piece_to_id = {
        surface: n for n, surface in enumerate(vocabulary.surfaces.to_pylist())
    }

    def iter_segmentations(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if suffix[:end] in piece_to_id:
                yield from (
                    (piece_to_id[suffix[:end]], *tail)
                    for tail in iter_segmentations(suffix[end:])
                )

    segmentations = iter_segmentations(f" {text}".encode())
    weights = {ids: np.exp(vocabulary.scores[list(ids)].sum()) for ids in segmentations}
    total = sum(weights.values())
    return {ids: weight / total for ids, weight in weights.items()}


def draw(vocabulary, texts, seeds, num_samples):
    """Map each text index to its samples as (ids, log probability, log inclusion probability)."""
    samples, thresholds = Lattice(vocabulary, pa.array(texts)).sample(
        np.array(seeds), num_samples
    )
    samples_by_text = defaultdict(list)
    for text_indices, pieces, log_probs in samples:
        log_inclusion_probs = log_inclusion(log_probs, thresholds[text_indices])
        for text_index, ids, *scores in zip(
            text_indices, pieces.to_pylist(), log_probs, log_inclusion_probs
        ):
            samples_by_text[text_index].append((tuple(ids), *scores))
    return samples_by_text


def count_scored_and_sampled_pieces(vocabulary, texts, seeds):
    """Return the numbers of pieces scored and sampled when drawing three samples per text."""
    batch_sizes = []

    class CountingLattice(Lattice):
        def _log_chances(self, nodes, pieces):
            batch_sizes.append(len(pieces))
            return super()._log_chances(nodes, pieces)

    samples, _ = CountingLattice(vocabulary, pa.array(texts)).sample(np.array(seeds), 3)
    return sum(batch_sizes), sum(len(sample.pieces.flatten()) for sample in samples)


def test_requesting_excess_samples_returns_each_segmentation_once(vocabulary):
    expected = enumerate_segmentations(vocabulary, "in an")
    (samples,) = draw(vocabulary, ["in an"], [1], len(expected) + 5).values()
    assert len(samples) == len(expected) > 10
    probs = {ids: np.exp(log_prob) for ids, log_prob, _ in samples}
    assert probs == pytest.approx(expected, rel=1e-9, abs=0)
    assert [log_inclusion_prob for *_, log_inclusion_prob in samples] == pytest.approx(
        [0] * len(expected)
    )


def test_sample_frequencies_match_sampling_without_replacement(tokenizer_dir):
    vocabulary = queries.read_vocabulary(tokenizer_dir, alpha=0.3)
    text, num_trials = "erorst inandre", 20_000
    probs = enumerate_segmentations(vocabulary, text)
    trials = draw(vocabulary, [text] * num_trials, range(num_trials), 3).values()
    assert all(len({ids for ids, *_ in samples}) == 3 for samples in trials)
    first_counts, second_counts = (
        Counter(samples[rank][0] for samples in trials) for rank in (0, 1)
    )
    estimates = Counter()
    for ids, prob, log_inclusion_prob in (
        sample for samples in trials for sample in samples
    ):
        estimates[ids] += np.exp(prob - log_inclusion_prob) / num_trials
    total_odds = sum(prob / (1 - prob) for prob in probs.values())
    assert max(probs.values()) < 0.9
    for ids, prob in Counter(probs).most_common(8):
        assert first_counts[ids] / num_trials == pytest.approx(prob, abs=0.012)
        second_prob = prob * (total_odds - prob / (1 - prob))
        assert second_counts[ids] / num_trials == pytest.approx(second_prob, abs=0.012)
        assert estimates[ids] == pytest.approx(prob, abs=0.012)


def test_samples_are_independent_of_other_texts_in_batch(vocabulary):
    unbatched = draw(vocabulary, [generate_text(1)], [7], 3)[0]
    batched = draw(
        vocabulary,
        [generate_text(2), "", generate_text(1), generate_text(1)],
        [1, 2, 7, 8],
        3,
    )
    assert batched[2] == unbatched != batched[3]


def test_low_entropy_text_adds_no_work_for_other_texts_in_batch(vocabulary):
    texts = [generate_text(seed) for seed in range(20)]
    digits = "0123456789" * 2000
    texts_cost, _ = count_scored_and_sampled_pieces(vocabulary, texts, range(20))
    digits_cost, _ = count_scored_and_sampled_pieces(vocabulary, [digits], [20])
    combined_cost, _ = count_scored_and_sampled_pieces(
        vocabulary, [*texts, digits], range(21)
    )
    assert combined_cost == texts_cost + digits_cost


def test_deterministic_steps_are_scored_once(vocabulary):
    num_scored, num_sampled = count_scored_and_sampled_pieces(
        vocabulary, ["0123456789" * 2000], [1]
    )
    assert num_scored <= num_sampled


@pytest.mark.parametrize("count", [1, 3, 8])
def test_branch_pruning_does_not_change_samples(vocabulary, monkeypatch, count):
    texts = ["7" * n + generate_text(n) for n in range(300)]
    pruned_samples = draw(vocabulary, texts, range(300), count)
    monkeypatch.setattr(lattice, "_least_draw", np.zeros_like)
    assert pruned_samples == draw(vocabulary, texts, range(300), count)


def test_longest_pieces_match_brute_force(vocabulary):
    data = (
        f"{generate_text(1)[:300]} a\tb größer 東京 \U0001f9ea    x".encode()
        + bytes([SEPARATOR])
    )
    piece_to_id = {
        surface: n for n, surface in enumerate(vocabulary.surfaces.to_pylist())
    }
    prefixes_by_offset = (
        [data[offset : offset + size] for size in range(64, 0, -1)]
        for offset in range(len(data))
    )
    expected = [
        next(piece_to_id[prefix] for prefix in prefixes if prefix in piece_to_id)
        for prefixes in prefixes_by_offset
    ]
    assert vocabulary.longest_pieces(np.frombuffer(data, np.uint8)).tolist() == expected


def test_edge_case_rows_round_trip_through_decode_and_sentencepiece(
    spark, vocabulary, tokenizer_dir
):
    encoded = segmentation.encode(make_edge_case_documents(spark), vocabulary)
    rows = collect_records(segmentation.decode(encoded, vocabulary))
    expected = Counter((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)
    assert (
        Counter((row.doc_id, row.text) for row in rows if row.sample == 0) == expected
    )
    model = sentencepiece.SentencePieceProcessor(
        os.path.join(tokenizer_dir, queries.SENTENCEPIECE_MODEL_FILE)
    )
    for row in rows:
        assert row.round_trip and (row.doc_id, row.text) in expected
        assert model.decode([1, *row.piece_ids]) == row.text
        assert row.log_probability <= 0 and row.log_inclusion <= 0
    duplicate_counts = Counter(tuple(row.piece_ids) for row in rows if row.doc_id == 50)
    assert list(duplicate_counts.values()) == [2, 2, 2]


def test_decode_handles_invalid_piece_ids(spark, vocabulary):
    utf8_lead_byte_id = 3 + 0xC3
    id_lists = [None, [], [None, -1, 10**6, 1, 2], [utf8_lead_byte_id]]
    df = spark.createDataFrame(
        pa.table({"piece_ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )
    texts = collect_sorted_rows(segmentation.decode(df, vocabulary), "text")
    assert texts == [(None,), ("",), ("",), ("�",)]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert segmentation.encode(documents(spark, []), vocabulary).isEmpty()
