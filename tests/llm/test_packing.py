import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from random import Random

import numpy as np
import pytest

from bookmart.llm import packing, queries
from bookmart.llm.queries import PACKING_VOCABULARY
from bookmart.llm.tokens import TOKEN_ID_DTYPE
from tests.helpers import bag, create_df
from tests.llm.corpus import create_documents_df, ids_of, edge_case_rows


def get_sequence_lengths(pieces: list, capacity: int) -> list[int]:
    """Return the token count of each sequence, asserting that none has gaps or overlaps."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(sequences) == list(range(len(sequences)))
    token_counts = []
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        token_counts.append(sum(lengths))
    assert max(token_counts) <= capacity
    return token_counts


@pytest.mark.parametrize("seed", range(30))
def test_best_fill_minimizes_unused_capacity(seed):
    rng = Random(seed)
    available = {
        length: rng.randrange(4) for length in sorted(rng.sample(range(1, 40), 5))
    }
    capacity = rng.randrange(80)
    selected = packing.find_best_fill(capacity, list(available), available)
    candidates = product(
        *[range(0, length * n + 1, length) for length, n in available.items()]
    )
    assert selected <= Counter(available)
    assert sum(selected.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


def test_plan_beats_first_fit_decreasing_and_has_bounded_pattern_count():
    assert sum(p.repeats for p in packing.plan_sequences({4: 200, 3: 400}, 10)) == 200
    histogram = {length: 10**12 // length for length in range(1, 129)}
    patterns = packing.plan_sequences(histogram, 128)
    packed_counts = Counter()
    for counts, repeats in patterns:
        packed_counts.update(
            {length: count * repeats for length, count in counts.items()}
        )
    assert packed_counts == histogram
    assert len(patterns) < 3 * 128


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        packing.plan_sequences({length: 1}, 10)


def test_every_token_is_in_exactly_one_piece(spark, data_dir, given_documents):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    expected = []
    for doc_id, doc in given_documents.items():
        ids = np.array(ids_of(doc["text"], PACKING_VOCABULARY), TOKEN_ID_DTYPE)
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)))
    assert bag(piece[:5] for piece in pieces) == bag(expected)
    token_counts = get_sequence_lengths(pieces, 2048)
    assert sum(token_counts) >= 0.995 * 2048 * len(token_counts)


@pytest.mark.usefixtures("many_tasks")
def test_edge_case_rows_round_trip_through_padded_sequences(spark):
    packed = packing.pack_documents(
        create_documents_df(spark, edge_case_rows()), PACKING_VOCABULARY, 500
    )
    actual = Counter()
    for sequence in packing.assemble_sequences(
        packed, pad_id=9, capacity=500
    ).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 500 - sequence.n_tokens
        assert ids[sequence.n_tokens :] == [9] * padding
        for offset, doc_id, start, length in sequence.pieces:
            actual[doc_id, start, *ids[offset : offset + length]] += 1
    encoded = [(row[0], ids_of(row[1], PACKING_VOCABULARY)) for row in edge_case_rows()]
    assert actual == Counter(
        (doc_id, start, *ids[start : start + 500])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 500)
    )


@pytest.mark.usefixtures("many_tasks")
def test_assignment_is_independent_of_partitioning_with_skewed_lengths(spark):
    rows = [(n, 0, 7 if n % 2 else n % 32 + 1, "stale") for n in range(600)]
    pieces = create_df(
        spark, "doc_id long, start long, length long, offset string", rows
    )
    assigned = packing.assign_sequences(pieces, 32).collect()
    assert bag(assigned) == bag(packing.assign_sequences(pieces.repartition(5), 32))
    assert sum(get_sequence_lengths(assigned, 32)) == sum(row[2] for row in rows)


def test_empty_input_returns_no_sequences(spark):
    packed = packing.pack_documents(create_documents_df(spark, []), PACKING_VOCABULARY)
    assert packing.assemble_sequences(packed).collect() == []
