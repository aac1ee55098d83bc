import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from courtcast.llm import queries
from courtcast.llm.packing import (
    SumOfSquaresPacker,
    pack_documents,
    build_padded_sequences,
)
from courtcast.llm.tokenizer import tokenizer_file
from tests.llm import made_up

TOKENIZER = tokenizer_file(queries.WORD_TOKENIZER)


def token_ids(rows):
    encodings = Tokenizer.from_file(TOKENIZER).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, [*encoding.ids, 2]) for (doc_id, _), encoding in zip(rows, encodings)
    ]


def get_contiguous_fill_lengths(pieces):
    fill_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == fill_lengths[piece.sequence_id] and piece.length > 0
        fill_lengths[piece.sequence_id] += piece.length
    return fill_lengths


def test_each_placement_minimizes_sum_of_squares():
    capacity, rng, level_counts = 20, random.Random(0), Counter()
    packer = SumOfSquaresPacker(capacity)
    for position in range(500):
        length = rng.randint(1, capacity)

        def simulate_placement(level):
            updated_counts = level_counts - Counter([level]) + Counter([level + length])
            return Counter(
                {
                    fill: count
                    for fill, count in updated_counts.items()
                    if fill < capacity
                }
            )

        candidate_levels = [
            level for level in [0, *level_counts] if level + length <= capacity
        ]
        best_level = min(
            candidate_levels,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level).values()),
                -level,
            ),
        )
        assert packer.place(position, length) == best_level
        level_counts = simulate_placement(best_level)


def test_perfectly_packable_sizes_use_near_optimal_bin_count():
    packer = SumOfSquaresPacker(9)
    rng = random.Random(1)
    lengths = [rng.choice([2, 3]) for _ in range(3000)]
    for position, length in enumerate(lengths):
        packer.place(position, length)
    assert len(packer.close(max_gap=9)) <= sum(lengths) / 9 + 8


def test_packs_every_token_exactly_once_including_edge_cases(spark):
    rows = made_up.make_edge_case_documents() + [
        (n, made_up.generate_text(n, n % 50)) for n in range(200)
    ]
    docs = made_up.create_documents_df(spark, rows)
    packed_df = pack_documents(
        docs, TOKENIZER, 2, capacity=128, max_gap=0, pool_tokens=2000
    )
    pieces = packed_df.collect()

    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + offset, token)
        for piece in pieces
        for offset, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    assert packed_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in token_ids(rows)
        for indexed_token in enumerate(ids)
    )
    fill_lengths = get_contiguous_fill_lengths(pieces)
    assert (
        max(fill_lengths.values()) == 128
        and sum(fill < 128 for fill in fill_lengths.values()) <= 6
    )

    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(packed_df, 9, 128).collect()
    }
    for piece in pieces:
        ids = sequences[piece.sequence_id].ids
        assert ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
        padding = np.frombuffer(ids, "<u4")[fill_lengths[piece.sequence_id] :]
        assert padding.tolist() == [9] * (128 - fill_lengths[piece.sequence_id])


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(made_up.create_documents_df(spark, []), TOKENIZER, 2).collect()
        == []
    )


def test_query_limits_padding_and_document_splits_without_shuffling(spark, sample_dir):
    tokens_by_doc = dict(
        token_ids(made_up.read_rows(sample_dir, "documents", "doc_id", "text"))
    )
    result_df = queries.packed_pieces(spark, sample_dir)
    pieces = result_df.collect()
    for piece in pieces:
        expected_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(tokens_by_doc[piece.doc_id]),
        )
    fill_lengths = get_contiguous_fill_lengths(pieces)
    assert (
        sum(fill_lengths.values())
        == sum(map(len, tokens_by_doc.values()))
        > 0.99 * 4096 * len(fill_lengths)
    )
    assert len({p.doc_id for p in pieces if p.start % 4096}) < 0.1 * len(tokens_by_doc)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
