import heapq
import zlib
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from courtcast.llm import queries
from courtcast.llm.batches import lengths_to_offsets
from courtcast.llm.huffman import HuffmanCode, compute_code_lengths
from courtcast.llm.token_shards import read_token_shards, write_token_shards
from courtcast.llm.tokenizer import tokenizer_file
from tests.llm import made_up

TOKENIZER = tokenizer_file(queries.BYTE_TOKENIZER)


def encode_to_token_bytes(texts):
    encodings = Tokenizer.from_file(TOKENIZER).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 0], "<u4").tobytes() for encoding in encodings]


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=20))
def test_code_cost_matches_huffman_when_length_limit_is_not_reached(counts):
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert np.array(counts) @ compute_code_lengths(np.array(counts), 20) == cost


def test_length_limited_code_is_optimal():
    counts = np.array([1, 1, 2, 4, 8, 100])
    feasible_lengths = (
        c for c in product((1, 2, 3), repeat=6) if sum(2.0**-bits for bits in c) <= 1
    )
    lengths = compute_code_lengths(counts, 3)
    assert lengths.max() == 3
    assert counts @ lengths == min(counts @ candidate for candidate in feasible_lengths)
    with pytest.raises(ValueError):
        compute_code_lengths(counts, 2)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 40), min_size=1, max_size=60), min_size=1, max_size=6
    ),
    st.integers(1, 9),
    st.sampled_from([6, 12, 20]),
)
def test_encode_decode_round_trip(documents, block_tokens, max_bits):
    ids = np.concatenate(documents)
    offsets = lengths_to_offsets(list(map(len, documents)))
    skewed_counts = np.bincount(ids) << np.arange(ids.max() + 1)
    code = HuffmanCode(compute_code_lengths(skewed_counts, max_bits), block_tokens)
    assert code.decode(*code.encode(ids, offsets), offsets).tolist() == ids.tolist()


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([2, 1, 3, 3], np.uint8), block_tokens=2)
    data, _, checkpoints = code.encode(np.array([0, 1, 2, 3, 1]), np.array([0, 5]))
    assert (
        "".join(map(str, np.unpackbits(data)))
        == "10" + "0" + "110" + "111" + "0" + "000000"
    )
    assert checkpoints.tolist() == [0, 3, 9]
    assert code.decode_blocks(data, checkpoints[1:2], np.array([2])).tolist() == [2, 3]


def test_edge_cases_round_trip_in_order_and_corruption_is_detected(spark, tmp_path):
    rows = made_up.make_edge_case_documents()
    path = tmp_path / "my corpus"
    docs = made_up.create_documents_df(spark, rows)
    write_token_shards(docs, str(path), TOKENIZER, 0, max_code_bits=12, block_tokens=7)
    decoded_rows = read_token_shards(spark, str(path)).orderBy("start").collect()

    doc_ids, texts = zip(*rows)
    actual = [(row.doc_id, bytes(row.ids)) for row in decoded_rows]
    assert made_up.sort_rows(actual) == made_up.sort_rows(
        zip(doc_ids, encode_to_token_bytes(texts))
    )
    assert [row.doc_id for row in decoded_rows] == [
        None,
        None,
        *sorted(filter(None, doc_ids)),
    ]
    assert [row.start for row in decoded_rows] == lengths_to_offsets(
        [row.n_tokens for row in decoded_rows]
    )[:-1].tolist()

    with pytest.raises(FileExistsError):
        write_token_shards(docs, str(path), TOKENIZER, 0)
    shard = max(path.glob("*.huff"))
    # Flip one bit to simulate corruption.
    shard.write_bytes(shard.read_bytes()[:-1] + bytes([shard.read_bytes()[-1] ^ 128]))
    with pytest.raises(PythonException, match="damaged"):
        read_token_shards(spark, str(path)).collect()


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_text_round_trips(spark, tmp_path, rows):
    write_token_shards(
        made_up.create_documents_df(spark, rows), str(tmp_path), TOKENIZER, 0
    )
    decoded_rows = read_token_shards(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, decoded_rows)) == [
        (doc_id, doc_id - 1, 1, bytes(4)) for doc_id, _ in rows
    ]


def test_query_matches_reference_tokenizer(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(made_up.read_rows(sample_dir, "documents", "doc_id", "text"))
    )
    token_bytes = encode_to_token_bytes(texts)
    lengths = [len(packed) // 4 for packed in token_bytes]
    expected = zip(
        doc_ids,
        lengths_to_offsets(lengths).tolist(),
        lengths,
        map(zlib.crc32, token_bytes),
    )
    actual = queries.huffman_token_shards(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == list(expected)


def test_query_does_not_split_blank_line_before_added_token(spark, tmp_path):
    texts = ["\n\n<|endoftext|>", "The end.\n\n<|endoftext|>Next", "After."]
    folder = made_up.write_table(
        tmp_path, "documents", enumerate(texts), made_up.DOCUMENTS_SCHEMA
    )
    actual = sorted(queries.huffman_token_shards(spark, folder).collect())
    assert [row[:3] for row in actual] == [(0, 0, 3), (1, 3, 7), (2, 10, 3)]
    assert [row.ids_crc32 for row in actual] == list(
        map(zlib.crc32, encode_to_token_bytes(texts))
    )
