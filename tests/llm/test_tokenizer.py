import json
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courtcast.llm import tokenizer as tokenizing
from courtcast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from courtcast.llm.tokenizer import CachedTokenizer, tokenizer_file

# Synthetic fragments that exercise split boundaries: whitespace, combining marks and contractions.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　\0",
    *"aZséÉßİΣж×÷0.,!$\"')|<",
    *("́", "ᄀ", "ᅡ", "語", "😀", "'ll", "word", "  ", "<|endoftext|>"),
]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def both(request):
    definition = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    return CachedTokenizer(definition), Tokenizer.from_str(definition)


def assert_same_ids(cached, library, texts):
    ids, offsets = cached.encode(pa.array(texts, pa.string()), end_id=7)
    expected = [
        library.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == expected


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=12
    )
)
def test_splitting_preserves_token_ids(both, texts):
    assert_same_ids(*both, texts)


def test_added_tokens_adjacent_to_whitespace(both):
    added_tokens = [
        token.content for token in both[1].get_added_tokens_decoder().values()
    ]
    whitespace = [
        "".join(run) for length in range(4) for run in product(" \n\t", repeat=length)
    ]
    variants = [*added_tokens, *map(str.upper, added_tokens), added_tokens[0][:-1]]
    parts = product(
        ["", "End."],
        whitespace,
        variants,
        whitespace[:13],
        ["", "Next", added_tokens[0]],
    )
    assert_same_ids(*both, ["".join(text) for text in parts])


def test_low_code_points_match_library_encoding(both):
    chars = [chr(code_point) for code_point in range(0x600)]
    assert_same_ids(*both, [f"{c} {c}x y{c}, {c}{c}.\n{c}e" for c in chars])


def test_handles_full_cache_and_hash_collisions(both, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_CACHED_PIECES", 5)
    monkeypatch.setattr(tokenizing, "_PIECES_AT_ONCE", 4)
    monkeypatch.setattr(tokenizing, "_TABLE_CELLS", 3)
    _, library = both
    texts = ["one two three four five six seven one two", "", "eight one"]
    assert_same_ids(CachedTokenizer(library.to_str()), library, texts)


def test_encodes_whole_texts_when_splitting_is_unsafe():
    definition = json.loads(
        Path(tokenizer_file(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    modified_json = json.dumps(definition)
    assert_same_ids(
        CachedTokenizer(modified_json),
        Tokenizer.from_str(modified_json),
        ["One, two.\nThree", ""],
    )
