"""Tokenisation with the ``tokenizers`` library, caching the token ids of each distinct word."""

import os
import string
from array import array
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from courtcast.llm.batches import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)

_TABLE_CELLS = 1 << 22
_MAX_CACHED_PIECES = 1_500_000
_MAX_CACHED_BYTES = 24 << 20
_PIECES_AT_ONCE = 1 << 20
_NOT_PLAIN = "\uffff"
# End of the Latin, Greek and Cyrillic ranges; letters of some later scripts combine when normalised.
_LAST_PLAIN_LETTER = 0x52F

# Sample text that exercises every type of word boundary.
_PROBE_TEXT = (
    "One, two.  It's 3.14!\nÉtude; café,\n\n  x:y \n z?.. camelCase$$ ΟΔΟΣ end. "
)

_BLANK = 1
_LINE_BREAK = 2
_SOLID = 4
_LETTER = 8
_STOP = 16
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[list(b" \n")] |= _BLANK
_BYTE_KINDS[list(b"\n")] |= _LINE_BREAK
_BYTE_KINDS[list(string.ascii_letters.encode())] |= _LETTER
_BYTE_KINDS[list(b'.,;:!?#$%&*)"')] |= _STOP
# UTF-8 lead bytes that cannot start whitespace. Multi-byte whitespace starts with C2 or E1 to E3.
_BYTE_KINDS[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] |= _SOLID


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _TranslationTable(dict):
    """A ``str.translate`` table that maps a plain word to its normalised, pre-tokenised form."""

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        super().__init__({ord(" "): self._spelt(" a").removesuffix("a")})

    def __missing__(self, code_point: int) -> str:
        is_plain = code_point <= _LAST_PLAIN_LETTER and chr(code_point).isalpha()
        normalized = self._spelt(f"a{chr(code_point)}a") if is_plain else _NOT_PLAIN
        self[code_point] = normalized.removeprefix("a").removesuffix("a")
        return self[code_point]

    def _spelt(self, text: str) -> str:
        text = (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )
        words = (
            self._splitter.pre_tokenize_str(text) if self._splitter is not None else []
        )
        return words[0][0] if len(words) == 1 else _NOT_PLAIN


class CachedTokenizer:
    """Compute the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` several times faster.

    Texts are split at the boundaries that word-based pre-tokenizers use, and the token ids of each
    distinct piece are stored in a bounded cache. Plain words are passed directly to the underlying
    model to skip expensive offset tracking. If either optimisation would change a tokenizer's ids,
    it falls back to encoding whole texts. Texts containing an added token are also encoded whole,
    because the library splits on those first and then treats the adjacent whitespace differently.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._forget()

    @cached_property
    def library(self) -> Tokenizer:
        """The underlying tokenizer, single-threaded because Spark provides the parallelism."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def n_ids(self) -> int:
        """The size of the vocabulary."""
        return self.library.get_vocab_size()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and text offsets, ending each text with ``end_id`` if set."""
        ids, offsets = (
            self._encode_mixed(texts) if self._may_cut else self._encode_whole(texts)
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    @cached_property
    def _may_cut(self) -> bool:
        piecewise_ids = self._encode_cut(pa.array([_PROBE_TEXT]))[0].tolist()
        self._forget()
        return piecewise_ids == self._whole_ids(_PROBE_TEXT)

    @cached_property
    def _added_tokens(self) -> str:
        """A regex that matches any added token, or never matches if there are none."""
        tokens = self.library.get_added_tokens_decoder().values()
        escaped = (
            "".join(rf"\x{{{ord(char):x}}}" for char in token.content)
            for token in tokens
        )
        return "|".join(escaped) or r"[^\s\S]"

    @cached_property
    def _spelling(self) -> _TranslationTable:
        return _TranslationTable(self.library)

    def _whole_ids(self, text: str) -> list[int]:
        return self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._whole_ids(text) for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encode_mixed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Ignore case because the tokenizer may match added tokens against lowercased text.
        is_special = pc.match_substring_regex(
            texts, self._added_tokens, ignore_case=True
        )
        if not is_special.true_count:
            return self._encode_cut(texts)
        ids, offsets = self._encode_cut(pc.if_else(is_special, "", texts))
        special_ids, special_offsets = self._encode_whole(texts.filter(is_special))
        rows = np.flatnonzero(is_special)
        lengths = np.diff(offsets)
        lengths[rows] = np.diff(special_offsets)
        return np.insert(
            ids, offsets[rows].repeat(lengths[rows]), special_ids
        ), lengths_to_offsets(lengths)

    def _encode_cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = from_binary(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        pieces = to_binary(data, boundaries)
        ids = [np.zeros(0, np.uint32)]
        lengths = [np.zeros(0, np.int64)]
        for start in range(0, len(pieces), _PIECES_AT_ONCE):
            chunk_ids, chunk_lengths = self._encode_pieces(
                pieces.slice(start, _PIECES_AT_ONCE)
            )
            ids.append(chunk_ids)
            lengths.append(chunk_lengths)
        offsets = lengths_to_offsets(np.concatenate(lengths))[
            np.searchsorted(boundaries, text_offsets)
        ]
        return np.concatenate(ids), offsets

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if (
            len(self._bounds) > _MAX_CACHED_PIECES
            or len(self._pieces) > _MAX_CACHED_BYTES
        ):
            self._forget()
        encoded = pieces.dictionary_encode()
        slots = self._slots_of(encoded.dictionary)
        offsets = np.frombuffer(self._bounds, np.int64)
        starts = offsets[slots]
        codes = encoded.indices.to_numpy()
        lengths = (offsets[slots + 1] - starts).take(codes)
        ids = np.frombuffer(self._ids, np.uint32).take(
            concat_ranges(starts.take(codes), lengths)
        )
        return ids, lengths

    def _slots_of(self, unique_pieces: pa.Array) -> np.ndarray:
        """Return the cache slot of each piece, inserting it on a cache miss.

        Each hash bucket points to the last piece that hashed to it. Flat arrays use less than half
        the memory of a dict keyed by piece.
        """
        values = unique_pieces.to_numpy(zero_copy_only=False)
        buckets = np.fromiter(map(hash, values), np.int64, len(values)) % _TABLE_CELLS
        slots = self._table[buckets].astype(np.int64)
        is_miss = pc.not_equal(self._pieces_in(slots), unique_pieces).to_numpy(
            zero_copy_only=False
        )
        self._table[buckets[is_miss]] = slots[is_miss] = self._learn(
            values[is_miss].tolist()
        )
        return slots

    def _pieces_in(self, slots: np.ndarray) -> pa.Array:
        offsets = np.frombuffer(self._piece_bounds, np.int64)
        lengths = offsets[slots + 1] - offsets[slots]
        data = np.frombuffer(self._pieces, np.uint8).take(
            concat_ranges(offsets[slots], lengths)
        )
        return to_binary(data, lengths_to_offsets(lengths))

    def _learn(self, pieces: list[bytes]) -> np.ndarray:
        slots = len(self._bounds) - 1 + np.arange(len(pieces))
        ends = (
            len(self._pieces)
            + lengths_to_offsets(np.fromiter(map(len, pieces), np.int64))[1:]
        )
        self._piece_bounds.frombytes(ends.tobytes())
        self._pieces += b"".join(pieces)
        translation_table = self._spelling
        tokenize = self.library.model.tokenize
        for piece in map(bytes.decode, pieces):
            word = piece.translate(translation_table)
            if _NOT_PLAIN in word or " " in piece[1:]:
                self._ids.fromlist(self._whole_ids(piece))
            else:
                self._ids.fromlist([token.id for token in tokenize(word)])
            self._bounds.append(len(self._ids))
        return slots

    def _forget(self) -> None:
        """Reset the cache so that it contains only the empty piece, in slot 0."""
        self._table = np.zeros(_TABLE_CELLS, np.int32)
        self._pieces, self._piece_bounds = bytearray(), array("q", [0, 0])
        self._ids, self._bounds = array("I"), array("q", [0, 0])


class SharedTokenizer:
    """A tokenizer definition broadcast to executors. Each worker reuses its cache across tasks."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def local(self) -> CachedTokenizer:
        """Return the process-local tokenizer, which a worker frees along with the broadcast."""
        shared = self._shared.value
        if "tokenizer" not in shared:
            shared["tokenizer"] = CachedTokenizer(shared["definition"])
        return shared["tokenizer"]


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split the texts into pieces.

    Splits fall before the space or newline that precedes a word, also after it if it is a newline,
    and between a letter and trailing punctuation.
    """
    flags = _BYTE_KINDS.take(data)
    # Characters with lead byte C3 are accented letters, except for the symbols × and ÷.
    last_bytes = np.flatnonzero(data == 0xC3) + 1
    flags[last_bytes[~np.isin(data[last_bytes], (0x97, 0xB7))]] |= _LETTER
    next_flags = np.append(flags[1:], np.uint8(0))[: len(flags)]
    next_flags[text_offsets[text_offsets > 0] - 1] = 0
    precedes_word = (flags & _BLANK > 0) & (next_flags & _SOLID > 0)
    is_boundary = np.append(precedes_word, False)
    is_boundary[1:] |= precedes_word & (flags & _LINE_BREAK > 0)
    is_boundary[1:] |= (flags & _LETTER > 0) & (next_flags & _STOP > 0)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
