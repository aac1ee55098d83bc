"""Per-text character, line and word statistics, computed in batches for the quality rules."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtcast.llm.batches import from_binary
from courtcast.llm.words import Words

# Digits share the "figure" class with full stops and commas. A digit-only class would be so rare
# that one long number could change the outcome for a short text.
CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "figure",
    "blank",
    "mark",
    "symbol",
    "other",
)
_WHITESPACE = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_CHARACTER_BATCH_SIZE = 1 << 20


def count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count each text's code points in each of the ``CHARACTER_CLASSES``."""
    code_points = np.frombuffer(
        str(from_binary(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    n_classes = len(CHARACTER_CLASSES)
    row_offsets = np.arange(len(texts), dtype=np.int32) * n_classes
    row_offsets = np.repeat(row_offsets, pc.utf8_length(texts).to_numpy())
    counts = np.zeros(len(texts) * n_classes, np.int64)
    for start in range(0, len(code_points), _CHARACTER_BATCH_SIZE):
        chunk = slice(start, start + _CHARACTER_BATCH_SIZE)
        classes = np.bincount(code_points[chunk])
        present = np.flatnonzero(classes)
        classes[present] = [
            CHARACTER_CLASSES.index(_classify_character(chr(cp))) for cp in present
        ]
        counts += np.bincount(
            row_offsets[chunk] + classes.take(code_points[chunk]), minlength=len(counts)
        )
    return counts.reshape(len(texts), n_classes)


def count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count each text's non-blank lines that duplicate an earlier line of the same text."""
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy())
    keys = np.sort((rows << 32 | codes)[has_word[codes]])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def count_repeated_words(words: Words) -> np.ndarray:
    """Count each text's words covered by a trigram that occurs more than once in that text."""
    starts = np.flatnonzero(words.rows[:-2] == words.rows[2:])
    trigram_keys = words.rows[starts]
    for shift in range(3):
        if trigram_keys.max(initial=0) >= (1 << 62) // (len(words.vocabulary) + 1):
            trigram_keys = _dictionary_encode(trigram_keys)
        trigram_keys = (
            trigram_keys * len(words.vocabulary) + words.codes[starts + shift]
        )
    trigram_keys = _dictionary_encode(trigram_keys)
    starts = starts[np.bincount(trigram_keys)[trigram_keys] > 1]
    is_covered = np.zeros(len(words.codes), bool)
    for shift in range(3):
        is_covered[starts + shift] = True
    return np.bincount(words.rows[is_covered], minlength=words.n_texts)


class TermCounts:
    """Per-text term frequency lookup for word lists. Results are zero-padded to ``width``."""

    def __init__(self, terms: Words, width: int):
        self._vocabulary = terms.vocabulary
        self._shape = (terms.n_texts, width)
        keys, counts = np.unique(terms.rows << 32 | terms.codes, return_counts=True)
        self._keys = np.append(keys, terms.n_texts << 32)
        self._counts = np.append(counts, 0)

    def of_shared(self, words: list[str]) -> np.ndarray:
        """Return term counts for a single word list shared by all texts."""
        codes = np.full(self._shape, len(self._vocabulary))
        codes[:, : len(words)] = self._codes(pa.array(words, self._vocabulary.type))
        return self._counted(codes)

    def of_own(self, word_lists: pa.Array) -> np.ndarray:
        """Return term counts for a separate, nullable word list per text."""
        codes = np.full(self._shape, len(self._vocabulary))
        lengths = word_lists.value_lengths().fill_null(0).to_numpy()
        codes[np.arange(self._shape[1]) < lengths[:, None]] = self._codes(
            word_lists.flatten()
        )
        return self._counted(codes)

    def _codes(self, words: pa.Array) -> np.ndarray:
        encoded = words.dictionary_encode()
        positions = (
            pc.index_in(self._vocabulary, encoded.dictionary).fill_null(-1).to_numpy()
        )
        codes = np.full(len(encoded.dictionary), len(self._vocabulary))
        codes[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        return codes[encoded.indices.to_numpy()]

    def _counted(self, codes: np.ndarray) -> np.ndarray:
        keys = np.arange(len(codes))[:, None] << 32 | codes
        positions = np.searchsorted(self._keys, keys)
        return np.where(self._keys[positions] == keys, self._counts[positions], 0)


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _classify_character(character: str) -> str:
    for name, members in (
        ("blank", _WHITESPACE),
        ("symbol", _SYMBOLS),
        ("figure", ".,"),
    ):
        if character in members:
            return name
    category = unicodedata.category(character)
    major_classes = {"L": "caseless", "M": "caseless", "N": "figure", "P": "mark"}
    return {"Ll": "lower", "Lu": "upper"}.get(category) or major_classes.get(
        category[0], "other"
    )
