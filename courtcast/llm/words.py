"""Split a batch of texts into words, dictionary-encoded against a per-batch vocabulary."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# ASCII punctuation and common typographic quotes, dashes and marks.
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡«»¿–—‘’‚“”„…"


@dataclass(frozen=True)
class Words:
    """Words in reading order: word ``i`` is ``vocabulary[codes[i]]``, from text ``rows[i]``."""

    n_texts: int
    rows: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.bincount(self.rows, minlength=self.n_texts)

    def as_terms(self) -> "Words":
        """Lowercase the words and strip surrounding punctuation, which may leave some empty."""
        terms = pc.utf8_trim(
            pc.utf8_lower(self.vocabulary), _PUNCTUATION
        ).dictionary_encode()
        codes = terms.indices.to_numpy()[self.codes]
        return Words(self.n_texts, self.rows, codes, terms.dictionary)


def split_words(texts: pa.Array) -> Words:
    """Split texts into non-empty words on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy())
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    return Words(len(texts), rows[is_word], codes[is_word], encoded.dictionary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)
