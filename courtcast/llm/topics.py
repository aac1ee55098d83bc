"""Approximate topics for an unlabelled corpus, using spherical k-means on hashed content words."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from courtcast.llm.batches import from_binary, to_binary
from courtcast.llm.counting import sum_vectors
from courtcast.llm.words import mix_hashes

_DIMENSIONS = 128
_STEM_BYTES = 6
_LANGUAGE_SLOTS = 1021
_QUANTIZATION_SCALE = 127


def topic_vectors(texts: pa.Array) -> pa.Array:
    """Embed each text as a quantised unit vector by feature hashing its longer words' prefixes."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    data, offsets = from_binary(words.flatten())
    is_long = np.diff(offsets) >= _STEM_BYTES
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())[
        is_long
    ]
    byte_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = mix_hashes(
        byte_windows[offsets[:-1][is_long]] & ((1 << 8 * _STEM_BYTES) - 1)
    )
    bins = rows * 2 * _DIMENSIONS + (hashes % (2 * _DIMENSIONS)).view(np.int64)
    counts = np.bincount(bins, minlength=len(texts) * 2 * _DIMENSIONS).reshape(
        len(texts), 2, -1
    )
    vectors = np.rint(
        _QUANTIZATION_SCALE * _l2_normalize(counts[:, 0] - counts[:, 1])
    ).astype(np.int8)
    return to_binary(vectors.ravel(), np.arange(len(texts) + 1) * _DIMENSIONS)


def with_topics(
    df: DataFrame, n_topics: int = 8, n_iterations: int = 3, seed: int = 0
) -> DataFrame:
    """Cluster all rows of a materialised DataFrame and replace ``vector`` with a ``topic`` label.

    Vectors are first mean-centred per ``lang``; otherwise they would just cluster by language.
    """
    df = df.withColumn("language_slot", F.pmod(F.xxhash64("lang"), _LANGUAGE_SLOTS))
    points = df.select("language_slot", "vector")

    def key_by_language(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ones = np.ones((len(batch), 1), np.int8)
        return batch["language_slot"].to_numpy(), np.hstack(
            [_decode_vectors(batch), ones]
        )

    totals = sum_vectors(points, key_by_language, (_LANGUAGE_SLOTS, _DIMENSIONS + 1))
    language_means = np.rint(totals[:, :-1] / np.maximum(totals[:, -1:], 1)).astype(
        np.int16
    )
    centroids = _l2_normalize(
        np.random.default_rng(seed).normal(size=(n_topics, _DIMENSIONS))
    )

    def key_by_topic(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        centred = (
            _decode_vectors(batch) - language_means[batch["language_slot"].to_numpy()]
        )
        return (centred @ centroids.T).argmax(axis=1), centred

    for _ in range(n_iterations):
        centroids = _l2_normalize(sum_vectors(points, key_by_topic, centroids.shape))

    def assign_topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topics = pa.array(key_by_topic(batch)[0]).cast(pa.string())
            yield batch.drop_columns(["vector", "language_slot"]).append_column(
                "topic", topics
            )

    return df.mapInArrow(
        assign_topics, df.drop(*points.columns).schema.add("topic", StringType())
    )


def _decode_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return from_binary(batch["vector"], "i1")[0].reshape(-1, _DIMENSIONS)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
