"""A toxicity classifier: a factorization machine over hashed words and word stems.

The model learns pairwise interactions as well as per-term weights, so it can distinguish an insult
aimed at a group from the same words used separately. Scores depend only on the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.batches import (
    split_batches,
    from_binary,
    lengths_to_offsets,
    select_texts,
    to_binary,
)
from courtcast.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingOptions,
)
from courtcast.llm.term_evidence import compute_term_weights
from courtcast.llm.words import Words, hash_strings, mix_hashes, split_words
from courtcast.sources.scratch import WorkingTables

_SLOT_BITS = 21
# Word prefixes are also used as terms, so the model generalises across inflected forms.
_STEM_LENGTHS = (4, 6)
_UNTRAINED_PARAMS = np.log(1 / 2), b""


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine with the hash slots retained by regularisation and their scales."""

    slots: np.ndarray
    scales: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null text is treated as empty."""

        @F.arrow_udf("double")
        def toxicity(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            feature_index = _build_feature_index(self.slots)
            for texts in text_batches:
                for chunk in split_batches([pa.record_batch({"text": texts})]):
                    rows = _damped_term_frequencies(chunk["text"], feature_index)
                    scaled = replace(
                        rows, values=rows.values * self.scales[rows.columns]
                    )
                    yield pa.array(self.machine.probabilities(scaled))

        return toxicity(F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit(""))))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 40_000,
    pair_examples: int = 512,
    training: TrainingOptions = TrainingOptions(),
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null labels and labels with no matching document are ignored, and an id with conflicting labels
    is treated as toxic. Examples are deduplicated by text. With no examples every score is 1/3, and
    with only one class the scores are biased towards that class.

    Args:
        max_examples: maximum number of labelled rows to use, sampled by a hash of the id. This
            limits both the broadcast ids and the input to the single task that fits the model.
            Every hashed term in those rows becomes a feature.
        pair_examples: number of examples per class used to select term pairs for a warm start.
    """
    is_valid = F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    doc_labels = labels.filter(is_valid).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("long")).alias("toxic"))
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)

    with WorkingTables(docs.sparkSession) as work:
        examples = select_texts(docs).join(F.broadcast(sample), "doc_id")
        examples = examples.groupBy("text").agg(F.max("toxic").alias("toxic"))
        schema = "key long, toxic long, columns binary, values binary"
        examples = examples.withColumn("key", F.xxhash64("text")).mapInArrow(
            _vectorize_batches, schema
        )
        sorted_df = work.store(examples).coalesce(1).sortWithinPartitions("key")
        fit = partial(_fit, pair_examples=pair_examples, training=training)
        bias, terms = (
            sorted_df.mapInArrow(fit, "bias double, terms binary").first()
            or _UNTRAINED_PARAMS
        )

    slots, scales, weights, *factors = np.frombuffer(terms).reshape(
        3 + training.rank, -1
    )
    model = FactorizationMachine(bias, weights, np.stack(factors))
    return ToxicityModel(slots.astype(np.int64), scales, model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least 0.5) per row."""
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(model.score(F.col("text")) < threshold)


def _term_slots(words: Words) -> list[np.ndarray]:
    """Return each vocabulary word's hash slot per term type, or -1 if the word is too short."""
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    term_types = [(hash_strings(words.vocabulary), 1)]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.vocabulary, 0, length).dictionary_encode()
        term_types.append(
            (
                mix_hashes(hash_strings(stems.dictionary))[stems.indices.to_numpy()],
                length,
            )
        )
    return [
        np.where(
            lengths >= min_length, (hashes >> (64 - _SLOT_BITS)).view(np.int64), -1
        )
        for hashes, min_length in term_types
    ]


def _count_by_text(
    words: Words, term_id_maps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text index, term id and count, skipping term id -1."""
    keys = []
    for term_id_map in term_id_maps:
        term_ids = term_id_map[words.codes]
        is_valid = term_ids >= 0
        keys.append(words.rows[is_valid] << _SLOT_BITS | term_ids[is_valid])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return keys >> _SLOT_BITS, keys & ((1 << _SLOT_BITS) - 1), counts


def _build_feature_index(slots: np.ndarray) -> np.ndarray:
    """Map each hash slot to its feature id, or -1 if unused. An extra last entry handles slot -1."""
    feature_index = np.full((1 << _SLOT_BITS) + 1, -1, np.int32)
    feature_index[slots] = np.arange(len(slots))
    return feature_index


def _damped_term_frequencies(
    texts: pa.Array, feature_index: np.ndarray | None = None
) -> SparseRows:
    """Compute sublinear term frequencies by hash slot, or by feature if given ``feature_index``.

    Length normalisation gives one occurrence in a long text less weight than a few in a short one.
    """
    words = split_words(texts).as_terms()
    term_id_maps = [
        s if feature_index is None else feature_index[s] for s in _term_slots(words)
    ]
    rows, columns, counts = _count_by_text(words, term_id_maps)
    values = np.sqrt(counts / (1 + words.counts()[rows] / 100))
    return SparseRows(
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))), columns, values
    )


def _vectorize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        rows = _damped_term_frequencies(chunk["text"])
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "toxic": chunk["toxic"],
                "columns": to_binary(rows.columns.astype("<i4"), rows.offsets),
                "values": to_binary(rows.values.astype("<f2"), rows.offsets),
            }
        )


def _fit(
    batches: Iterator[pa.RecordBatch], pair_examples: int, training: TrainingOptions
) -> Iterator[pa.RecordBatch]:
    """Yield the fitted bias and a matrix of each active term's slot, scale, weight and factors."""
    buffers = {"columns": bytearray(), "values": bytearray()}
    labels = []
    lengths = []
    is_seen = np.zeros(1 << _SLOT_BITS, bool)
    for batch in batches:
        columns, offsets = from_binary(batch["columns"], "<i4")
        is_seen[columns] = True
        labels += batch["toxic"].to_pylist()
        lengths += np.diff(offsets).tolist()
        for name, buffer in buffers.items():
            buffer += memoryview(from_binary(batch[name])[0])
    if not labels:
        return

    # Update the entries in place, one chunk at a time, to avoid a second copy in memory.
    columns, values = map(np.frombuffer, buffers.values(), ("<i4", "<f2"))
    chunks = [
        slice(start, start + (1 << 20)) for start in range(0, len(columns), 1 << 20)
    ]
    rows = SparseRows(lengths_to_offsets(lengths), columns, values)
    labels = np.array(labels)
    slots = np.flatnonzero(is_seen)
    feature_index = np.cumsum(is_seen, dtype=np.int32) - 1
    for chunk in chunks:
        columns[chunk] = feature_index[columns[chunk]]
    term_weights = compute_term_weights(rows, labels, len(slots), pair_examples)
    for chunk in chunks:
        values[chunk] *= term_weights.scales[columns[chunk]]

    model = FactorizationMachine.fit(
        rows, labels, len(slots), training, term_weights.in_pairs
    )
    terms = np.vstack([slots, term_weights.scales, model.weights, model.factors])
    yield pa.record_batch(
        {"bias": [model.bias], "terms": [terms[:, terms[2:].any(0)].tobytes()]}
    )
