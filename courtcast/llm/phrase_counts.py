"""Exact n-gram counts for a corpus, computed with one FM-index per text shard.

Each shard's index emits a distinct phrase once, regardless of its frequency. Phrases are bucketed
by a hash of all their words, so frequent words do not cause skew. They are shuffled as packed
blocks and aggregated by phrase text, so hash collisions cannot affect the counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.batches import (
    split_batches,
    coalesce_batches,
    from_binary,
    find_run_bounds,
    shuffle_partitions,
    select_texts,
    to_binary,
    to_lists,
)
from courtcast.llm.fm_index import BOUNDARY, BidirectionalIndex
from courtcast.llm.words import hash_strings, mix_hashes

UNKNOWN_LANGUAGE = "und"

_LETTER, _BLANK, _STOP = range(3)
_BYTE_KINDS = np.full(256, _LETTER, np.uint8)
_BYTE_KINDS[list(b" \t")] = _BLANK
_BYTE_KINDS[list(b".,;:!?\n\v\f\r")] = _STOP

_BLOCK_SCHEMA = "bucket long, lang string, phrases binary, counts binary"
# Minimum and maximum input size of an aggregation task, measured in full buckets.
_BUCKETS_PER_TASK = (1 / 4, 16)
_PHRASES_PER_BATCH = 1 << 16
_AGGREGATION_BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class ShardingOptions:
    """Shard and bucket sizes. These settings do not affect the results.

    Attributes:
        shard_bytes: bytes of text per index. Longer texts are split at a segment boundary.
        bucket_bytes: corpus bytes per bucket, which limits the number of phrases that a task
            aggregates at a time.
    """

    shard_bytes: int = 4 << 20
    bucket_bytes: int = 4 << 20


def count_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 1,
    sharding: ShardingOptions = ShardingOptions(),
) -> DataFrame:
    """Count phrases of up to ``max_words`` words that occur ``min_count`` or more times per ``lang``.

    ASCII letters are lowercased. Texts are split into segments on ``.,;:!?`` and line breaks, and
    segments into words on spaces and tabs. Occurrences may overlap but never cross a segment
    boundary. Returns ``lang``, the space-joined ``phrase``, ``n_words`` and ``count``. The empty
    phrase holds the language's total word count.

    Null texts have no words, a null ``lang`` becomes ``und``, and rows are not deduplicated.
    """
    if max_words < 1:
        raise ValueError("max_words must be positive")
    lang = F.make_valid_utf8(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    )
    texts = select_texts(docs, lang.alias("lang")).drop("doc_id")
    n_bytes = (
        docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    )
    n_full_buckets = max(n_bytes, 1) / sharding.bucket_bytes
    max_tasks, min_tasks = (
        math.ceil(n_full_buckets / per_task) for per_task in _BUCKETS_PER_TASK
    )
    n_tasks = min(max(shuffle_partitions(docs), min_tasks), max_tasks)
    n_buckets = n_tasks * math.ceil(n_full_buckets / n_tasks)

    index_shards = partial(
        _index_shards, depth=max_words, n_buckets=n_buckets, sharding=sharding
    )
    blocks = texts.mapInArrow(index_shards, _BLOCK_SCHEMA).repartitionById(
        n_tasks, F.col("bucket").cast("int")
    )
    blocks = blocks.sortWithinPartitions("bucket")
    sum_counts = partial(_sum_phrase_counts, min_count=min_count)
    counts = blocks.mapInArrow(sum_counts, "lang string, phrase string, count long")
    n_words = F.size(F.array_remove(F.split("phrase", " "), ""))
    return counts.select("lang", "phrase", n_words.alias("n_words"), "count")


class _Lexicon:
    """Dictionary-encodes the words of a batch as ``ids``, with a boundary marker between segments.

    Ids are assigned per (language, word) pair, so one index covers all languages in a shard.
    """

    def __init__(self, texts: pa.RecordBatch):
        data, offsets = from_binary(pc.ascii_lower(texts["text"]))
        byte_kinds = _BYTE_KINDS.take(data)
        is_letter = byte_kinds == _LETTER
        follows_letter = np.concatenate([[False], is_letter])
        follows_letter[offsets] = False
        is_word_start = is_letter & ~follows_letter[:-1]
        word_starts = np.flatnonzero(is_word_start)
        letters = data[is_letter]
        words = to_binary(
            letters, np.append(np.flatnonzero(is_word_start[is_letter]), len(letters))
        )

        words = words.dictionary_encode()
        langs = texts["lang"].dictionary_encode()
        word_lang_ids = langs.indices.to_numpy().repeat(
            np.diff(np.searchsorted(word_starts, offsets))
        )
        terms = pa.array(
            word_lang_ids.astype(np.int64) << 32 | words.indices.to_numpy()
        )
        terms = terms.dictionary_encode()
        term_lang_ids, term_word_ids = np.divmod(terms.dictionary.to_numpy(), 1 << 32)
        vocabulary = words.dictionary.take(term_word_ids)
        # Index 0 of each term lookup table is reserved for the boundary marker.
        self._langs = langs.dictionary
        self._lang_of = np.insert(term_lang_ids, 0, 0)
        self._spellings = pa.concat_arrays([pa.nulls(1, vocabulary.type), vocabulary])
        self._hashes = np.insert(hash_strings(vocabulary), 0, 0)
        self._totals = np.bincount(word_lang_ids, minlength=len(self._langs))

        is_segment_start = np.zeros(len(word_starts) + 1, bool)
        for ends in (offsets, np.flatnonzero(byte_kinds == _STOP)):
            is_segment_start[np.searchsorted(word_starts, ends)] = True
        self.ids = np.insert(
            terms.indices.to_numpy() + 1, np.flatnonzero(is_segment_start), BOUNDARY
        )

    def totals(self, n_buckets: int) -> pa.RecordBatch:
        """Return one block per language, with its total word count under the empty phrase."""
        buckets = (hash_strings(self._langs) % n_buckets).view(np.int64)
        empty_phrases = pa.array([b""] * len(buckets))
        bounds = np.arange(len(buckets) + 1)
        return _build_block_batch(
            buckets, self._langs, empty_phrases, self._totals, bounds
        )

    def blocks(
        self, index: BidirectionalIndex, n_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Decode the n-grams of an index over ``ids`` into blocks grouped by bucket and language."""
        terms, counts = index.ngrams()
        hashes = np.zeros(len(terms), np.uint64)
        for column in terms.T:
            hashes = mix_hashes(hashes + self._hashes[column])
        block_keys = (hashes % n_buckets).view(np.int64) * len(
            self._langs
        ) + self._lang_of[terms[:, 0]]
        order = np.argsort(
            block_keys.astype(np.min_scalar_type(block_keys.max(initial=0))),
            kind="stable",
        )
        for start in range(0, len(order), _PHRASES_PER_BATCH):
            indices = order[start : start + _PHRASES_PER_BATCH]
            bounds = find_run_bounds(block_keys[indices])
            buckets, lang_ids = np.divmod(
                block_keys[indices[bounds[:-1]]], len(self._langs)
            )
            words = (self._spellings.take(column[indices]) for column in terms.T)
            phrases = pc.binary_join_element_wise(*words, b" ", null_handling="skip")
            yield _build_block_batch(
                buckets, self._langs.take(lang_ids), phrases, counts[indices], bounds
            )


def _build_block_batch(
    buckets: np.ndarray,
    langs: pa.Array,
    phrases: pa.Array,
    counts: np.ndarray,
    bounds: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bucket": buckets,
            "lang": langs,
            "phrases": pc.binary_join(to_lists(phrases, bounds), b"\n"),
            "counts": to_binary(counts.astype("<u4"), bounds),
        }
    )


def _index_shards(
    batches: Iterator[pa.RecordBatch],
    depth: int,
    n_buckets: int,
    sharding: ShardingOptions,
) -> Iterator[pa.RecordBatch]:
    small_batches = split_batches(batches, max_bytes=max(sharding.shard_bytes // 4, 1))
    for lexicon in map(_Lexicon, coalesce_batches(small_batches, sharding.shard_bytes)):
        yield lexicon.totals(n_buckets)
        # A word plus its delimiter takes at least two bytes, so only long texts are split here.
        boundaries = np.flatnonzero(lexicon.ids == BOUNDARY)
        split_points = boundaries[
            find_run_bounds(2 * boundaries // sharding.shard_bytes)[1:-1]
        ]
        for shard in np.split(lexicon.ids, split_points):
            yield from lexicon.blocks(BidirectionalIndex(shard, depth), n_buckets)


def _sum_phrase_counts(
    batches: Iterator[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate blocks sorted by bucket, keeping only one bucket's distinct phrases in memory."""
    runs = (
        batch.slice(start, end - start)
        for batch in split_batches(batches, "phrases")
        for start, end in pairwise(find_run_bounds(batch["bucket"].to_numpy()))
    )
    for _, bucket_runs in groupby(runs, lambda run: run["bucket"][0].as_py()):
        totals = []
        for blocks in coalesce_batches(bucket_runs, _AGGREGATION_BATCH_BYTES):
            phrases = pc.split_pattern(blocks["phrases"], b"\n")
            columns = {
                "lang": blocks["lang"].take(phrases.value_parent_indices()),
                "phrase": phrases.flatten().view(pa.string()),
                "count": from_binary(blocks["counts"], "<u4")[0].astype(np.int64),
            }
            combined = pa.concat_tables([*totals, pa.table(columns)])
            grouped = combined.group_by(["lang", "phrase"], use_threads=False)
            totals = [
                grouped.aggregate([("count", "sum")]).rename_columns(list(columns))
            ]
        yield from totals[0].filter(
            pc.greater_equal(totals[0]["count"], min_count)
        ).to_batches()
