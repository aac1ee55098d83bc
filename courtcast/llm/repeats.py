"""Exact substring deduplication of a corpus using suffix sorting.

A full suffix array would be eight times the size of the corpus, so only the parts that can reveal a
long repeat are built. Texts are segmented so that identical windows fall in segments with the same
core, at the same offset from it (see ``anchors``). Segments with a unique core are skipped. The
rest are grouped by core and their suffixes are deep-shallow sorted. Adjacent suffixes with a long
common prefix are the repeats. There are no false negatives.

Word-level passages are found the same way, after encoding each word as a fixed-width code.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.anchors import AnchorChunker
from courtcast.llm.batches import (
    split_batches,
    from_binary,
    build_batches,
    lengths_to_offsets,
    select_texts,
    to_binary,
)
from courtcast.llm.deep_shallow import sort_suffixes
from courtcast.llm.words import hash_strings, split_words
from courtcast.sources.scratch import WorkingTables

# Composite key that distinguishes documents even when ids are null or duplicated.
_DOCUMENT_KEY = ["doc", "text_hash"]
_SEGMENT_COLUMNS = [*_DOCUMENT_KEY, "core", "start", "length", "lead", "extent"]
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
# Windows per segment after each split of a skewed group. At 1, the core is the entire window.
_SEGMENT_SPLIT_WINDOWS = (64, 16, 4, 1)
_WORD_CODE_BYTES = 6


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, *, max_group: int = 512
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that occurs more than once.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. All occurrences
    are removed, including overlapping ones within a document, and all are detected on the original
    input. Returns each row's ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``,
    exclusive ``end``) and the ``kept`` bytes, which may begin or end mid-character.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. A duplicate
    row counts as a second occurrence of its text. Rows with a null or duplicate ``doc_id`` are
    processed like any other document.

    Args:
        max_group: maximum number of distinct segments sorted together. Larger groups, such as for a
            passage in a third of all documents, are split by longer cores. Does not affect results.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    text = F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b""))
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(
        doc_id.alias("doc_id"),
        F.coalesce(doc_id, F.lit(0)).alias("doc"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    with WorkingTables(docs.sparkSession) as scratch:
        spans = _find_repeated_spans(
            texts.drop("doc_id"), min_bytes, max_group, scratch
        )
        spans = scratch.keep(
            scratch.store(_collect_per_document(spans, "spans", "start", "length"))
        )
    with_spans = texts.join(spans, _DOCUMENT_KEY, "left").select(
        "doc_id", "text", "spans"
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return with_spans.mapInArrow(_remove_spans, schema)


def shared_passages(
    docs: DataFrame, min_words: int = 51, *, max_group: int = 512
) -> DataFrame:
    """Find every ``min_words``-word sequence shared with another document, ignoring whitespace.

    Returns each row's ``doc_id`` and the maximal ``passages`` those sequences cover (``start`` and
    exclusive ``end``, as word offsets). Words are split on ASCII whitespace and compared
    case-sensitively by 48-bit hash. Repeats within a single document are ignored.

    Null text has no words. Rows with the same ``doc_id`` (including null) and the same words count
    as one document, but each row is returned. See ``remove_repeats`` for ``max_group``.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    encoded = select_texts(docs).mapInArrow(_encode_words, "doc_id long, text binary")
    keys = {
        "doc": F.coalesce("doc_id", F.lit(0)),
        "text_hash": F.xxhash64("text", "doc_id"),
    }
    with WorkingTables(docs.sparkSession) as scratch:
        encoded, min_bytes = (
            scratch.store(encoded.withColumns(keys)),
            min_words * _WORD_CODE_BYTES,
        )
        spans = _find_repeated_spans(
            encoded.drop("doc_id"), min_bytes, max_group, scratch, across=True
        )
        spans = scratch.store(_collect_per_document(spans, "spans", "start", "length"))
        with_spans = encoded.join(spans, _DOCUMENT_KEY, "left").select(
            "doc_id", "spans"
        )
        schema = "doc_id long, passages array<struct<start: long, end: long>>"
        return scratch.keep(
            scratch.store(with_spans.mapInArrow(_to_word_spans, schema))
        )


def find_shared_spans(
    contexts: Sequence[bytes],
    core_offsets: Sequence[int],
    min_bytes: int,
    owners: Sequence[int] | None = None,
) -> Iterator[tuple[int, int, int]]:
    """Yield (segment index, offset, length) spans covering all windows shared by a core's segments.

    Two segments can only match with their cores aligned, and extending a match to the left stops
    where the bytes before the cores diverge. Sorting the reversed prefixes finds all such
    positions, so only suffixes starting there need sorting. If ``owners`` is given, only matches
    between segments with different owners count.
    """
    order, lcp = sort_suffixes(
        [text[:offset][::-1] for text, offset in zip(contexts, core_offsets)]
    )
    starts = [
        (segment_idx, core_offsets[segment_idx] - depth)
        for depth, start, end in _lcp_intervals(lcp)
        for segment_idx in order[start:end]
        if len(contexts[segment_idx]) - core_offsets[segment_idx] + depth >= min_bytes
    ]
    order, lcp = sort_suffixes(
        [contexts[segment_idx][offset:] for segment_idx, offset in starts]
    )
    owner_ids = [owners[starts[index][0]] for index in order] if owners else order
    prev_lcp = _cross_owner_lcp(owner_ids, lcp)
    next_lcp = _cross_owner_lcp(owner_ids[::-1], lcp[::-1])
    for index, length in zip(order, map(max, prev_lcp, reversed(next_lcp))):
        if length >= min_bytes:
            yield *starts[index], length


def _cross_owner_lcp(owners: list[int], lcp: list[int]) -> list[int]:
    """Return each sorted suffix's LCP length with the nearest earlier suffix of another owner."""
    match_lengths = [0]
    for (prev_owner, owner), length in zip(pairwise(owners), lcp):
        match_lengths.append(
            length if prev_owner != owner else min(length, match_lengths[-1])
        )
    return match_lengths


def _lcp_intervals(lcp: list[int]) -> Iterator[tuple[int, int, int]]:
    """Yield (LCP length, start, end) for each maximal range of sorted strings sharing a prefix."""
    stack: list[tuple[int, int]] = []
    for position, depth in enumerate([*lcp, -1]):
        start = position
        while stack and stack[-1][0] > depth:
            interval_depth, start = stack.pop()
            yield interval_depth, start, position + 1
        if not stack or stack[-1][0] < depth:
            stack.append((depth, start))


def _find_repeated_spans(
    texts: DataFrame,
    min_bytes: int,
    max_group: int,
    scratch: WorkingTables,
    across: bool = False,
) -> DataFrame:
    """Return overlapping spans (document, ``start``, ``length``) covering all repeated windows.

    If ``across`` is set, the texts are word codes and only cross-document matches count.
    """
    schema = ", ".join(f"{name} long" for name in _SEGMENT_COLUMNS)
    segments = scratch.store(
        texts.mapInArrow(partial(_segment_texts, min_bytes=min_bytes), schema)
    )
    repeated_cores = scratch.store(
        segments.groupBy("core").count().filter("count > 1").select("core")
    )
    candidates = segments.join(repeated_cores, "core", "left_semi")
    candidates = scratch.store(
        _collect_per_document(candidates, "pieces", "core", "start", "length", "lead")
    )
    periodic = scratch.store(segments.filter("extent > length"))
    scratch.release(segments, repeated_cores)
    schema = ", ".join(
        f"{name} long" for name in (*_DOCUMENT_KEY, "core", "start", "lead")
    )
    contexts = texts.join(candidates, _DOCUMENT_KEY).mapInArrow(
        _extract_contexts, f"{schema}, context binary"
    )
    contexts = contexts.withColumn("piece", F.col("start"))
    stride = _WORD_CODE_BYTES if across else 1
    all_segments, leaf_segments = _split_skewed_groups(
        contexts, min_bytes, max_group, stride, scratch
    )

    owner = F.xxhash64(*_DOCUMENT_KEY)
    distinct_segments = leaf_segments.groupBy("core", "content").agg(
        (F.min(owner) != F.max(owner) if across else F.count("*") > 1).alias(
            "is_repeated"
        ),
        F.min(owner).alias("owner"),
        F.first("lead").alias("lead"),
        F.first("context").alias("context"),
    )
    by_core = distinct_segments.repartition("core").sortWithinPartitions("core")
    match_fn = partial(_find_group_matches, min_bytes=min_bytes, across=across)
    schema = "core long, content long, offset long, length long"
    matches = scratch.store(by_core.mapInArrow(match_fn, schema))

    def to_document_spans(segments_df: DataFrame, shift: Column) -> DataFrame:
        start = (F.col("start") + F.col("offset") + shift).alias("start")
        return segments_df.join(matches, ["core", "content"]).select(
            *_DOCUMENT_KEY, start, "length"
        )

    spans = to_document_spans(all_segments, F.lit(0))
    if not across:
        return spans.union(periodic.select(*_DOCUMENT_KEY, "start", "extent"))
    # A periodic segment represents a run of identical segments, so copy its spans to each one.
    period = F.col("length") - min_bytes + 1
    shifts = F.explode(
        F.sequence(period, F.col("extent") - F.col("length"), period)
    ).alias("shift")
    repetitions = scratch.store(
        periodic.select(*_DOCUMENT_KEY, F.col("start").alias("piece"), shifts)
    )
    return spans.union(
        to_document_spans(
            all_segments.join(repetitions, [*_DOCUMENT_KEY, "piece"]), F.col("shift")
        )
    )


def _split_skewed_groups(
    contexts: DataFrame,
    min_bytes: int,
    max_group: int,
    stride: int,
    scratch: WorkingTables,
) -> tuple[DataFrame, DataFrame]:
    """Split segments until no core has more than ``max_group`` distinct contents.

    Returns the segments from all levels and the leaf segments (those not split further). The leaves
    contain every window that starts at a multiple of ``stride``. Usually only the part of a segment
    at the edge of a common passage stays skewed, so splitting gradually produces far fewer rows
    than splitting in one step.
    """

    def store_with_hash(segments: DataFrame) -> DataFrame:
        return scratch.store(segments.withColumn("content", F.xxhash64("context")))

    leaves, levels = [], [store_with_hash(contexts)]
    for n_windows in (n for n in _SEGMENT_SPLIT_WINDOWS if n * stride <= min_bytes):
        group_sizes = (
            levels[-1].groupBy("core").agg(F.count_distinct("content").alias("size"))
        )
        skewed_cores = scratch.store(
            group_sizes.filter(F.col("size") > max_group).select("core")
        )
        if skewed_cores.count() == 0:
            break
        leaves.append(levels[-1].join(skewed_cores, "core", "left_anti"))
        to_split = levels[-1].join(skewed_cores, "core", "left_semi")
        levels.append(
            store_with_hash(_split_segments(to_split, n_windows, min_bytes, stride))
        )
    return reduce(DataFrame.unionByName, levels), reduce(
        DataFrame.unionByName, leaves, levels[-1]
    )


def _split_segments(
    segments: DataFrame, n_windows: int, min_bytes: int, stride: int
) -> DataFrame:
    """Split each segment into bands of ``n_windows`` windows by their distance from the core.

    The overlap of a band's windows becomes its new core, which fewer segments share.
    """

    def align(offset: Column) -> Column:
        return offset - F.pmod(F.col("start") + offset, stride)

    def slice_context(offset: Column, length: Column) -> Column:
        return F.substr("context", (offset + 1).cast("int"), length.cast("int"))

    core_offset = F.col("lead")
    band = F.col("band")
    width = n_windows * stride
    first_window = align(F.lit(stride - 1))
    last_window = align(F.length("context") - min_bytes)
    bands = F.sequence(
        *(F.floor((core_offset - pos) / width) for pos in (last_window, first_window))
    )
    nearest = align(core_offset) - band * width
    first = F.greatest(nearest - width + stride, first_window)
    last = F.least(nearest, last_window)
    banded = segments.filter(first_window <= last_window).withColumn(
        "band", F.explode(bands)
    )
    return banded.select(
        *_DOCUMENT_KEY,
        "piece",
        F.xxhash64(
            "core", band, slice_context(nearest, F.lit(min_bytes - width + stride))
        ).alias("core"),
        (F.col("start") + first).alias("start"),
        (core_offset - first).alias("lead"),
        slice_context(first, last - first + min_bytes).alias("context"),
    )


def _collect_per_document(df: DataFrame, output_col: str, *fields: str) -> DataFrame:
    return df.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set(F.struct(*fields)).alias(output_col)
    )


def _segment_texts(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    chunker = AnchorChunker(min_bytes)

    def iter_columns() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            data, offsets = from_binary(batch["text"])
            keys = zip(*(batch[name].to_pylist() for name in _DOCUMENT_KEY))
            for key, (start, end) in zip(keys, pairwise(offsets.tolist())):
                for segments in chunker.cut(data[start:end]):
                    yield *(
                        np.full(len(segments[0]), value) for value in key
                    ), *segments

    return build_batches(iter_columns(), _SEGMENT_COLUMNS)


def _extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = from_binary(batch["text"])
        all_segments = batch["pieces"].flatten()
        all_row_ids = batch["pieces"].value_parent_indices().to_numpy()
        for pos in range(0, len(all_segments), 1 << 13):
            segments, row_ids = (
                all_segments.slice(pos, 1 << 13),
                all_row_ids[pos:][: 1 << 13],
            )
            starts = offsets[row_ids] + segments.field("start").to_numpy()
            ends = starts + segments.field("length").to_numpy()
            contexts = [
                data[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())
            ]
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row_ids) for name in _DOCUMENT_KEY},
                    **{
                        name: segments.field(name) for name in ("core", "start", "lead")
                    },
                    "context": pa.array(contexts),
                }
            )


def _find_group_matches(
    batches: Iterator[pa.RecordBatch], min_bytes: int, across: bool
) -> Iterator[pa.RecordBatch]:
    def iter_matches() -> Iterator[tuple[int, int, int, int]]:
        rows = (
            row
            for batch in batches
            for row in zip(*(c.to_pylist() for c in batch.columns))
        )
        for core, group in groupby(rows, itemgetter(0)):
            _, content_hashes, repeated_flags, owners, core_offsets, contexts = zip(
                *group
            )
            for content_hash, is_repeated, context in zip(
                content_hashes, repeated_flags, contexts
            ):
                if is_repeated:
                    yield core, content_hash, 0, len(context)
            if len(content_hashes) > 1 and not all(repeated_flags):
                spans = find_shared_spans(
                    contexts, core_offsets, min_bytes, owners if across else None
                )
                for segment_idx, offset, length in spans:
                    if not repeated_flags[segment_idx]:
                        yield core, content_hashes[segment_idx], offset, length

    matches = iter_matches()
    while rows := list(islice(matches, 1 << 16)):
        yield pa.record_batch(list(zip(*rows)), ["core", "content", "offset", "length"])


def _merge_span_boundaries(spans: pa.Array) -> Iterator[list[int]]:
    """Merge each row's overlapping or adjacent spans and yield alternating starts and ends."""
    flat_spans = zip(
        *(
            spans.flatten().field(name).to_numpy().tolist()
            for name in ("start", "length")
        )
    )
    for n_spans in spans.value_lengths().fill_null(0).to_pylist():
        bounds: list[int] = []
        for start, length in sorted(islice(flat_spans, n_spans)):
            if bounds and start <= bounds[-1]:
                bounds[-1] = max(bounds[-1], start + length)
            else:
                bounds += start, start + length
        yield bounds


def _encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        words = split_words(chunk["text"])
        hashes = hash_strings(words.vocabulary).astype("<u8")[words.codes]
        codes = hashes.view(np.uint8).reshape(-1, 8)[:, :_WORD_CODE_BYTES].ravel()
        encoded = to_binary(
            codes, _WORD_CODE_BYTES * lengths_to_offsets(words.counts())
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "text": encoded})


def _to_word_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert byte spans to word spans, trimming chance partial matches of adjacent word codes."""

    def to_passages(bounds: list[int]) -> list[tuple[int, int]]:
        spans = zip(bounds[::2], bounds[1::2])
        return [
            (-(-start // _WORD_CODE_BYTES), end // _WORD_CODE_BYTES)
            for start, end in spans
        ]

    for batch in batches:
        passages = pa.array(
            list(map(to_passages, _merge_span_boundaries(batch["spans"]))), _SPAN_TYPE
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "passages": passages})


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        texts = chunk["text"].to_pylist()
        removed_spans = []
        cleaned_texts = []
        for text, bounds in zip(texts, _merge_span_boundaries(chunk["spans"])):
            removed_spans.append(list(zip(bounds[::2], bounds[1::2])))
            bounds = [0, *bounds, len(text)]
            cleaned_texts.append(
                b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(removed_spans, _SPAN_TYPE),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )
