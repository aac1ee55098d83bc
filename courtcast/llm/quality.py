"""Quality filters that reject documents whose distributions diverge from those of their language.

Each language has two reference histograms: character classes and common words. Both are fitted on
the whole corpus without labels. A document is kept if both of its histograms are within a
Jensen-Shannon distance threshold of the references.

Every language gets a reference, regardless of its document count. References are shrunk towards a
prior pooled over all languages, so a few documents can establish a language but junk cannot define
its own reference. References are stored in a table and joined to the documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.llm import text_profile
from courtcast.llm.batches import split_batches, select_texts, to_lists
from courtcast.llm.joins import broadcast_if_small
from courtcast.llm.text_profile import CHARACTER_CLASSES, TermCounts
from courtcast.llm.words import split_words
from courtcast.sources.scratch import WorkingTables

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = (
    ", ".join(f"{name} long" for name in ("doc_id", *_COUNT_COLUMNS))
    + ", base_failed boolean"
)
_HISTOGRAM_SCHEMA = "language string, classes array<long>, words array<long>"
_DISTANCE_SCHEMA = "is_close boolean, character_distance double, word_distance double"
_FIXED_POINT_SCALE = 1 << 20
_CASED = [CHARACTER_CLASSES.index(name) for name in ("lower", "upper")]
_CASELESS = [CHARACTER_CLASSES.index("caseless")]
# Factor by which another language must outscore the declared language to override it.
_LANGUAGE_LABEL_WEIGHT = 1.5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    Attributes:
        min_words: shorter documents always fail, as their histograms would be mostly noise.
        max_repeat_percent: documents with a higher percentage of words in repeated trigrams fail.
        noise_allowance: relaxes the thresholds by this multiple of the divergence expected from
            sampling noise at the document's length. Avoids false rejections of short documents.
        pooled_docs: weight of the pooled prior in each language's reference, in documents.
        widespread_share: minimum share of documents for a language to be detected when ``lang`` is
            wrong or missing. A document's declared language is always a candidate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.17
    max_word_distance: float = 0.3
    noise_allowance: float = 2.0
    common_words: int = 24
    pooled_docs: float = 3.0
    widespread_share: float = 0.005

    def __post_init__(self):
        if self.pooled_docs <= 0 or self.widespread_share <= 0:
            raise ValueError("pooled_docs and widespread_share must be positive")


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for each (``doc_id``, ``text``, ``lang``) row.

    Returns ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (too short or too repetitive), ``kept``, the ``language`` whose common words
    best match the text, and the ``character_distance`` and ``word_distance`` to its reference
    (0 to 1). Ties are broken by the declared language first, then by language name.

    Null or empty texts have no words, fail, and get a null language and distances. These columns
    are also null for all rows if every document fails the base rules. A null ``lang`` is treated as
    ``""``, which has lower priority than named languages. Duplicate rows are all returned, but
    contribute only once to the reference histograms.
    """
    lang = F.make_valid_utf8(F.coalesce(F.col("lang").cast("string"), F.lit("")))
    texts = select_texts(docs, lang.alias("lang"))
    with WorkingTables(docs.sparkSession) as tables:
        common_words = tables.store(_find_common_words(texts, rules))
        profile_docs = partial(
            _profile_documents,
            widespread=_collect_major_language_words(texts, common_words, rules),
            rules=rules,
        )
        joined = texts.join(
            broadcast_if_small(common_words, width=rules.common_words), "lang", "left"
        )
        profiles = tables.keep(
            tables.store(
                joined.mapInArrow(
                    profile_docs, f"{_METRICS_SCHEMA}, {_HISTOGRAM_SCHEMA}"
                )
            )
        )
        examples = profiles.filter("NOT base_failed").select(
            "language", "classes", "words"
        )
        examples = tables.store(examples.distinct())
        # Fit on all examples first, then refit without the outliers that the initial fit rejects.
        initial_sums = tables.store(_sum_shares_by_language(examples, rules))
        pooled = _pool_histograms(initial_sums, rules)
        inliers = _add_reference_distances(
            examples, initial_sums, pooled, rules
        ).filter("is_close")
        refit_sums = tables.keep(tables.store(_sum_shares_by_language(inliers, rules)))

    pooled = pooled if refit_sums.isEmpty() else _pool_histograms(refit_sums, rules)
    is_scorable = (F.col("n_words") > 0) & bool(pooled.any())
    result_columns = ("language", "character_distance", "word_distance")
    return _add_reference_distances(profiles, refit_sums, pooled, rules).select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        (F.col("is_close") & ~F.col("base_failed")).alias("kept"),
        *(F.when(is_scorable, F.col(name)).alias(name) for name in result_columns),
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Compute the Jensen-Shannon distance (0 to 1) between histograms along the last axis."""
    p = _normalize_counts(counts)
    q = _normalize_counts(reference)
    divergence = _entropy((p + q) / 2) - (_entropy(p) + _entropy(q)) / 2
    return np.sqrt(np.maximum(divergence, 0))


def _find_common_words(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the top ``common`` words per ``lang``, ranked by how many documents use them often."""
    doc_counts = texts.drop("doc_id").mapInArrow(
        _count_frequent_word_docs, "lang string, word string, n_docs long"
    )
    totals = (
        doc_counts.filter("word != ''")
        .groupBy("lang", "word")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("n_docs"), "word")
    )
    top_words = totals.withColumn("rank", rank).filter(
        F.col("rank") <= rules.common_words
    )
    ranked = F.sort_array(F.collect_list(F.struct("rank", "word")))
    return top_words.groupBy("lang").agg(ranked["word"].alias("common"))


def _collect_major_language_words(
    texts: DataFrame, common_words: DataFrame, rules: QualityRules
) -> dict[str, list[str]]:
    """Collect each major language's common words. ``widespread_share`` bounds the result size."""
    lang_counts = texts.groupBy("lang").count()
    major_langs = lang_counts.filter(
        F.col("count") >= rules.widespread_share * texts.count()
    )
    return dict(sorted(common_words.join(major_langs, "lang", "left_semi").collect()))


def _count_frequent_word_docs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the documents where a word occurs more than once and makes up at least 1% of words."""
    for batch in split_batches(batches):
        terms = split_words(batch["text"]).as_terms()
        keys, counts = np.unique(terms.rows << 32 | terms.codes, return_counts=True)
        keys = keys[(counts > 1) & (100 * counts >= terms.counts()[keys >> 32])]
        langs = batch["lang"].take(keys >> 32)
        words = terms.vocabulary.take(keys & 0xFFFFFFFF)
        grouped = pa.table({"lang": langs, "word": words}).group_by(
            ["lang", "word"], False
        )
        totals = grouped.aggregate([([], "count_all")])
        yield from totals.rename_columns(["lang", "word", "n_docs"]).to_batches()


def _profile_documents(
    batches: Iterator[pa.RecordBatch],
    widespread: dict[str, list[str]],
    rules: QualityRules,
) -> Iterator[pa.RecordBatch]:
    def to_list_array(counts: np.ndarray) -> pa.Array:
        return to_lists(counts.ravel(), np.arange(len(counts) + 1) * counts.shape[1])

    for batch in split_batches(batches):
        words = split_words(batch["text"])
        class_counts = text_profile.count_character_classes(batch["text"])
        n_words = words.counts()
        n_repeat_words = text_profile.count_repeated_words(words)
        is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
        term_counts = TermCounts(words.as_terms(), rules.common_words)
        languages, common_counts = _detect_languages(batch, term_counts, widespread)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                "word_chars": class_counts.sum(axis=1)
                - class_counts[:, CHARACTER_CLASSES.index("blank")],
                "n_symbols": class_counts[:, CHARACTER_CLASSES.index("symbol")].copy(),
                "n_dup_lines": text_profile.count_duplicate_lines(batch["text"]),
                "n_repeat_words": n_repeat_words,
                "base_failed": (n_words < rules.min_words) | is_repetitive,
                "language": languages,
                "classes": to_list_array(class_counts),
                "words": to_list_array(
                    np.column_stack(
                        [common_counts, n_words - common_counts.sum(axis=1)]
                    )
                ),
            }
        )


def _detect_languages(
    batch: pa.RecordBatch, term_counts: TermCounts, widespread: dict[str, list[str]]
) -> tuple[pa.Array, np.ndarray]:
    """Return each text's detected language and its counts of that language's common words.

    Each word is weighted by its reciprocal rank in the candidate language.
    """
    languages = batch["lang"]
    counts = term_counts.of_own(batch["common"])
    has_lang = pc.binary_length(languages).to_numpy() > 0
    weights = 1 / np.arange(1, counts.shape[1] + 1)
    best_scores = (counts * weights).sum(axis=1) * np.where(
        has_lang, _LANGUAGE_LABEL_WEIGHT**2, 1
    )
    for lang, words in widespread.items():
        candidate_counts = term_counts.of_shared(words)
        scores = (candidate_counts * weights).sum(axis=1) * (
            _LANGUAGE_LABEL_WEIGHT if lang else 1
        )
        is_better = scores > best_scores
        languages = pc.if_else(is_better, lang, languages)
        counts[is_better], best_scores[is_better] = (
            candidate_counts[is_better],
            scores[is_better],
        )
    return languages, counts


def _sum_shares_by_language(examples: DataFrame, rules: QualityRules) -> DataFrame:
    """Sum both normalized histograms per language, in fixed point so row order has no effect."""
    lengths = {"classes": len(CHARACTER_CLASSES), "words": rules.common_words + 1}
    totals = {
        f"n_{name}": F.expr(f"aggregate({name}, 0L, (a, b) -> a + b)")
        for name in lengths
    }
    sums_sql = ", ".join(
        f"sum({_FIXED_POINT_SCALE} * {name}[{index}] div greatest(n_{name}, 1))"
        for name, length in lengths.items()
        for index in range(length)
    )
    return (
        examples.withColumns(totals)
        .groupBy("language")
        .agg(F.expr(f"array({sums_sql}) AS sums"))
    )


def _pool_histograms(language_sums: DataFrame, rules: QualityRules) -> np.ndarray:
    """Sum the histograms across all languages, aligning common words by rank."""
    bins = range(len(CHARACTER_CLASSES) + rules.common_words + 1)
    return np.array(
        language_sums.selectExpr(
            *(f"nvl(sum(sums[{index}]), 0)" for index in bins)
        ).first()
    )


def _add_reference_distances(
    profiles: DataFrame,
    language_sums: DataFrame,
    pooled: np.ndarray,
    rules: QualityRules,
) -> DataFrame:
    """Add both distances to the language's reference, and ``is_close`` if both are within limits."""

    def add_distances(batch: pa.RecordBatch) -> pa.RecordBatch:
        class_counts, word_counts, sums = (
            batch[name].flatten().to_numpy().reshape(len(batch), -1)
            for name in ("classes", "words", "sums")
        )
        references = _build_reference_histograms(
            sums / _FIXED_POINT_SCALE, pooled, rules.pooled_docs
        )
        thresholds = rules.max_character_distance, rules.max_word_distance
        is_close, distances = True, []
        for counts, reference, threshold in zip(
            (class_counts, word_counts), references, thresholds
        ):
            sampling_noise = (counts.shape[1] - 1) / (
                8 * np.log(2) * np.maximum(counts.sum(axis=1), 1)
            )
            distances.append(jensen_shannon_distance(counts, reference))
            is_close &= (
                distances[-1] ** 2
                <= threshold**2 + rules.noise_allowance * sampling_noise
            )
        new_columns = zip(
            ("is_close", "character_distance", "word_distance"), (is_close, *distances)
        )
        return pa.record_batch(
            {**{name: batch[name] for name in input_dtypes}, **dict(new_columns)}
        )

    input_dtypes = dict(profiles.dtypes)
    schema = ", ".join([*map(" ".join, input_dtypes.items()), _DISTANCE_SCHEMA])
    joined = profiles.join(
        broadcast_if_small(language_sums, width=len(pooled)), "language", "left"
    )
    sums = F.coalesce("sums", F.array_repeat(F.lit(0), len(pooled)))
    return joined.withColumn("sums", sums).mapInArrow(
        partial(map, add_distances), schema
    )


def _build_reference_histograms(
    sums: np.ndarray, pooled: np.ndarray, pooled_docs: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build both reference histograms for each row's language, smoothed with the pooled prior.

    The prior's letter mass is first redistributed to match the language's ratio of cased to
    caseless letters, so rare scripts are not penalized.
    """
    class_sums, word_sums = np.split(sums, [len(CHARACTER_CLASSES)], axis=1)
    pooled_classes, pooled_words = map(
        _normalize_counts, np.split(pooled, [len(CHARACTER_CLASSES)])
    )
    letter_share = pooled_classes[_CASELESS + _CASED].sum()
    caseless_share = _normalize_counts(class_sums[:, _CASELESS + _CASED])[:, :1]
    case_shares = (
        _normalize_counts(pooled_classes[_CASED])
        if pooled_classes[_CASED].any()
        else [1, 0]
    )
    prior = np.tile(pooled_classes, (len(sums), 1))
    prior[:, _CASELESS], prior[:, _CASED] = (
        letter_share * caseless_share,
        letter_share * (1 - caseless_share) * case_shares,
    )
    return class_sums + pooled_docs * prior, word_sums + pooled_docs * pooled_words


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=-1, keepdims=True)
    return counts / np.where(totals > 0, totals, 1)


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)
