"""Predefined queries that run each operator on a full table in a data directory.

Large outputs, such as token ids and texts, are reported as hashes. The queries are entry points, so
they reconfigure the given session with ``apply_resource_settings``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.llm import (
    chat_trees,
    collocations,
    embedding_dedup,
    exact_dedup,
    filter_audit,
    jaccard,
    mixing,
    packing,
    pii,
    quality,
    repeats,
    token_shards,
    toxicity,
)
from courtcast.llm.tokenizer import tokenizer_file
from courtcast.session import apply_resource_settings
from courtcast.sources.scratch import create_scratch_folder
from courtcast.sources.tables import repartition_if_underparallelized

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
_CORE_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return apply_resource_settings(spark).read.parquet(f"{data_dir}/{table}.parquet")


def huffman_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded shards, then read them back and checksum the ids."""
    output_dir = f"{create_scratch_folder(spark)}/tokens"
    docs = _read_documents(spark, data_dir)
    token_shards.write_token_shards(
        docs, output_dir, tokenizer_file(BYTE_TOKENIZER), end_id=0
    )
    decoded = token_shards.read_token_shards(spark, output_dir)
    return decoded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches (cosine similarity >= 0.95), group and keep flag."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations as prefix trees, then read them back and hash each conversation."""
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER)
    trees = chat_trees.format_prefix_trees(turns, tokenizer_path)
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return chat_trees.read_prefix_trees(trees, tokenizer_path).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def remove_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and summarize the result per document.

    A 50-word passage can be under 400 bytes, so passages of more than 50 words shared with another
    document are also reported. Rows with the same ``doc_id`` get their maximum shared word count.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        return F.aggregate(
            spans_col,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        )

    docs = _read_documents(spark, data_dir)
    shared = repeats.shared_passages(docs, min_words=51).groupBy(
        F.col("doc_id").alias("sharer")
    )
    shared = shared.agg(F.max(sum_span_lengths("passages")).alias("n_shared_words"))
    deduplicated = repeats.remove_repeats(docs, min_bytes=400).select(
        "doc_id",
        "n_bytes",
        sum_span_lengths("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    joined = deduplicated.join(
        shared, F.col("doc_id").eqNullSafe(F.col("sharer"))
    ).drop("sharer")
    return joined.withColumn("has_repeated_passage", F.col("n_shared_words") > 0)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by Jaccard similarity of three-word shingles, with a threshold of 0.9."""
    options = jaccard.JaccardJoinOptions(shingle_words=3, threshold=0.9)
    return jaccard.find_similar_groups(_read_documents(spark, data_dir), options)


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    return quality.evaluate_quality(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it is in the holdout set."""
    scores = toxicity.score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    return packed_pieces_with_ids(read_table(spark, data_dir, "documents")).drop("ids")


def packed_pieces_with_ids(docs: DataFrame) -> DataFrame:
    """Return the ``packed_pieces`` columns for ``docs``, followed by the token ``ids``."""
    pieces = packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER), end_id=2)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's scored PII and secret spans, plus a hash of the four core kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return pii.find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _CORE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*_CORE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
        F.array_join(F.col("spans.score").cast("array<string>"), ",").alias("scores"),
    )


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated probability and whether it is in the rebalanced sample."""
    plan = mixing.build_mixing_plan(
        _read_documents(spark, data_dir), tokenizer_file(WORD_TOKENIZER)
    )
    return plan.drop("row_key")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as the one to keep."""
    groups = exact_dedup.group_exact_duplicates(
        _read_documents(spark, data_dir), keep="largest"
    )
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language."""
    return collocations.mine_collocations(_read_documents(spark, data_dir))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of the five filters removes per source, for every filter ordering."""
    labels = read_table(spark, data_dir, "labels")
    return filter_audit.audit_filters(_read_documents(spark, data_dir), labels)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_underparallelized(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
