"""Pipeline that turns raw documents into packed training sequences.

Every stage takes a session, the previous stage's output, and the data directory. All stages except
the last preserve the input columns, regardless of their names. See each operator for how it
handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.llm import jaccard, mixing, pii, queries, toxicity
from courtcast.llm.tokenizer import tokenizer_file
from courtcast.session import apply_resource_settings
from courtcast.sources.scratch import WorkingTables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``.

    Null text is scored as an empty string.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of near-duplicates.

    Clusters use Jaccard similarity over five-word shingles with a threshold of 0.8. Documents with
    no words or a null id never match and are kept. Rows that share an id are kept or dropped
    together, so exact duplicate rows are not collapsed.
    """
    apply_resource_settings(spark)
    return jaccard.drop_near_duplicates(
        docs, jaccard.JaccardJoinOptions(shingle_words=5, threshold=0.8)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholder tags. Null text stays null.

    Recomputes ``n_chars`` if the column is present.
    """
    masked = pii.mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens so that no source, language or topic dominates.

    Null is treated as its own category, and a category too small to fill its quota is kept in full.
    """
    apply_resource_settings(spark)
    return mixing.sample_mixture(docs, tokenizer_file(queries.WORD_TOKENIZER))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens. Null text yields only the end token.

    Each piece includes its token ``ids``, so ``packing.build_padded_sequences`` can turn the output
    into training rows.
    """
    apply_resource_settings(spark)
    return queries.packed_pieces_with_ids(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    with WorkingTables(spark) as working_tables:
        for _, stage in STAGES:
            previous_docs, docs = docs, working_tables.store(stage(spark, docs, sf_dir))
            working_tables.release(previous_docs)
        return working_tables.keep(docs)
