import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from courtcast.llm import queries
from courtcast.llm.packing import build_padded_sequences
from courtcast.llm.pii import mask_personal_data
from courtcast.llm.tokenizer import tokenizer_file
from tests.llm import made_up

COLUMNS = [
    ("doc_id", pa.int64()),
    *((name, pa.string()) for name in ("text", "lang", "source")),
]


def write_input_tables(folder, rows, labels):
    def write_parquet(name, fields, records):
        schema = pa.schema(fields)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in records], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")

    conflicting_fields = [(name, pa.string()) for name in made_up.CONFLICTING_COLUMNS]
    write_parquet(
        "documents", [*COLUMNS, ("n_chars", pa.int64()), *conflicting_fields], rows
    )
    write_parquet("labels", [("doc_id", pa.int64()), ("toxic", pa.int32())], labels)
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The toxic word and the email address are synthetic test data.
    texts = [
        made_up.generate_text(10 + n, 120) + " grobby" * (4 * (n % 5 == 0))
        for n in range(150)
    ]
    texts += [
        texts[1],
        texts[2] + " again",
        made_up.generate_text(7, 30) + " write to ann@example.org",
    ]
    rows = [
        (n, text, "en", "big" if n % 4 else "small") for n, text in enumerate(texts)
    ]
    rows += made_up.make_edge_case_documents()
    folder = write_input_tables(
        tmp_path, rows, [(n, int(n % 5 == 0)) for n in range(120)]
    )

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    outputs = {}
    schema = docs.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        outputs[name] = docs.collect()

    def get_doc_ids(stage_name):
        return made_up.sort_rows([row.doc_id] for row in outputs[stage_name])

    non_toxic_ids = [row[:1] for row in rows if "grobby" not in (row[1] or "")]
    assert get_doc_ids("toxicity") == made_up.sort_rows(non_toxic_ids)
    deduplicated_ids = [row for row in non_toxic_ids if row[0] not in (150, 151)]
    assert (
        get_doc_ids("near_duplicates")
        == get_doc_ids("personal_data")
        == made_up.sort_rows(deduplicated_ids)
    )
    (masked_row,) = (row for row in outputs["personal_data"] if row.doc_id == 152)
    assert masked_row.text.endswith("write to <EMAIL>") and masked_row.n_chars == len(
        masked_row.text
    )
    assert set() < set(outputs["mixing"]) < set(outputs["personal_data"])
    packed_doc_ids = [[row.doc_id] for row in outputs["packing"] if row.start == 0]
    assert made_up.sort_rows(packed_doc_ids) == get_doc_ids("mixing")


def test_masking_preserves_columns(spark):
    docs = made_up.create_documents_df(spark, [(1, "text")])
    assert corpus_pipeline.mask_personal_data(spark, docs, "").columns == docs.columns


def test_training_sequences_match_tokenized_masked_documents(spark, sample_dir):
    pieces = corpus_pipeline.run(spark, sample_dir)
    sequences = (
        build_padded_sequences(pieces, pad_id=0).select("sequence_id", "ids").collect()
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4") for sequence_id, ids in sequences
    }
    assert {len(ids) for ids in sequences.values()} == {4096}

    tokens_by_doc = {}
    for piece in pieces.drop("ids").orderBy("start").collect():
        ids = sequences[piece.sequence_id][piece.offset :][: piece.length]
        tokens_by_doc.setdefault(piece.doc_id, []).extend(ids.tolist())
    masked_df = mask_personal_data(queries.read_table(spark, sample_dir, "documents"))
    texts = dict(masked_df.select("doc_id", "text").collect())
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER))
    assert 0.3 < len(tokens_by_doc) / len(texts) < 0.5
    for doc_id, ids in tokens_by_doc.items():
        assert ids == reference_tokenizer.encode(
            texts[doc_id], add_special_tokens=False
        ).ids + [2]


def test_pipeline_handles_empty_input_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_input_tables(tmp_path, [], []))
    assert result_df.collect() == [] and "sequence_id" in result_df.columns
