from collections import Counter
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from meterlake.llm.frames import store
from meterlake.llm.packing import TOKEN_ID
from meterlake.llm.queries import TOKENIZER_FILE
from meterlake.llm.tokens import Vocabulary
from tests.building import values
from tests.llm.corpora import DOCUMENT_SCHEMA, make_sentence


def run(documents, data_dir):
    documents.write.parquet(str(data_dir / "documents.parquet"))
    return corpus_pipeline.run(documents.sparkSession, str(data_dir)).collect()


def test_packed_sequences_reflect_all_pipeline_stages(spark, tmp_path):
    # The email address is synthetic.
    pii_doc = (10, f"{make_sentence(10, 39)} someone@mail.example", "web")
    books = [(n, make_sentence(n, 40), "books") for n in range(5)]
    short_doc = (11, "too short", "web")
    duplicate_doc = (12, pii_doc[1].capitalize(), "web")
    segments = run(
        spark.createDataFrame(
            [*books, pii_doc, short_doc, duplicate_doc], DOCUMENT_SCHEMA
        ),
        tmp_path,
    )
    doc_counts = Counter(segment.doc_id for segment in segments)
    assert (
        doc_counts.pop(10) == 3
        and set(doc_counts) < set(range(5))
        and list(doc_counts.values()) == [1, 1, 1]
    )
    tokenizer = Tokenizer.from_str(Vocabulary.load(TOKENIZER_FILE).definition)
    expected_texts = {doc_id: text for doc_id, text, _ in books} | {
        10: f"{make_sentence(10, 39)} [EMAIL]"
    }
    for segment in segments:
        assert (
            tokenizer.decode(np.frombuffer(segment.ids, TOKEN_ID)[:-1].tolist())
            == expected_texts[segment.doc_id]
        )
        assert segment.ids_crc32 == crc32(segment.ids)


def test_edge_case_rows_preserve_schema_until_packing(spark, odd_documents):
    *filters, (_, pack) = corpus_pipeline.STAGES
    docs = odd_documents
    for _, stage in filters:
        docs = store(stage(spark, docs, ""))
        assert docs.dtypes == odd_documents.dtypes
    assert Counter(
        values(pack(spark, docs, "").filter("start = 0"), "doc_id")
    ) == Counter(values(docs, "doc_id"))


def test_empty_corpus_produces_no_sequences(no_documents, tmp_path):
    assert run(no_documents, tmp_path) == []
