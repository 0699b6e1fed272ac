"""Queries that run each corpus operator with its production settings on a directory of tables.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages``, each as ``NAME.parquet``. Constants
ending in ``_SQL`` are DuckDB reference queries that the tests compare against the Spark results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.expressions import is_in
from meterlake.llm import (
    mixing,
    packing,
    passages,
    pii,
    quality_rules,
    simhash,
    site_templates,
    vector_search,
)
from meterlake.llm.frames import store
from meterlake.llm.quality_classifier import score_quality, train_quality_model
from meterlake.llm.tokens import Vocabulary
from meterlake.llm.toxicity import score_toxicity, train_toxicity_model
from meterlake.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
DECISION_THRESHOLD = 0.3

_COUNTED_PII = ("email", "ip", "card", "phone")


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are exact or near duplicates of a passage in an earlier document."""
    return passages.find_passages(read_corpus_table(spark, sf_dir))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out one of four folds from training."""
    documents = read_corpus_table(spark, sf_dir)
    held_out = _in_fold(2, of=4)
    model = train_toxicity_model(
        documents, _read_training_labels(spark, sf_dir, "toxic", held_out)
    )
    return _with_predictions(score_toxicity(documents, model), held_out, "spans")


def quality_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main statistics, failed rules, and results under the base and prose policies."""
    ledger = store(quality_rules.build_ledger(read_corpus_table(spark, sf_dir)))
    base_failed = ~quality_rules.verdict(ledger, quality_rules.BASE_POLICY)
    return quality_rules.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token sequences and a checksum of its token ids."""
    return checksummed_pieces(read_corpus_table(spark, sf_dir)).drop("ids")


def checksummed_pieces(documents: DataFrame) -> DataFrame:
    """Pack the documents and return each chunk with its token ids and their CRC-32."""
    chunks = packing.pack_documents(documents, Vocabulary.load(TOKENIZER_FILE))
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def pii_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's email, IP, card and phone counts, a digest of those spans, and all its PII spans."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    counted_spans = f"filter(spans, span -> {is_in('span.kind', _COUNTED_PII)})"
    return pii.find_pii(read_corpus_table(spark, sf_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in _COUNTED_PII
        ),
        f"sha2({serialize_spans(counted_spans)}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, holding out one of five folds from training."""
    documents = read_corpus_table(spark, sf_dir)
    held_out = _in_fold(0, of=5)
    model = train_quality_model(
        documents, _read_training_labels(spark, sf_dir, "quality", held_out)
    )
    return _with_predictions(score_quality(documents, model), held_out)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component, using a maximum Hamming distance of 4."""
    groups = simhash.near_duplicate_groups(read_corpus_table(spark, sf_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbors of every 20th embedding by inner product, after integer quantization."""
    vectors = vector_search.quantize(
        read_corpus_table(spark, sf_dir, "embeddings"), scale=64
    )
    return vector_search.top_k(
        vector_search.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-document word allocation for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return plan_production_mix(read_corpus_table(spark, sf_dir)).allocation()


def plan_production_mix(documents: DataFrame) -> mixing.Mix:
    """Plan the data mix using the production source weights."""
    return mixing.plan_mix(
        documents, mixing.cyclic_weights(documents, SOURCE_WEIGHT_CYCLE)
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each web page's article text with the site template removed."""
    articles = site_templates.extract_main_text(
        read_corpus_table(spark, sf_dir, "pages")
    )
    return articles.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "template_chars",
        "furniture_chars",
    )


def _in_fold(fold: int, of: int) -> str:
    return f"(crc32(binary(string(doc_id))) % {of} <=> {fold})"


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: str
) -> DataFrame:
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~F.expr(held_out))
        .selectExpr("doc_id", f"{label_col} AS label")
    )


def _with_predictions(scores: DataFrame, held_out: str, *extra_cols: str) -> DataFrame:
    predicted = f"int(score >= {DECISION_THRESHOLD}d) AS predicted"
    return scores.selectExpr(
        "doc_id", f"{held_out} AS held_out", "score", predicted, *extra_cols
    )
