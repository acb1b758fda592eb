"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, data)`` and covers the whole table it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.llm import (
    bpe,
    centroids,
    decontamination,
    html_text,
    packing,
    personal_data,
    piece_bpe,
    prefix_trie,
    quality,
    secrets,
    warc,
)


def _table(spark: SparkSession, data: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data}/{name}.parquet")


def page_records(spark: SparkSession, data: str) -> DataFrame:
    """Archive all pages as WARC files and describe the records read back."""
    return warc.archived_pages(_table(spark, data, "pages"))


def training_sequences(spark: SparkSession, data: str) -> DataFrame:
    """All documents as token ids, packed into sequences of equal length."""
    return packing.packed_sequences(_table(spark, data, "documents"), bpe.read_ranks())


def document_quality(spark: SparkSession, data: str) -> DataFrame:
    """A quality score for every document."""
    return quality.scored_documents(_table(spark, data, "documents"), _table(spark, data, "labels"))


def leaked_benchmark_items(spark: SparkSession, data: str) -> DataFrame:
    """Documents with passages of benchmark items."""
    return decontamination.benchmark_leaks(_table(spark, data, "documents"), _table(spark, data, "benchmark"))


def secrets_found(spark: SparkSession, data: str) -> DataFrame:
    """Credentials in documents, by place."""
    return secrets.secret_findings(_table(spark, data, "documents"), secrets.fit_secret_forest())


def token_digests(spark: SparkSession, data: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    decoded = bpe.encoded_documents(_table(spark, data, "documents"), bpe.read_ranks(), with_decoded=True)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def page_texts(spark: SparkSession, data: str) -> DataFrame:
    """The main text of every page."""
    return html_text.main_texts(_table(spark, data, "pages"))


def personal_data_found(spark: SparkSession, data: str) -> DataFrame:
    """Personal data in every document, by place."""
    documents = _table(spark, data, "documents")
    return personal_data.personal_data(documents, personal_data.fit_field(documents))


def piece_digests(spark: SparkSession, data: str) -> DataFrame:
    """Piece counts of all documents, with digests of the ids and of the text decoded from them."""
    encoded = piece_bpe.encoded_documents(_table(spark, data, "documents"), piece_bpe.read_model(), with_decoded=True)
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return encoded.select("doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_clusters(spark: SparkSession, data: str) -> DataFrame:
    """The cluster of every embedding, with the inertia of the clusters."""
    return centroids.described(centroids.clustered(_table(spark, data, "embeddings")))


def conversation_nodes(spark: SparkSession, data: str) -> DataFrame:
    """Beginnings that conversations share, with the words that processing them once would save."""
    return prefix_trie.prefix_nodes(_table(spark, data, "conversations"))
