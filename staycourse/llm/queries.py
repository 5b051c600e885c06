"""Entry points that run the corpus operators on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.llm.chunked_bpe import encode_documents
from staycourse.llm.decontamination import split_question_answer, contamination_report
from staycourse.llm.embedding_duplicates import find_embedding_duplicates
from staycourse.llm.labels import in_fold
from staycourse.llm.language_model import LanguageModel
from staycourse.llm.licenses import scan_licenses
from staycourse.llm.near_duplicates import cluster_near_duplicates
from staycourse.llm.quality import quality_scores
from staycourse.llm.token_shards import read_token_shards, write_token_shards
from staycourse.llm.tokenizer import default_tokenizer_path
from staycourse.llm.toxicity import toxicity_scores
from staycourse.llm.warc import read_warc, resolve_revisits, write_warc
from staycourse.sources.tables import read_table
from staycourse.sources.workspace import new_work_folder

END_OF_DOCUMENT_ID = 1


def weighted_minhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def multi_index_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, connected component and keep flag."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and best-matching benchmark item."""
    benchmark_items = split_question_answer(read_table(spark, data_dir, "benchmark"))
    return contamination_report(read_documents(spark, data_dir), benchmark_items)


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license of each row in the `files` table from its own notice or its parent directories."""
    return scan_licenses(read_table(spark, data_dir, "files"))


def discriminant_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels of two thirds of the documents, then score all documents."""
    held_out = in_fold(3, 1)
    train_labels = read_labels(spark, data_dir, "quality").filter(~held_out)
    return _with_prediction(
        quality_scores(read_documents(spark, data_dir), train_labels), held_out
    )


def token_shard_roundtrip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write grammar-compressed token shards, then read back each document's offset, token count and checksum."""
    folder = out_dir or new_work_folder(spark, "tokens")
    docs = read_documents(spark, data_dir)
    write_token_shards(
        docs, folder, tokenizer_path or default_tokenizer_path(), END_OF_DOCUMENT_ID
    )
    stored_docs = read_token_shards(spark, folder, as_bytes=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def bpe_roundtrip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return SHA-256 digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    encoded = encode_documents(
        docs,
        tokenizer_path or default_tokenizer_path(),
        with_decoded=True,
        as_bytes=True,
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)


def warc_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC with revisit records for duplicate payloads, then read them back and resolve revisits."""
    archives = write_warc(
        read_table(spark, data_dir, "pages"), out_dir or new_work_folder(spark, "warc")
    )
    return resolve_revisits(read_warc(archives, with_payload=False))


def weakly_supervised_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier with weak supervision, then score all documents.

    Training uses the labeling functions and the labels of four fifths of the documents.
    """
    held_out = in_fold(5, 0)
    train_labels = read_labels(spark, data_dir, "toxic").filter(~held_out)
    return _with_prediction(
        toxicity_scores(read_documents(spark, data_dir), train_labels), held_out
    )


def kneser_ney_scores(spark: SparkSession, data_dir: str, order: int = 3) -> DataFrame:
    """Train a Kneser-Ney language model on four fifths of the documents, then score all documents."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", in_fold(5, 1).alias("held_out")
    )
    model = LanguageModel.fit(docs.filter("NOT held_out"), order)
    scored = docs.select("doc_id", "held_out", model.scores().alias("scores")).select(
        "doc_id", "held_out", "scores.*"
    )
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning by `doc_id` if there are fewer partitions than cores."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(n_cores, "doc_id")
        if docs.rdd.getNumPartitions() < n_cores
        else docs
    )


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def _with_prediction(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
