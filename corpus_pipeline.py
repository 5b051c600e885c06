"""Filter toxic, low-quality, duplicate and benchmark-contaminated documents, then tokenize the rest.

Run it with `python corpus_pipeline.py DATA_DIR OUT_DIR`, or call `run`. The data directory contains
`documents`, `labels` and `benchmark` as Parquet.

Every stage treats null text as empty, passes other columns through regardless of their names, and
returns an empty table for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.llm.chunked_bpe import encode_documents
from staycourse.llm.decontamination import split_question_answer, drop_contaminated
from staycourse.llm.near_duplicates import drop_near_duplicates
from staycourse.llm.quality import (
    QualityModel,
    drop_low_quality,
    compute_document_statistics,
)
from staycourse.llm.queries import read_labels, read_documents
from staycourse.llm.tokenizer import default_tokenizer_path
from staycourse.llm.toxicity import ToxicityModel, drop_toxic
from staycourse.session import build_session
from staycourse.sources.tables import read_table, write_table
from staycourse.sources.workspace import new_work_folder, releasing_stages


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.5 or more. Each row is scored individually, regardless of its id."""
    return drop_toxic(
        docs, ToxicityModel.fit(docs, read_labels(spark, sf_dir, "toxic"))
    )


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a quality score below 0.5. Each row is scored individually, regardless of its id."""
    return drop_low_quality(
        docs,
        QualityModel.fit(
            compute_document_statistics(docs), read_labels(spark, sf_dir, "quality")
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of exact and near duplicates. Null-id rows are all kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop benchmark-contaminated documents. Rows with the same id, including null, are dropped as a group."""
    return drop_contaminated(
        docs, split_question_answer(read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and the SHA-256 hash of the decoded text."""
    encoded_df = encode_documents(docs, default_tokenizer_path(), with_decoded=True)
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages in order. Each result is written to `<stage>.parquet` and read back by the next stage."""
    out_dir = out_dir or new_work_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with releasing_stages(spark):
            docs = write_table(stage(spark, docs, sf_dir), out_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
