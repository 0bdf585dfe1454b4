"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
Its output is materialized as Parquet on shared storage and read back by the next stage, so
losing an executor recomputes at most part of one stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from innledger.llm import decontamination, language, queries, secret_scan, simhash
from innledger.llm.secret_examples import generate_synthetic_findings
from innledger.scratch import materialize
from innledger.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a low language score.

    The language model is fitted on ``docs``. A null ``lang`` only excludes a row from training.
    """
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id per group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    matches = decontamination.find_benchmark_matches(docs, benchmark)
    return decontamination.drop_contaminated(docs, matches)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped."""
    forest = secret_scan.SecretForest.fit(generate_synthetic_findings(spark))
    return secret_scan.redact_secrets(docs, forest, "source").withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence. Null text yields only an end token."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_copy),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing plan."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, redact and pack a corpus of documents."
    )
    parser.add_argument("data", help="URI of the folder with documents and benchmark")
    parser.add_argument("output", help="URI of a new folder for the packing plan")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
