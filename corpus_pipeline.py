"""Five-stage pipeline that turns raw documents into a shuffled training set.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages but the last preserve
their input columns, including extra columns of any name. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally import build_session
from adtally.llm.credentials import redact_secrets, train_secret_model
from adtally.llm.decontamination import drop_contaminated
from adtally.llm.frames import alias_passthrough_columns
from adtally.llm.language import UNDETERMINED, identify_language, train_trigram_model
from adtally.llm.mixing import mix_sources
from adtally.llm.near_duplicates import drop_near_duplicates
from adtally.llm.queries import read_corpus
from adtally.scratch import materialize, scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Predict ``lang`` from each document's text and source, and drop documents whose language is undetermined.

    Candidate languages come from the documents' existing labels, and null labels are filled in. Texts that are null,
    empty, without letters, or too short or too unlike any candidate to classify are dropped. Duplicate rows are all
    kept or all dropped. If no document is labelled there are no candidates, so any text with letters is kept as 'und'.
    """
    model = train_trigram_model(docs)
    identified = identify_language(
        alias_passthrough_columns(docs, "text", "lang", "source"), model, host="source"
    )
    is_unlabelled = model.languages == (UNDETERMINED,)
    should_keep = (
        F.col("language_confidence") > 0
        if is_unlabelled
        else F.col("language") != UNDETERMINED
    )
    filtered_docs = identified.filter(should_keep).withColumn("lang", F.col("language"))
    return filtered_docs.drop("language", "language_confidence").toDF(*docs.columns)


def keep_first_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster. Rows with null ids are kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Texts without words are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. All rows are kept, and null text stays null."""
    redacted = redact_secrets(docs, train_secret_model(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by the square root of its size."""
    return mix_sources(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_first_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the training set to a new directory."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a shuffled training set."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the training set")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
