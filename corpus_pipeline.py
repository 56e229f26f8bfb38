"""Build a training mixture from raw documents: `python corpus_pipeline.py TABLES OUTPUT`.

Each stage takes the previous stage's output and the corpus table directory. It selects only the
five `documents` columns, so extra columns never cause name conflicts. No stage truncates text, and
empty input produces empty output. Tie-breaking rules are documented on the underlying operators.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.decontamination import drop_contaminated
from quayside.llm.language_id import identify_document_languages
from quayside.llm.language_profiles import fit_profiles
from quayside.llm.near_duplicates import drop_near_duplicates
from quayside.llm.quality import drop_low_quality, fit_line_model
from quayside.llm.queries import training_mixture
from quayside.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from quayside.session import build_session
from quayside.workspace import scratch_tables, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or mostly boilerplate.

    Only the text is checked, so other columns may be null. Duplicate rows get the same result.
    """
    model = fit_line_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs.select(*DOCUMENT_COLUMNS), model)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with an unknown or uncertain language, and correct `lang` for the rest.

    `lang` is used as the declared language and `source` as the host; either may be null.
    Documents with null or empty text are dropped. Duplicate rows get the same result.
    """
    profiles = fit_profiles(read_corpus_table(spark, sf_dir, "documents"))
    filtered = identify_document_languages(
        docs.select(*DOCUMENT_COLUMNS), profiles
    ).filter("kept")
    return filtered.withColumn("lang", F.coalesce("language", "lang")).select(
        *DOCUMENT_COLUMNS
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster, and remove exact duplicate rows.

    Rows with no words or a null `doc_id` are never matched to other documents.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark.

    Documents with null or empty text are kept. Duplicate rows get the same result.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times by source weight, numbering the copies in `copy`.

    Null is its own source, and null text has zero weight. Duplicate rows get the same result.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return training_mixture(docs).draw(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize_temp:
        for _, stage in filter_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the mixture")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    args = parser.parse_args()
    run(build_session(args.master), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
