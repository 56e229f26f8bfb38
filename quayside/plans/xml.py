"""Queries over `record_files` and `person_files`, the two tables of XML documents."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs import xml as jobs
from quayside.jobs.ages import estimate_ages
from quayside.jobs.delimited import csv_to_avro
from quayside.layouts import PERSON, PERSON_LINES, PERSON_XML, RECORD_XML, XmlLayout
from quayside.operators import counting, xml_audits
from quayside.operators.rejects import accepted
from quayside.operators.schemas import conform_to_schema
from quayside.operators.spelling import group_spellings
from quayside.operators.xml import explode_records, parse_documents, parse_records
from quayside.sinks.quarantine import quarantine_rejects
from quayside.sinks.text import as_lines
from quayside.sources.native import scan_lines
from quayside.sources.tables import read_file_table
from quayside.workspace import checkpoint, new_work_folder

TRAIN_BEFORE = datetime(2024, 3, 11, tzinfo=UTC)


def _read_record_files(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    return read_file_table(spark, tables, "record_files", *columns)


def _read_person_files(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    return read_file_table(spark, tables, "person_files", *columns)


def _parse_valid_records(documents: DataFrame, layout: XmlLayout) -> DataFrame:
    return accepted(parse_records(documents, layout))


def xml_name_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count records by name and write `name,count` lines under a file-name prefix."""
    return jobs.count_records(
        spark, _read_record_files(spark, tables), new_work_folder(spark, "names")
    )


def scan_xml(spark: SparkSession, tables: str) -> DataFrame:
    """Parse all person records and return totals that verify every field was read."""
    totals_df = jobs.scan_xml(spark, _read_person_files(spark, tables))
    return totals_df.withColumnsRenamed(
        {"n_records": "n_persons", "name_count": "n_named"}
    )


def xml_to_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Convert person records to `name;age` text shards, and read the lines back."""
    return jobs.xml_to_csv(
        spark, _read_person_files(spark, tables), new_work_folder(spark, "lines")
    )


def xml_to_avro(spark: SparkSession, tables: str) -> DataFrame:
    """Convert person records to Avro, and read them back."""
    return jobs.xml_to_avro(
        spark, _read_person_files(spark, tables), new_work_folder(spark, "persons")
    )


def commented_records_to_avro(spark: SparkSession, tables: str) -> DataFrame:
    """Write records to Avro with their comment field and read them back, preserving nulls."""
    output = new_work_folder(spark, "records")
    return jobs.xml_to_avro(
        spark, _read_record_files(spark, tables), output, layout=RECORD_XML
    )


def xml_to_csv_to_avro(spark: SparkSession, tables: str) -> DataFrame:
    """Chain two jobs: export person records as delimited text, then convert those files to Avro."""
    csv_folder = new_work_folder(spark, "lines")
    jobs.xml_to_csv(spark, _read_person_files(spark, tables), csv_folder)
    return csv_to_avro(
        spark, scan_lines(spark, csv_folder), new_work_folder(spark, "persons")
    )


def conversion_loss_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find person records lost, altered or introduced by a round trip through delimited text."""
    persons = _parse_valid_records(_read_person_files(spark, tables), PERSON_XML)
    return xml_audits.audit_text_round_trip(persons, PERSON_LINES)


def read_xml_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return each record's typed fields and source path. Invalid files are quarantined."""
    parsed_df = checkpoint(
        parse_documents(_read_record_files(spark, tables), RECORD_XML)
    )
    return explode_records(
        quarantine_rejects(parsed_df, new_work_folder(spark, "records")), RECORD_XML
    )


def persons_with_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Return each person with its source path. Missing names default to null and ages to 0."""
    return _parse_valid_records(_read_person_files(spark, tables), PERSON_XML)


def record_names(spark: SparkSession, tables: str) -> DataFrame:
    """Return every record's name, including duplicates. Other fields are pruned in the parser."""
    return _parse_valid_records(
        _read_record_files(spark, tables), RECORD_XML.only("name")
    ).select("name")


def records_as_persons(spark: SparkSession, tables: str) -> DataFrame:
    """Conform every record to the person schema's fields, column order and types."""
    return conform_to_schema(
        _parse_valid_records(_read_record_files(spark, tables), RECORD_XML), PERSON
    )


def person_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Format each person as an unquoted `name;age` string, preserving line breaks in names."""
    return as_lines(persons_with_defaults(spark, tables), ";", *PERSON.names)


def xml_file_check(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the files of both layouts and report which would fail a job."""

    def validate_files(
        layout_name: str, documents: DataFrame, layout: XmlLayout
    ) -> DataFrame:
        return xml_audits.check_files(documents, layout).select(
            F.lit(layout_name).alias("layout"), "*"
        )

    record_checks = validate_files(
        "records", _read_record_files(spark, tables), RECORD_XML
    )
    return record_checks.unionByName(
        validate_files("persons", _read_person_files(spark, tables), PERSON_XML)
    )


def xml_default_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count, per folder, explicit ages of 0 and those defaulted from missing or invalid values."""
    audit_df = xml_audits.audit_defaults(
        _read_person_files(spark, tables, "folder"), PERSON_XML, "folder"
    )
    return audit_df.withColumnRenamed("n_records", "n_persons")


def xml_ignored_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Find elements and attributes in source records that are not mapped to the schema."""
    return xml_audits.find_unmapped_fields(
        _read_record_files(spark, tables), RECORD_XML
    )


def top_names_per_folder(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most frequent record names in each source folder."""
    records = _parse_valid_records(
        _read_record_files(spark, tables, "folder"), RECORD_XML.only("name")
    )
    return counting.top_values(records, "folder", "name", name="n_records", top=10)


def folded_name_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count records by name after case, whitespace and Unicode normalization."""
    return counting.count_normalized_values(
        record_names(spark, tables), "name", name="n_records"
    )


def comment_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count each word's occurrences in record comments, and the records that contain it."""
    records = _parse_valid_records(
        _read_record_files(spark, tables), RECORD_XML.only("comment")
    )
    return counting.count_words_in_column(records, "comment")


def name_spelling_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate name counts over groups of names transitively linked by single-character edits."""
    names = record_names(spark, tables).filter(F.col("name").isNotNull())
    counts = counting.count_values(names, "name", name="n_records")
    groups = group_spellings(counts, "name", "n_records")
    return groups.withColumnsRenamed(
        {"group_leader": "group_name", "group_count": "group_records"}
    )


def missing_age_estimates(
    spark: SparkSession, tables: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Estimate an age per name, for imputing ages the conversion would silently default to 0.

    Trains only on files from before `train_before` and reports the error on the remaining files.
    """
    files = _read_person_files(spark, tables, "modified_at")
    return estimate_ages(
        spark, files, new_work_folder(spark, "ages"), train_before=train_before
    )
