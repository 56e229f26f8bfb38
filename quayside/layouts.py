"""Explicit layouts of the files that jobs read and write. Schemas are never inferred from data."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The short name "avro" needs an extra package, while the class itself ships with Spark.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Maps each Spark type to its Avro type and the default used when a file is missing the field.
_AVRO_TYPES = {
    StringType(): ("string", ""),
    IntegerType(): ("int", 0),
    LongType(): ("long", 0),
    FloatType(): ("float", 0.0),
    DoubleType(): ("double", 0.0),
    BooleanType(): ("boolean", False),
}

# Metadata columns added alongside a record's own fields.
_RESERVED_NAMES = {"file_path", "line_no", "line_text", "problem", "rejected_text"}


def _check_field_names(schema: StructType) -> None:
    if conflicts := _RESERVED_NAMES.intersection(name.lower() for name in schema.names):
        raise ValueError(
            f"These field names are reserved: {', '.join(sorted(conflicts))}"
        )


@dataclass(frozen=True)
class DelimitedLayout:
    """Delimited text whose fields map to `schema` by position, with no header and no trimming.

    With `quoted`, double-quoted fields may contain the separator, and quotes are escaped by doubling.
    """

    schema: StructType
    separator: str = ";"
    quoted: bool = False

    def __post_init__(self) -> None:
        _check_field_names(self.schema)
        if not self.separator:
            raise ValueError("The separator must not be empty")


@dataclass(frozen=True)
class XmlLayout:
    """XML with records under the root element. Each record's children map to `schema` by tag."""

    root_tag: str
    record_tag: str
    schema: StructType

    def __post_init__(self) -> None:
        _check_field_names(self.schema)

    def only(self, *names: str) -> XmlLayout:
        """Return a copy with the schema pruned to the given fields, to reduce parser output."""
        return replace(self, schema=StructType([self.schema[name] for name in names]))


@dataclass(frozen=True)
class AvroLayout:
    """Avro records in which every field is nullable and has a default."""

    schema: StructType
    record_name: str = "Record"

    def __post_init__(self) -> None:
        for field in self.schema:
            if field.dataType not in _AVRO_TYPES:
                raise ValueError(f"No Avro type is defined for {field.simpleString()}")

    def to_json(self) -> str:
        """Return the Avro schema as JSON, as written to each file header."""
        fields = []
        for field in self.schema:
            avro_type, default = _AVRO_TYPES[field.dataType]
            fields.append(
                {"name": field.name, "type": [avro_type, "null"], "default": default}
            )
        return json.dumps(
            {"type": "record", "name": self.record_name, "fields": fields}
        )


PERSON = StructType().add("name", StringType()).add("age", IntegerType())
COMMENTED_PERSON = StructType([*PERSON, StructField("comment", StringType())])

PERSON_LINES = DelimitedLayout(PERSON)
QUOTED_PERSON_LINES = DelimitedLayout(PERSON, quoted=True)

PERSON_XML = XmlLayout("rootTag", "person", PERSON)
RECORD_XML = XmlLayout("root", "record", COMMENTED_PERSON)

# Default Avro record names, by source format.
LINE_RECORD_NAME = "Record"
XML_RECORD_NAME = "RecordXML"
