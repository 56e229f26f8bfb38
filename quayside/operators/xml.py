"""Parse XML documents into typed rows.

Each task parses its Arrow batches with Expat and extracts only the text of the required fields;
casting and all later steps use Spark expressions. Spark's `from_xml` is unsuitable: it validates
neither the root tag nor content after the root, and it copies nested markup into field values.
"""

from __future__ import annotations

import codecs
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import chain
from xml.etree.ElementTree import Element, ParseError, TreeBuilder, XMLParser
from xml.parsers import expat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from quayside.functions.text import quote_regex
from quayside.functions.values import XML_WHITE_SPACE, xml_value
from quayside.layouts import XmlLayout
from quayside.operators.arrow_batches import flat_map_rows
from quayside.operators.rejects import UNREADABLE

MALFORMED = "malformed"
WRONG_ROOT = "wrong_root"

# When a file is parsed into multiple rows, this column is true for all but one of them.
CONTINUED = "continued"

_FEED_BYTES = 64 * 1024
_PIECES_PER_BATCH = 16
# Files up to this size are parsed in a single pass. Larger files are validated, then read again.
_SINGLE_PASS_BYTES = 8 * 1024 * 1024


def _create_parser(builder: TreeBuilder) -> expat.XMLParserType:
    """Create a parser that does not expand namespaces or load external entities."""
    parser = expat.ParserCreate("utf-8")
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    return parser


def sanitize_utf8(data: bytes) -> bytes:
    """Replace each truncated UTF-8 sequence and each other invalid byte with U+FFFD."""
    return data.decode(errors="replace").encode()


def sanitize_utf8_chunks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Like `sanitize_utf8`, but handles characters that span chunk boundaries."""
    return (
        text.encode() for text in codecs.iterdecode(chunks, "utf-8", errors="replace")
    )


class RootChildrenParser:
    """Single-pass streaming parser that yields the root's children as they are completed.

    After parsing, `root_tag` holds the root tag, or None if the document `is_malformed`. Set
    `plain_tags` only if no tags are namespaced: it enables a faster parser that would rewrite them.
    """

    def __init__(self, plain_tags: bool = False) -> None:
        builder = TreeBuilder()
        self._document = builder.start("document", {})
        self.is_malformed = False
        if plain_tags:
            parser = XMLParser(target=builder, encoding="utf-8")
            self._feed = parser.feed
            self._finish = parser.close
        else:
            parser = _create_parser(builder)
            self._feed = parser.Parse
            self._finish = partial(parser.Parse, b"", True)

    @property
    def root_tag(self) -> str | None:
        return None if self.is_malformed else self._document[0].tag

    def _take_off(self, child_slice: slice) -> list[Element]:
        children = []
        for root in self._document:
            children = root[child_slice]
            del root[child_slice]
        return children

    def read(self, chunks: Iterable[bytes]) -> Iterator[list[Element]]:
        """Yield batches of children in order, consuming all chunks even if the XML is malformed."""
        chunks = iter(chunks)
        try:
            for chunk in chunks:
                if b"\0" in chunk[:2]:
                    # NUL is invalid in XML, but at the start it would make Expat assume UTF-16.
                    raise ParseError("NUL")
                for start in range(0, len(chunk), _FEED_BYTES):
                    yield self._take_off(slice(-1))
                    self._feed(chunk[start : start + _FEED_BYTES])
            self._finish()
        except (ParseError, expat.ExpatError):
            self.is_malformed = True
            deque(chunks, maxlen=0)
        yield self._take_off(slice(None))


def root_if_well_formed(chunks: Iterable[bytes]) -> str | None:
    """Return the root tag, or None if the document is malformed. Skips tree building for speed."""
    parser, chunks, tags = expat.ParserCreate("utf-8"), iter(chunks), []

    def capture_root_tag(tag: str, _attributes: dict) -> None:
        tags.append(tag)
        parser.StartElementHandler = None

    parser.StartElementHandler = capture_root_tag
    with suppress(expat.ExpatError):
        if all(b"\0" not in chunk[:2] and parser.Parse(chunk) for chunk in chunks):
            parser.Parse(b"", True)
            return tags[0]
    deque(chunks, maxlen=0)
    return None


def get_document_problem(actual_tag: str | None, root_tag: str) -> str | None:
    """Return `MALFORMED` for a missing root tag, `WRONG_ROOT` for a mismatch, or None if valid."""
    return None if actual_tag == root_tag else WRONG_ROOT if actual_tag else MALFORMED


def _parse_leading_element(data: bytes) -> tuple[Element | None, bool]:
    """Parse the element at the start of `data`, ignoring trailing content. Return the element
    (None unless well-formed) and whether more data could still complete it."""
    builder, opened, closed = TreeBuilder(), [], []
    parser = _create_parser(builder)
    needs_more_data = False
    parser.StartElementHandler = lambda tag, attrib: opened.append(
        builder.start(tag, attrib)
    )
    parser.EndElementHandler = lambda tag: closed.append(builder.end(tag))
    with suppress(expat.ExpatError):
        needs_more_data = bool(parser.Parse(data))
        parser.Parse(b"", True)
    return (
        (opened[0], False)
        if opened and len(opened) == len(closed)
        else (None, needs_more_data)
    )


def _get_direct_text(element: Element) -> str:
    return (element.text or "") + "".join(child.tail or "" for child in element)


def field_texts(record: Element) -> dict[str, str]:
    """Map each child tag to its direct text, keeping the last occurrence of a repeated tag."""
    return {
        child.tag: _get_direct_text(child) if len(child) else child.text or ""
        for child in record
    }


def _markup_names(record: Element) -> dict[str, list[str]]:
    return {
        "elements": sorted({child.tag for child in record}),
        "attributes": record.keys(),
    }


def extract_records(
    data: bytes, record_tag: str, describe: Callable[[Element], dict] = field_texts
) -> tuple[str | None, list[dict]]:
    """Return the root tag and `describe(record)` for each record, or `(None, [])` if malformed."""
    parser = RootChildrenParser(plain_tags=b":" not in data and b"xmlns" not in data)
    children = chain.from_iterable(parser.read([data]))
    records = [describe(child) for child in children if child.tag == record_tag]
    return parser.root_tag, [] if parser.is_malformed else records


def _read_document(
    root_tag: str,
    record_tag: str,
    describe: Callable[[Element], dict],
    data: bytes | None,
) -> Iterator[tuple[str | None, list[dict] | None]]:
    actual_tag, records = extract_records(data or b"", record_tag, describe)
    problem = UNREADABLE if data is None else get_document_problem(actual_tag, root_tag)
    yield problem, None if problem else records


def read_stream(
    open_chunks: Callable[[], Iterable[bytes]],
    layout: XmlLayout,
    one_go_bytes: int = _SINGLE_PASS_BYTES,
) -> Iterator[tuple[str | None, list[dict] | None]]:
    """Yield a file's error code, or its records in bounded batches, using constant memory.

    The entire file is read and validated before anything is yielded.
    """
    buffer = bytearray()
    chunks = sanitize_utf8_chunks(open_chunks())
    for chunk in chunks:
        buffer += chunk
        if len(buffer) > one_go_bytes:
            break
    else:
        yield from _read_document(
            layout.root_tag, layout.record_tag, field_texts, bytes(buffer)
        )
        return
    if problem := get_document_problem(
        root_if_well_formed(chain([buffer], chunks)), layout.root_tag
    ):
        yield problem, None
        return
    parser = RootChildrenParser()
    for children in parser.read(sanitize_utf8_chunks(open_chunks())):
        yield None, [
            field_texts(child) for child in children if child.tag == layout.record_tag
        ]
    if parser.is_malformed:
        raise OSError("A file that was found sound has changed since")


def _read_complete_pieces(record_tag: str, fragments: list[bytes]) -> Iterator[tuple]:
    """Parse the leading record of each fragment, rejecting fragments that do not start with one.

    Each batch is first parsed as a single document. If the record count equals the fragment count,
    every fragment starts with a record. Otherwise the fragments are parsed individually.
    """
    for start in range(0, len(fragments), _PIECES_PER_BATCH):
        batch = fragments[start : start + _PIECES_PER_BATCH]
        _, records = extract_records(
            b"<pieces>%b</pieces>" % b"".join(batch), record_tag
        )
        if len(records) != len(batch):
            records = []
            for fragment in batch:
                if (record := _parse_leading_element(fragment)[0]) is None:
                    yield MALFORMED, None, fragment
                else:
                    records.append(field_texts(record))
        yield None, records, None


def read_pieces(chunks: Iterable[bytes], layout: XmlLayout) -> Iterator[tuple]:
    """Split a stream before each record start tag and parse the leading record of each fragment.

    Yields `(problem, records, rejected_text)` tuples. Content before the first record or after a
    fragment's record is ignored and dropped from the buffer as early as possible, as is the
    remainder of a long malformed fragment.
    """
    boundary_regex = re.compile(record_boundary(layout))
    buffer = bytearray()
    flush_threshold = _FEED_BYTES
    for chunk in sanitize_utf8_chunks(chunks):
        buffer += chunk
        if len(buffer) < flush_threshold:
            continue
        fragments = boundary_regex.split(buffer)[1:]
        if fragments and _parse_leading_element(fragments[-1])[1]:
            buffer = bytearray(fragments.pop())
        else:
            # Keep only enough bytes for a start tag that spans a chunk boundary.
            del buffer[: -len(f"<{layout.record_tag}".encode())]
        yield from _read_complete_pieces(layout.record_tag, fragments)
        flush_threshold = max(_FEED_BYTES, 2 * len(buffer))
    yield from _read_complete_pieces(
        layout.record_tag, boundary_regex.split(buffer)[1:]
    )


def _build_result_schema(record_type: StructType) -> StructType:
    return (
        StructType().add("problem", StringType()).add("records", ArrayType(record_type))
    )


def _raw_record_schema(layout: XmlLayout) -> StructType:
    return StructType([StructField(name, StringType()) for name in layout.schema.names])


def parse_result_schema(layout: XmlLayout) -> StructType:
    """Return the parse result schema, with `problem` and `records` columns."""
    return _build_result_schema(_raw_record_schema(layout))


def multipart_result_schema(layout: XmlLayout) -> StructType:
    """Return the result schema for files that may be parsed into multiple rows."""
    return parse_result_schema(layout).add(CONTINUED, BooleanType())


def _parse_text_column(
    documents: DataFrame, parse_fn: Callable, result_schema: StructType
) -> DataFrame:
    encoded = documents.withColumn("raw_text", F.col("raw_text").cast("binary"))
    return flat_map_rows(
        encoded,
        parse_fn,
        given=["raw_text"],
        adding=result_schema,
        dropping=["raw_text"],
    )


def parse_documents(documents: DataFrame, layout: XmlLayout) -> DataFrame:
    """Replace `raw_text` with `records`, which holds each record's fields as raw strings.

    A document is valid if it is readable, well-formed and has the layout's root tag. An invalid
    document has a `problem` and no records, not even those preceding the error.
    """
    parse_fn = partial(_read_document, layout.root_tag, layout.record_tag, field_texts)
    return _parse_text_column(documents, parse_fn, parse_result_schema(layout))


def parse_markup(documents: DataFrame, layout: XmlLayout) -> DataFrame:
    """Like `parse_documents`, but each record lists its child `elements` and its `attributes`."""
    names_type = ArrayType(StringType())
    record_type = StructType().add("elements", names_type).add("attributes", names_type)
    parse_fn = partial(
        _read_document, layout.root_tag, layout.record_tag, _markup_names
    )
    return _parse_text_column(documents, parse_fn, _build_result_schema(record_type))


def record_boundary(layout: XmlLayout) -> bytes:
    """Return a bytes regex that matches the position before each record start tag."""
    return f"(?=<{quote_regex(layout.record_tag)}[>/{XML_WHITE_SPACE}])".encode()


def explode_records(parsed: DataFrame, layout: XmlLayout) -> DataFrame:
    """Explode `parsed` into one typed row per record and one rejected row per error.

    Missing strings are null. Missing or unparseable numbers default to 0.
    """
    placeholder = F.array(F.lit(None).cast(_raw_record_schema(layout)))
    exploded = parsed.withColumn(
        "_record", F.explode(F.coalesce("records", placeholder))
    )
    record = F.col("_record")
    typed_cols = {
        field.name: xml_value(record[field.name], field.dataType)
        for field in layout.schema
    }
    return exploded.drop("records", CONTINUED).withColumns(typed_cols).drop("_record")


def parse_records(documents: DataFrame, layout: XmlLayout) -> DataFrame:
    """Parse documents into one typed row per record, with one rejected row per invalid document."""
    return explode_records(parse_documents(documents, layout), layout)
