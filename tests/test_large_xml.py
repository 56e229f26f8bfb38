"""Tests that large XML files are parsed the same way as small ones. All documents are synthetic."""

from __future__ import annotations

import gzip
import random
import tracemalloc
from itertools import chain, repeat

import pytest
from pyspark.sql import functions as F

from quayside.layouts import PERSON_XML
from quayside.operators import xml, xml_blocks
from quayside.operators.xml_audits import compute_control_totals
from quayside.sources.records import read_parsed
from quayside.sources.tables import TABLE_SCHEMAS
from tests import formats
from tests.helpers import (
    BOM,
    assert_same_rows,
    make_listing,
    persons_xml,
    write_files_atomically,
)
from tests.sample_tables import split_into_blocks

PERSON = "<person><name>é😀</name><age>7</age></person>"
CHILD_FRAGMENTS = [
    *[
        PERSON,
        "<person/>",
        "<person\r\n id='1'><name>a\r\nb</name></person>",
        "text --> ?>",
    ]
    * 3,
    *(
        f"{start}{PERSON * n}{end}"
        for n in (1, 9)
        for start, end in [
            ("<!--", "-->"),
            ("<?note ", "?>"),
            ("<meta>", "</meta>"),
            ("<person><name><![CDATA[", "]]></name></person>"),
        ]
    ),
]


def build_xml_files() -> dict[str, bytes]:
    rng, files = random.Random(0), {}
    for n in range(60):
        body = "".join(
            rng.choices(CHILD_FRAGMENTS[: 16 if n % 2 else None], k=30)
        ).encode()
        valid_xml = (
            f'{BOM}<?xml version="1.0"?><rootTag>'.encode() + body + b"</rootTag>"
        )
        offset = rng.randrange(len(valid_xml))
        files[f"f{n}"] = rng.choice(
            [
                *[valid_xml] * 3,
                valid_xml.replace("é".encode(), b"\xc3"),
                valid_xml.replace(b"rootTag", b"other"),
                valid_xml[:offset],
                valid_xml[:-1],
                valid_xml[:offset] + b"&" + valid_xml[offset:],
                valid_xml + body,
                body,
            ]
        )
    return files | {"empty": b"", "bare": b"<rootTag/>"}


def expected_rows(files: dict[str, bytes | None]) -> list[tuple]:
    rows = []
    for path, raw in files.items():
        text = formats.decode(raw)
        if (status := formats.xml_status(text, "rootTag")) != "ok":
            rows.append((path, status, None, 0))
        records = formats.xml_records(text, "rootTag", "person")
        rows += [(path, None, *formats.person(record)) for record in records]
    return rows


@pytest.mark.parametrize("sizes", [[3, 11], [150, 1, 260], [1500]])
def test_block_parsing_matches_whole_file_regardless_of_boundaries(spark, sizes):
    files = build_xml_files()
    rows = [
        row
        for path, raw in files.items()
        for row in split_into_blocks(path, raw, sizes, step=2)
    ]
    parsed = xml_blocks.parse_files(
        spark.createDataFrame(rows, TABLE_SCHEMAS["file_blocks"])
    )
    assert_same_rows(xml.explode_records(parsed, PERSON_XML), expected_rows(files))
    assert compute_control_totals(parsed, PERSON_XML).first().n_files == len(files)


def test_parsed_rows_are_independent_of_listed_file_size(spark, tmp_path):
    files = build_xml_files()
    compressed = gzip.compress(files["f1"])
    write_files_atomically(
        tmp_path, files | {"packed.gz": compressed, "cut.gz": compressed[:-4]}
    )
    files |= {"packed.gz": files["f1"], "cut.gz": None, "gone": None, "lost": None}
    sizes = {name: [None, 0, 300, 10**9][n % 4] for n, name in enumerate(files)}
    parsed = read_parsed(
        spark, make_listing(spark, tmp_path, sizes), PERSON_XML, block_bytes=200
    )
    expected = expected_rows(
        {f"file://{tmp_path}/{name}": raw for name, raw in files.items()}
    )
    assert_same_rows(xml.explode_records(parsed, PERSON_XML), expected)


def test_large_file_is_parsed_by_multiple_tasks(spark, tmp_path):
    write_files_atomically(
        tmp_path, {"a.xml": persons_xml(*(("name", n) for n in range(20_000)))}
    )
    parsed = read_parsed(spark, f"{tmp_path}/a.xml", PERSON_XML, block_bytes=10_000)
    counts_by_partition = parsed.groupBy(F.spark_partition_id()).agg(
        F.sum(F.size("records"))
    )
    record_counts = [n_records for _, n_records in counts_by_partition.collect()]
    assert sum(record_counts) == 20_000
    assert max(record_counts) < 14_000 or spark.sparkContext.defaultParallelism == 1


def test_stream_over_single_pass_limit_is_validated_before_emitting_records():
    for raw in build_xml_files().values():
        chunks = [raw[start : start + 90] for start in range(0, len(raw), 90)]
        batches = list(xml.read_stream(chunks.copy, PERSON_XML, one_go_bytes=100))
        ((error, records),) = xml.read_stream(chunks.copy, PERSON_XML)
        assert {batch_error for batch_error, _ in batches} == {error}
        assert [record for _, batch in batches for record in batch or []] == (
            records or []
        )


def test_text_outside_records_is_not_buffered():
    def make_filler_chunks():
        return repeat(b"<item>no record</item>" * 3000, 300)

    long_record = [
        b"<per",
        b"son><name>",
        *repeat(b"n" * 50_000, 4),
        b"</name></person>",
    ]
    tracemalloc.start()
    chunks = chain(
        make_filler_chunks(), long_record, make_filler_chunks(), [b"<person/>"]
    )
    results = list(xml.read_pieces(chunks, PERSON_XML))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [record for _, batch, _ in results for record in batch] == [
        {"name": "n" * 200_000},
        {},
    ]
    assert peak_bytes < 5_000_000


def test_parsed_rows_are_independent_of_block_run_length(spark):
    files = build_xml_files()
    rows = [
        row
        for path, raw in files.items()
        for row in split_into_blocks(path, raw, [150, 1, 60])
    ]
    blocks = spark.createDataFrame(rows, TABLE_SCHEMAS["file_blocks"])
    parsed = xml_blocks.parse_files(blocks, run_bits=3)
    assert_same_rows(xml.explode_records(parsed, PERSON_XML), expected_rows(files))
    fragments = xml_blocks.parse_pieces(blocks, run_bits=3)
    expected = [
        (p, *row)
        for p, raw in files.items()
        for row in xml.read_pieces([raw], PERSON_XML)
    ]
    expected = spark.createDataFrame(
        [(*row, text and bytes(text).decode()) for *row, text in expected],
        fragments.schema,
    )
    assert_same_rows(
        *(xml.explode_records(df, PERSON_XML) for df in (fragments, expected))
    )


@pytest.mark.parametrize(
    "parse, n_records",
    [(xml_blocks.parse_files, 20_000), (xml_blocks.parse_pieces, 40_000)],
)
def test_per_file_stage_processes_small_fraction_of_input(
    spark, monkeypatch, parse, n_records
):
    body = PERSON * 20_000
    original_over_files = xml_blocks._over_files
    byte_counts = []

    def track_input_bytes(fragments, *args):
        byte_counts.append(fragments.agg(F.sum(F.length("raw_bytes"))).first()[0])
        return original_over_files(fragments, *args)

    monkeypatch.setattr(xml_blocks, "_over_files", track_input_bytes)
    rows = [
        *split_into_blocks("sound", f"<rootTag>{body}</rootTag>".encode(), [61]),
        *split_into_blocks(
            "unclosed", f"<rootTag><person>{body}</rootTag>".encode(), [5000]
        ),
    ]
    parsed = parse(spark.createDataFrame(rows, TABLE_SCHEMAS["file_blocks"]))
    counts = xml.explode_records(parsed, PERSON_XML).groupBy("problem").count()
    assert_same_rows(counts, [(None, n_records), ("malformed", 1)])
    assert sum(byte_counts) < len(body) / 20
