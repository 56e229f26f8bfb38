"""End-to-end tests for batch jobs using real files. All invalid input is synthetic."""

from __future__ import annotations

import gzip
import json
import re
from datetime import UTC, datetime
from itertools import product
from unittest import mock

import pytest
from pyspark.sql.types import StructType

from quayside import storage
from quayside.jobs import ages, avro, delimited, large_files, text, xml
from quayside.layouts import PERSON, PERSON_XML, AvroLayout, DelimitedLayout, XmlLayout
from quayside.operators.delimited import parse_lines
from quayside.sinks.avro import write_avro
from quayside.sinks.quarantine import get_quarantine_path, screened
from quayside.sinks.text import write_lines, write_lines_with_prefix
from quayside.sources.files import read_lines
from quayside.sources.records import read_records
from quayside.sources.shards import read_avro, read_text_shards
from tests.helpers import (
    BOM,
    assert_same_rows,
    mount,
    persons_xml,
    physical_plan,
    write_files_atomically,
    records_xml,
    set_modified,
    shard_bytes,
)

PERSON_FIELDS = [
    {"name": "name", "type": ["string", "null"], "default": ""},
    {"name": "age", "type": ["int", "null"], "default": 0},
]
TRUNCATED_GZIP = gzip.compress(b"a;1\n" * 99)[:-6]


def read_output_lines(directory) -> list[bytes]:
    return sorted(b"".join(shard_bytes(directory).values()).splitlines(keepends=True))


def read_header_schemas(directory) -> list[dict]:
    headers = [
        raw[raw.index(b'{"type":"record"') :] for raw in shard_bytes(directory).values()
    ]
    assert headers
    return [
        json.JSONDecoder().raw_decode(header.decode("latin-1"))[0] for header in headers
    ]


def read_quarantined_records(spark, output, *columns):
    rejected_df = spark.read.parquet(f"{output}_quarantine")
    return rejected_df.selectExpr(
        "substring_index(file_path, '/', -1)", "problem", *columns
    )


def test_count_characters_includes_empty_and_hidden_files(spark, tmp_path):
    contents = {"a,b.txt": "é😀\r\n", "_empty": "", "z.gz": gzip.compress(b"a\xffb")}
    input_dir = write_files_atomically(
        tmp_path / "in", contents | {"cut.gz": TRUNCATED_GZIP}
    )
    text.count_characters(spark, f"{input_dir}/*", f"{tmp_path}/out")
    lines = [
        f"file://{input_dir}/{line}\n".encode()
        for line in ("_empty,0", "a,b.txt,5", "z.gz,3")
    ]
    assert read_output_lines(tmp_path / "out") == lines
    assert_same_rows(
        read_quarantined_records(spark, tmp_path / "out"), [("cut.gz", "unreadable")]
    )


def test_word_counts_are_written_as_lines(spark, tmp_path):
    input_dir = write_files_atomically(tmp_path / "in", {"a": "it's It", "b": "it"})
    text.count_words(spark, f"{input_dir}/*", f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == [b"It,1\n", b"it,2\n", b"s,1\n"]


def test_scan_text_logs_unreadable_files_and_continues(spark, tmp_path, caplog):
    input_dir = write_files_atomically(
        tmp_path, {"a": "é", "empty": "", "cut.gz": TRUNCATED_GZIP}
    )
    assert_same_rows(text.scan_text(spark, f"{input_dir}/*"), [(3, 1, 2, 1)])
    assert "cut.gz" in caplog.text


def test_copy_text_preserves_content_and_appends_newline(spark, tmp_path):
    input_dir = write_files_atomically(
        tmp_path / "in", {"a": BOM + "a\r\nb\n", "cut.gz": TRUNCATED_GZIP}
    )
    lines = text.copy_text(spark, f"{input_dir}/*", f"file://{tmp_path}/out")
    assert_same_rows(lines, [("a",), ("b",), ("",), ("",)])
    assert read_output_lines(tmp_path / "out") == [
        b"\n",
        b"\n",
        b"b\n",
        (BOM + "a\r\n").encode(),
    ]


def test_copy_text_writes_multi_block_file_to_single_shard(spark, tmp_path):
    content = "".join(f"line {n} é\r\n" for n in range(700_000)).encode()
    input_dir = write_files_atomically(
        tmp_path / "in", {"a.gz": gzip.compress(content, 1)}
    )
    text.copy_text(spark, f"{input_dir}/*", f"{tmp_path}/out")
    assert [raw for raw in shard_bytes(tmp_path / "out").values() if raw] == [
        content + b"\n"
    ]


def test_single_pass_quarantine_has_no_duplicates_when_tasks_rerun(spark, tmp_path):
    input_dir = write_files_atomically(
        tmp_path / "in", {"good": persons_xml(("a", 1)), "b": "<b/>", "c": ""}
    )
    parsed = read_records(spark, f"{input_dir}/*", PERSON_XML)
    output = f"{tmp_path}/out"
    with screened(parsed, output, strict=False) as records:
        assert "InMemory" not in physical_plan(records)
        for _ in range(2):
            assert_same_rows(records.drop("file_path"), [("a", 1)])
    assert_same_rows(
        read_quarantined_records(spark, output),
        [("b", "wrong_root"), ("c", "malformed")],
    )


def test_output_and_quarantine_support_hadoop_only_filesystem(spark, tmp_path):
    input_dir = write_files_atomically(
        tmp_path / "in", {"good": persons_xml(("a", 1)), "bad": ""}
    )
    output = mount(spark, "elsewhere", "depot", tmp_path) + "/out"
    assert_same_rows(xml.xml_to_avro(spark, f"{input_dir}/*", output), [("a", 1)])
    assert_same_rows(
        read_quarantined_records(spark, tmp_path / "out"), [("bad", "malformed")]
    )


def test_s3_uri_uses_s3a_filesystem(spark, tmp_path):
    input_dir = write_files_atomically(tmp_path / "in", {"a.csv": "a;1"})
    output = mount(spark, "s3a", "lake", tmp_path).replace("s3a:", "s3:") + "/out"
    assert_same_rows(
        delimited.csv_to_avro(spark, f"{input_dir}/*", output, strict=True), [("a", 1)]
    )
    assert shard_bytes(tmp_path / "out")


def test_rerun_completes_interrupted_shard_renaming(spark, tmp_path):
    lines = spark.range(0, 40, 1, 4).selectExpr("string(id) AS line_text")
    prefix = f"{tmp_path}/names"
    original_move = storage.Store.move

    def fail_on_third_shard(store, source, target):
        if target.endswith("00002-of-00004"):
            raise OSError("stopped for the test")
        original_move(store, source, target)

    with mock.patch.object(storage.Store, "move", fail_on_third_shard), pytest.raises(
        OSError
    ):
        write_lines_with_prefix(lines, prefix)
    assert 0 < len([*tmp_path.glob("names-*")]) < 4
    assert_same_rows(spark.read.text(write_lines_with_prefix(lines, prefix)), lines)
    with pytest.raises(FileExistsError):
        write_lines_with_prefix(lines, prefix)


def test_no_records_are_published_from_large_truncated_archive(spark, tmp_path):
    compressed = gzip.compress((b"x" * 997 + b";1\n") * 9000 + b"bad", 1)
    input_dir = write_files_atomically(
        tmp_path / "in", {"whole.dat": compressed, "cut.gz": compressed[:-4]}
    )
    result = delimited.archives_to_avro(spark, f"{input_dir}/*", f"{tmp_path}/out")
    counts_by_path = result.groupBy("rejected_path").count()
    assert_same_rows(counts_by_path, [(None, 9000), (f"file://{input_dir}/cut.gz", 1)])
    expected = [("cut.gz", "unreadable"), ("whole.dat", "no_age")]
    assert_same_rows(read_quarantined_records(spark, tmp_path / "out"), expected)


def test_lines_keep_leading_bom_regardless_of_sharding(spark, tmp_path):
    lines = [(BOM + "a",)] * 20
    write_lines(spark.createDataFrame(lines, "line_text STRING"), str(tmp_path))
    assert_same_rows(read_text_shards(spark, str(tmp_path)), lines)


def test_csv_to_avro_quarantines_invalid_lines_and_unreadable_files(spark, tmp_path):
    contents = {
        "a.csv": "a;1\n\nbad\r\n;2;x",
        "b.gz": gzip.compress(b"b; 3"),
        "c.gz": TRUNCATED_GZIP,
    }
    input_dir = write_files_atomically(tmp_path / "in", contents)
    output = tmp_path / "out"
    assert_same_rows(
        delimited.csv_to_avro(spark, f"{input_dir}/*", str(output)), [("a", 1), ("", 2)]
    )
    assert_same_rows(
        read_quarantined_records(spark, output, "rejected_text"),
        [
            ("a.csv", "no_age", "bad"),
            ("b.gz", "not_integer", "b; 3"),
            ("c.gz", "unreadable", None),
        ],
    )
    for header in read_header_schemas(output):
        assert header == {"type": "record", "name": "Record", "fields": PERSON_FIELDS}


def test_valid_line_prefilter_preserves_all_rejected_records(spark, tmp_path):
    texts = [
        "".join(parts)
        for parts in product(["", ";", "1", "99999", "-", "٣", " "], repeat=4)
    ]
    lines = spark.createDataFrame(
        [("a", x) for x in texts], "file_path STRING, line_text STRING"
    )
    outputs = [f"{tmp_path}/twice", f"{tmp_path}/once"]
    for one_pass, output in zip([False, True], outputs):
        delimited.csv_to_avro(spark, lines, output, one_pass=one_pass)
    assert_same_rows(
        *(
            read_quarantined_records(spark, output, "rejected_text")
            for output in outputs
        )
    )


def test_only_files_without_invalid_lines_are_published(spark, tmp_path):
    contents = {"good": "a;1\n\na;1", "bad": "b;2\n\nb;x\nb", "cut.gz": TRUNCATED_GZIP}
    input_dir = write_files_atomically(tmp_path / "in", contents)
    output = str(tmp_path / "out")
    validation_results = delimited.clean_files_to_avro(
        spark, f"{input_dir}/*", output
    ).drop("file_path")
    assert_same_rows(
        validation_results,
        [(True, 2, None, None), (False, 0, 3, "b;x"), (False, 0, 1, None)],
    )
    assert_same_rows(
        read_avro(spark, output, layout=AvroLayout(PERSON)), [("a", 1), ("a", 1)]
    )
    assert_same_rows(
        read_quarantined_records(spark, output),
        [("bad", "not_integer"), ("cut.gz", "unreadable")],
    )


def test_xml_to_avro_loads_no_records_from_invalid_files(spark, tmp_path):
    contents = {
        "good.xml.gz": gzip.compress(
            b"<rootTag><person><age>7</age></person></rootTag>"
        ),
        "cut.xml": persons_xml(("a", 1), ("b", 2))[:-15],
        "other.xml": records_xml(("c", 3)),
    }
    input_dir = write_files_atomically(tmp_path / "in", contents)
    output = tmp_path / "out [1]"
    assert_same_rows(xml.xml_to_avro(spark, f"{input_dir}/*", str(output)), [(None, 7)])
    assert_same_rows(
        read_quarantined_records(spark, storage.literal(str(output))),
        [("cut.xml", "malformed"), ("other.xml", "wrong_root")],
    )
    for header in read_header_schemas(output):
        assert header == {
            "type": "record",
            "name": "RecordXML",
            "fields": PERSON_FIELDS,
        }


def test_split_read_rejects_only_malformed_records(spark, tmp_path):
    document = persons_xml(("a", 1), ("b & c", 2), ("d", 3), ("cut", 4))[:-25]
    input_dir = write_files_atomically(tmp_path / "in", {"big.xml": document})
    output = tmp_path / "out"
    lines = xml.xml_to_csv(spark, f"{input_dir}/*", str(output), split=True)
    assert_same_rows(lines, [("a;1",), ("d;3",)])
    assert_same_rows(
        read_quarantined_records(spark, output, "left(rejected_text, 17)"),
        [
            ("big.xml", "malformed", f"<person><name>{prefix}")
            for prefix in ("b &", "cut")
        ],
    )
    totals = large_files.scan_xml(spark, f"{input_dir}/*").first()
    assert (totals.n_damaged, totals.n_records, totals.age_sum) == (2, 2, 4)


def test_count_records_writes_numbered_shards_with_prefix(spark, tmp_path):
    contents = {
        "a": records_xml(("A", 1), ("A", 2), ("b", 3)),
        "b": "<root><record/></root>",
    }
    input_dir = write_files_atomically(tmp_path / "in", contents)
    xml.count_records(spark, f"{input_dir}/*", f"{tmp_path}/out/names", strict=True)
    shards = sorted((tmp_path / "out").glob("[!.]*"))
    assert [path.name for path in shards] == [
        f"names-{n:05d}-of-{len(shards):05d}" for n in range(len(shards))
    ]
    lines = "".join(path.read_text() for path in shards).splitlines()
    assert sorted(lines) == ["A,2", "b,1", "null,1"]


@pytest.mark.parametrize(
    ("job", "good", "bad"),
    [
        (text.count_characters, "text", TRUNCATED_GZIP),
        (text.count_words, "text", TRUNCATED_GZIP),
        (delimited.csv_to_avro, "a;1", "a;1\nname;age"),
        (xml.count_records, records_xml(("a", 1)), "<root>"),
        (xml.xml_to_csv, persons_xml(("a", 1)), ""),
        (xml.xml_to_avro, persons_xml(("a", 1)), "<other/>"),
        (xml.checked_xml_to_avro, persons_xml(("a", 1)), "<rootTag>"),
    ],
)
def test_strict_mode_fails_without_publishing_and_allows_rerun(
    spark, tmp_path, job, good, bad
):
    input_dir = write_files_atomically(
        tmp_path / "in", {"good": good, "culprit.gz": bad}
    )
    output = f"{tmp_path}/published/out"
    with pytest.raises(Exception, match=r"strict mode.*culprit\.gz"):
        job(spark, f"{input_dir}/*", output, strict=True)
    assert not [
        *tmp_path.glob("published/out/part-*"),
        *tmp_path.glob("published/out-*"),
    ]

    assert job(spark, f"{input_dir}/good", output, strict=True).count() == 1
    with pytest.raises(FileExistsError):
        job(spark, f"{input_dir}/good", output, strict=True)


def test_rerun_does_not_publish_stale_task_output(spark, tmp_path):
    stale_path = "_temporary/0/task_202403010000_0001_m_000000/part-00000-stale.txt"
    output = write_files_atomically(tmp_path / "out", {stale_path: "stale\n"})
    input_dir = write_files_atomically(tmp_path / "in", {"a": "fresh"})
    assert_same_rows(text.copy_text(spark, f"{input_dir}/*", str(output)), [("fresh",)])


@pytest.mark.parametrize(
    "output", ["s3a://bucket", "s3a://bucket/", "file:///", "/", "."]
)
def test_get_quarantine_path_rejects_root_paths(output):
    with pytest.raises(ValueError, match="no room beside"):
        get_quarantine_path(output)


def test_strict_xml_scan_fails_on_malformed_file(spark, tmp_path):
    write_files_atomically(
        tmp_path, {"good": persons_xml(("é😀", 5)), "culprit": "<rootTag>"}
    )
    assert_same_rows(xml.scan_xml(spark, f"{tmp_path}/*"), [(2, 1, 1, 1, 2, 5)])
    with pytest.raises(Exception, match="strict mode.*culprit"):
        xml.scan_xml(spark, f"{tmp_path}/*", strict=True).collect()


def test_chained_jobs_support_custom_tags_separator_and_schema(spark, tmp_path):
    schema = StructType.fromDDL("id BIGINT, price DOUBLE, label STRING, sold BOOLEAN")
    item = "<item><sold>true</sold><label> a;b </label><id> 9000000000 </id></item>"
    input_dir = write_files_atomically(
        tmp_path / "in", {"a.xml": f"<stock>{item}</stock>"}
    )
    xml_layout = XmlLayout("stock", "item", schema)
    line_layout = DelimitedLayout(schema, "|.|")
    xml.xml_to_csv(
        spark, f"{input_dir}/*", f"{tmp_path}/text", layout=xml_layout, separator="|.|"
    )
    items = delimited.csv_to_avro(
        spark,
        f"{tmp_path}/text/part-*",
        f"{tmp_path}/avro",
        layout=line_layout,
        record_name="Item",
    )
    assert_same_rows(items, [(9_000_000_000, 0.0, " a;b ", True)])
    assert {header["name"] for header in read_header_schemas(tmp_path / "avro")} == {
        "Item"
    }


def test_output_uri_scheme_selects_filesystem(spark, tmp_path):
    input_dir = write_files_atomically(tmp_path / "in", {"a.csv": "a;1\nbad"})
    (tmp_path / "store").mkdir()
    spark.conf.set(
        "fs.viewfs.mounttable.landing.link./bucket", f"file://{tmp_path}/store"
    )
    persons = delimited.csv_to_avro(
        spark, f"file://{input_dir}/*", "viewfs://landing/bucket/out"
    )
    assert_same_rows(persons, [("a", 1)])
    assert shard_bytes(tmp_path / "store/out") and shard_bytes(
        tmp_path / "store/out_quarantine"
    )


def test_jobs_read_input_from_mounted_filesystem(spark, tmp_path):
    contents = {"a.csv.gz": gzip.compress(b"a;1"), "x/b.xml": persons_xml(("b", 2))}
    spark.conf.set("fs.viewfs.mounttable.archive.link./in", f"file://{tmp_path}/in")
    write_files_atomically(tmp_path / "in", contents)
    input_dir = "viewfs://archive/in"
    assert_same_rows(
        delimited.csv_to_avro(spark, f"{input_dir}/*", f"{tmp_path}/csv"), [("a", 1)]
    )
    for split in (False, True):
        persons = xml.xml_to_avro(
            spark, f"{input_dir}/**.xml", f"{tmp_path}/{split}", split=split
        )
        assert_same_rows(persons, [("b", 2)])
    for pattern in ("*.none", "**.none"):
        with pytest.raises(FileNotFoundError, match="Nothing matches"):
            text.scan_text(spark, f"{input_dir}/{pattern}")


def test_output_is_partitioned_and_rejects_are_tagged_by_source(spark, tmp_path):
    contents = {"a.csv": "a;1\nx", "b.xml": persons_xml(("b", 2)), "c.xml": ""}
    input_dir = write_files_atomically(tmp_path / "in", contents)
    sources = {
        "csv": parse_lines(read_lines(spark, f"{input_dir}/*.csv")),
        "xml": read_records(spark, f"{input_dir}/*.xml", PERSON_XML),
    }
    output = tmp_path / "out"
    loaded = avro.load_sources_to_avro(
        spark, sources, str(output), layout=AvroLayout(PERSON)
    )
    assert_same_rows(loaded, [("csv", "a", 1), ("xml", "b", 2)])
    assert {name.split("/")[0] for name in shard_bytes(output)} == {
        "source=csv",
        "source=xml",
    }
    assert all(
        header["fields"] == PERSON_FIELDS for header in read_header_schemas(output)
    )
    assert_same_rows(
        read_quarantined_records(spark, output, "source"),
        [("a.csv", "no_age", "csv"), ("c.xml", "malformed", "xml")],
    )


def test_read_avro_defaults_missing_fields_and_preserves_nulls(spark, tmp_path):
    schema = "note STRING, age INT, name STRING"
    df = spark.createDataFrame([("c", 5, None), ("d", None, "a")], schema)
    expected = {
        ("name",): [(None, 0), ("a", 0)],
        ("age",): [("", 5), ("", None)],
        ("note", "age", "name"): [(None, 5), ("a", None)],
    }
    for columns, persons in expected.items():
        directory = str(tmp_path / "-".join(columns))
        write_avro(df, directory, AvroLayout(df.select(*columns).schema))
        assert_same_rows(
            read_avro(spark, directory, layout=AvroLayout(PERSON)), persons
        )
        counts = avro.count_with_reader_schema(
            spark, {"old": directory}, AvroLayout(PERSON)
        )
        assert_same_rows(counts, [("old", *person, 1) for person in persons])


def test_compaction_preserves_records_and_schema_in_files_near_target_size(
    spark, tmp_path
):
    persons = spark.range(0, 8000, 1, 40).selectExpr(
        "md5(string(id)) AS name", "id % 90 AS age"
    )
    write_avro(persons, f"{tmp_path}/small", AvroLayout(PERSON, "Kept"))
    compacted = avro.compact(
        spark, f"{tmp_path}/small", f"{tmp_path}/large", target_bytes=100_000
    )

    assert_same_rows(compacted, persons)
    _, *full_shard_sizes = sorted(map(len, shard_bytes(tmp_path / "large").values()))
    assert full_shard_sizes and all(
        80_000 < size <= 100_000 for size in full_shard_sizes
    )
    assert (
        read_header_schemas(tmp_path / "large")[0]
        == read_header_schemas(tmp_path / "small")[0]
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["large", "small"]


def test_compaction_rejects_mismatched_schemas(spark, tmp_path):
    persons = spark.createDataFrame([("a", 1)], PERSON)
    write_avro(persons, f"{tmp_path}/whole", AvroLayout(PERSON))
    write_avro(persons, f"{tmp_path}/names", AvroLayout(persons.select("name").schema))
    with pytest.raises(ValueError, match="another schema"):
        avro.compact(
            spark, [f"{tmp_path}/whole", f"{tmp_path}/names"], f"{tmp_path}/large"
        )


def test_compaction_ignores_schema_json_key_order(spark, tmp_path):
    persons = spark.createDataFrame([("a", 1)], PERSON).coalesce(1)
    write_avro(persons, f"{tmp_path}/small", AvroLayout(PERSON))
    (raw,) = shard_bytes(tmp_path / "small").values()
    reordered = raw.replace(
        b'"type":"record","name":"Record"', b'"name":"Record","type":"record"'
    )
    assert reordered != raw
    write_files_atomically(tmp_path / "small", {"other.avro": reordered})
    assert_same_rows(
        avro.compact(spark, f"{tmp_path}/small", f"{tmp_path}/large"), [("a", 1)] * 2
    )


def test_compaction_publishes_nothing_on_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    persons = spark.createDataFrame([("a", 1)], PERSON)
    write_avro(persons, f"{tmp_path}/small", AvroLayout(PERSON))
    monkeypatch.setattr(type(persons), "count", lambda df: 0)
    with pytest.raises(RuntimeError, match=re.escape("Read 1 records")):
        avro.compact(spark, f"{tmp_path}/small", f"{tmp_path}/large")
    assert [path.name for path in tmp_path.iterdir()] == ["small"]


def test_held_out_ages_are_evaluated_but_excluded_from_training(spark, tmp_path):
    training_xml = persons_xml(
        ("Ada A", 20), ("Ada B", 22), ("Lin A", 70), ("Lin B", 72), ("Lin C", 999)
    )
    results = []
    for held_out_age in (21, 100):
        held_out_xml = persons_xml(("Ada C", held_out_age), ("D, lin", "junk"))
        input_dir = write_files_atomically(
            tmp_path / f"in{held_out_age}",
            {"early": training_xml, "later": held_out_xml},
        )
        set_modified(input_dir / "early", datetime(2020, 1, 1, tzinfo=UTC))
        output = f"{tmp_path}/out{held_out_age}"
        cutoff = datetime(2021, 1, 1, tzinfo=UTC)
        estimates = ages.estimate_ages(
            spark, f"{input_dir}/*", output, train_before=cutoff
        )
        results.append({row.name: row[1:] for row in estimates.collect()})
        evaluation = spark.read.json(f"{output}/evaluation").first()
        assert (evaluation.n_held_out, evaluation.baseline_error) == (
            1,
            held_out_age - 21,
        )
        assert evaluation.model_error == pytest.approx(held_out_age - 21, abs=0.5)
    assert results[0] == results[1]
    assert results[0]["D, lin"] == (1, pytest.approx(71, abs=0.5))
