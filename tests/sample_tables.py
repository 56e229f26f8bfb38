"""Small sample tables of edge-case rows. All data, including corrupt data, is synthetic."""

from __future__ import annotations

import bz2
import gzip
import random
import zlib
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quayside.sources.tables import TABLE_SCHEMAS
from tests.helpers import BOM, zipped

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_START = datetime(2024, 3, 1, tzinfo=UTC)

LINES = [
    *[
        "a;1",
        "a;1",
        "a;+4",
        "a;-5",
        "a;007",
        ";2",
        "a;1;x",
        "a;-0",
        "a;" + "0" * 40 + "9",
    ],
    *["b;2147483647", "b;-2147483648", "b;70000", "b;2147483648", "b;" + "9" * 50],
    *[
        "",
        " ",
        "a",
        "a;",
        "a;;3",
        ";",
        "a; 3",
        "a;3 ",
        "a;1.5",
        "a;1e2",
        "a;+",
        "a;٣",
        "name;age",
    ],
    *[
        '"q";8',
        '"a;b";6',
        '"a""b";"7"',
        '"";1',
        '"open;1',
        '"a"b;1',
        'a"b;1',
        'a;"1',
        'a;1;"x',
    ],
    *[
        '"""";2',
        '";3',
        'a;"1"x',
        'a;""',
        "null;9",
        "😀;3",
        BOM + "a;1",
        "a;1\N{LINE SEPARATOR}",
    ],
    *["a\N{NEXT LINE}b;4", "a\0b;5", "x" * 5000 + ";6", '"' + 'y""' * 5000 + '";7'],
]

TEXTS = [
    *[
        None,
        b"",
        b"\n",
        b"a",
        b"a\n",
        b"a\r",
        b"a\r\nb\rc\n\n\r",
        b"  \n \t",
        b"\r\r\n\n",
    ],
    *[
        text.encode()
        for text in (BOM, BOM + "a\n" + BOM + "b", BOM * 2 + "c", BOM + "\n")
    ],
    *[
        b"a\xffb",
        b"\xe2\x82",
        b"\xe2\x82\n\xac",
        b"\xed\xa0\x80",
        b"\xf0\x9f\x98",
        b"\xc0\x80",
    ],
    "é😀 𠀀x don't a_b1c e\N{COMBINING ACUTE ACCENT}t \N{REPLACEMENT CHARACTER}".encode(),
    "one\ftwo\N{NEXT LINE}three\N{LINE SEPARATOR}".encode(),
    b"the same words the same words\n" * 200,
    b"the same words the same words\n" * 200,
]

_NAMES = [
    *[
        "Ada",
        "Ada",
        "ada",
        " Ada ",
        "Adam",
        "Adem",
        "Edem",
        "dem",
        "A",
        "B",
        "null",
        "😀",
        "￮",
    ],
    *[
        "a;b",
        "a;5",
        "x&#10;y",
        "x;1&#13;y",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "É",
        "ΟΔΟΣ",
        "İ",
    ],
    *[
        "Ada\N{NO-BREAK SPACE} Lin",
        "Lin, Ada",
        BOM + "Ada",
        "&lt;&amp;&#x41;",
        "l\r\nm",
    ],
    *["long" * 700, "long" * 350 + "x" + "long" * 350, "long" * 699 + "lung"],
]
_AGES = [
    "36",
    " 7\n",
    "+4",
    "-0",
    "007",
    "",
    "x",
    "1.5",
    "2147483647",
    "2147483648",
    "٣",
    "1 2",
]
_RECORD_BODIES = [
    *(
        f"<name>{n}</name><age>{_AGES[i % len(_AGES)]}</age>"
        for i, n in enumerate(_NAMES)
    ),
    *[
        "",
        "<name/>",
        "<name> </name><age/>",
        "<age>3</age><name>first</name><name>last</name>",
    ],
    "<age>1</age><age>x</age><Name>upper</Name><extra/><extra><name>deep</name></extra>",
    "<name lang='x'>a<!-- c -->b<?pi?><b>dropped</b><![CDATA[<c>]]></name>",
    "<name>Ada</name><comment>one two one, 3x don't</comment>",
    "<comment>old</comment><comment>one <![CDATA[<{tag}>]]> t&#119;o</comment>",
    "<comment/><{tag}><name>nested</name></{tag}>",
]


def make_xml_documents(root: str, tag: str) -> list[str | None]:
    records = [f"<{tag}>{body.format(tag=tag)}</{tag}>" for body in _RECORD_BODIES]
    records.append(
        f"<{tag}\n id='1' name='attribute' xml:lang='en'><age>5</age></{tag}><{tag}/>"
    )
    records.append(f"<!-- {records[0]} --><meta>{records[0]}</meta><{tag}s/>")
    full_doc = f"<{root}>{''.join(records)}</{root}>"
    short_doc = f"<{root}>\r\n  {records[0]}\r\n  {records[4]}</{root}>\n"
    return [
        *[
            full_doc,
            full_doc,
            short_doc,
            BOM + short_doc,
            f"<{root}/>",
            short_doc + "<!-- end -->",
        ],
        '<?xml version="1.0" encoding="UTF-16"?>' + full_doc,
        BOM + '<?xml version="1.0" encoding="ISO-8859-1"?>' + full_doc,
        *[
            None,
            "",
            "no XML",
            full_doc[:-3],
            short_doc + "junk",
            short_doc + short_doc,
            BOM * 2 + short_doc,
        ],
        *[
            short_doc.replace("Ada", invalid)
            for invalid in ("A & B", "&nbsp;", "\x01", "&#0;", "]]>", "<i>")
        ],
        short_doc.replace(root, root.upper()),
        "".join(char + "\0" for char in short_doc),
        short_doc,
    ]


def split_into_blocks(
    path: str, content: bytes, sizes: Sequence[int], step: int = 1
) -> list[tuple]:
    """Split `content` into blocks with sizes sampled from `sizes`.

    Block numbers increase by a random increment between 1 and `step`.
    """
    rng = random.Random(path)
    blocks = []
    offset = 0
    block_no = -3
    while offset < len(content) or not blocks:
        size = rng.choice(sizes)
        blocks.append((path, block_no, content[offset : offset + size]))
        offset = offset + size
        block_no = block_no + rng.randint(1, step)
    return blocks


def _files(contents: Sequence, suffix: str) -> list[tuple]:
    names = ["a b+c", "_hidden", ".dot", "x,y", "é%20"]
    return [
        (
            f"s3://bucket/site-{index % 3}/{names[index % 5]}-{index}{suffix}",
            f"s3://bucket/site-{index % 3}",
            (
                None
                if index % 7 == 6
                else _START + timedelta(days=index * 5 % 14, hours=index % 24)
            ),
            content,
        )
        for index, content in enumerate(contents)
    ]


def make_archives(content: bytes) -> list[tuple[str, bytes | None]]:
    """Return (suffix, raw bytes) pairs for valid, mislabeled and corrupt archives of `content`."""
    head, tail = content[:9], content[9:]
    gzipped = gzip.compress(content)
    bzipped = bz2.compress(content)
    return [
        *[
            (".gz", gzipped),
            (".GZ", gzipped),
            (".dat", gzipped),
            (".gz", content),
            ("", content),
        ],
        (".gz", gzip.compress(head) + gzip.compress(tail)),
        (".bz2", bz2.compress(head) + bz2.compress(tail)),
        (".zip", zipped(head, tail)),
        *[(".deflate", zlib.compress(content)), (".Zlib", zlib.compress(content))],
        *[
            (".gz", gzipped[:-4]),
            (".gz", gzipped[:-8] + bytes(8)),
            (".gz", gzipped[:2]),
        ],
        *[(".bz2", bzipped[:-4]), (".bz2", bzipped + bzipped[:20]), (".bz2", content)],
        *[(".zip", zipped(content)[:-30]), (".zlib", zlib.compress(content)[:-2])],
        *[(suffix, b"") for suffix in (".gz", ".bz2", ".zip", ".zlib")],
        *[
            (".gz", None),
            (".gz", b"\x1f"),
            (".gz", gzip.compress(b"")),
            (".zip", zipped()),
        ],
    ]


def _make_compressed_files(csv: bytes) -> list[tuple]:
    contents = {
        "csv": csv,
        "CSV": b"ignored;1",
        "persons": make_xml_documents("rootTag", "person")[0]
        .encode()
        .replace(b"Adam", b"Ad\xffm"),
        "records": make_xml_documents("root", "record")[0].encode(),
    }
    return [
        (f"file:///drop/{layout}-{index}{suffix}", "file:///drop", layout, None, raw)
        for layout, content in contents.items()
        for index, (suffix, raw) in enumerate(make_archives(content))
    ]


def _make_file_blocks(csv: bytes) -> list[tuple]:
    valid_xml = make_xml_documents("rootTag", "person")[0].encode()
    corrupt_xml = valid_xml.replace(b"Adem", b"A & B").replace(
        b"Edem</name>", b"\xe2\x82"
    )[:-90]
    return [
        *split_into_blocks("s3://big/tiny-blocks.csv", csv[:900], [0, 1, 2, 3]),
        *split_into_blocks("s3://big/gaps.csv", csv, [1, 40, 700], step=5000),
        *split_into_blocks("s3://big/empty.csv", b"", [0]),
        *split_into_blocks("s3://big/marks.csv", (BOM * 2 + "a;1\r\n\r").encode(), [1]),
        *split_into_blocks("s3://big/tiny-blocks.xml", valid_xml[:900], [1, 5]),
        *split_into_blocks("s3://big/whole.xml", valid_xml, [30, 500]),
        *split_into_blocks("s3://big/damaged.xml", corrupt_xml, [7, 90], step=300),
        *split_into_blocks("s3://big/other.CSV", b"a;1\n\xf0\x9f\x98\x80\x80\x80", [1]),
    ]


def _inbox_file_rows(csv: str) -> list[tuple]:
    arrivals = [
        ("a", "one", 0, csv),
        ("b", "one", 120, BOM + "b;2\r\nbad\r"),
        ("c", "one", 240.000001, None),
        ("d", "two", 29.999999, ""),
        ("e", "two", 300, "e;5"),
        ("f", "two", 30, "f;6\nf;6"),
        ("a", "two", -50, "older;1"),
        ("b", "one", 120, "same time;3"),
        ("c", "one", 500, "now readable;4"),
        ("d", "two", 600, None),
        ("g", "two", 150, "late;7"),
        ("h", "two", 180, "late;7"),
        ("e", "two", 700, "nothing valid"),
        ("e", "two", 650, "e;5"),
        ("f", "two", 30, "f;6\nf;6"),
        ("c", "one", 900, None),
        ("b", "one", 100, BOM + "b;2\nbad\n"),
    ]
    rows = [
        (
            10 * index,
            f"s3://inbox/{name}.csv",
            folder,
            _START
            + timedelta(
                seconds=offset,
            ),
            text,
        )
        for index, (name, folder, offset, text) in enumerate(arrivals)
    ]
    return rows[::-1] + rows[::2]


def _stored_object_rows() -> list[tuple]:
    paths = [
        *[
            "s3://b/x/f.csv",
            "s3://b/x/F.CSV",
            "s3://b/x/y/f.csv",
            "s3://b/x/.csv",
            "s3://b/x/_s",
        ],
        *[
            "s3://b/a+b (1),%20.csv",
            "s3://b/😀.csv",
            "s3://b/new\nline.csv",
            "s3://b/f.csv\n",
        ],
        *[
            "s3://b//double//f.",
            r"s3://b/[x]{y}\E$1^|.txt",
            "file:///d.dir/f",
            "bare",
            "/",
            "",
        ],
    ]
    files = [
        (path, False, [0, None, 7, 2**40][index % 4])
        for index, path in enumerate(paths)
    ]
    return [*files, ("file:///d.dir", True, None), ("file:///e.csv", True, 4096)]


def _file_pattern_rows() -> list[tuple]:
    patterns = [
        *[
            "s3://b/x/*.csv",
            "s3://b/x/*.csv",
            "s3://b/**.csv",
            "s3://b/**/f.csv",
            "s3://b/?.csv",
        ],
        *[
            "s3://b/x/f.csv",
            "s3://b/a+b (?),%20*",
            r"s3://b/[x]{y}\E$1^|*",
            "s3://b/***f*?",
        ],
        *["file:///*", "file:///d.dir", "s3://nothing/**", "**", "*", "?", ""],
    ]
    return list(enumerate(patterns))


def build_edge_case_rows() -> dict[str, list[tuple]]:
    endings = ["\n", "\r\n", "\r"]
    csv = (
        BOM + "".join(line + endings[i % 3] for i, line in enumerate(LINES)) + "last;1"
    )
    csv_bytes = csv.encode().replace(b"null", b"nu\xffl")
    lines = [
        (f"s3://s/{i // 4}.csv", 3 * i, f"site-{i % 3}", text)
        for i, text in enumerate(LINES)
    ]
    return {
        "csv_lines": [
            ("s3://s/marked.csv", 1, "site-0", BOM + "first;1"),
            *reversed(lines),
            ("s3://s/blank.csv", 1, "site-blank", ""),
        ],
        "text_files": _files(TEXTS, ".zip"),
        "record_files": _files(make_xml_documents("root", "record"), ".xml"),
        "person_files": _files(make_xml_documents("rootTag", "person"), ".xml"),
        "packed_files": _make_compressed_files(csv_bytes),
        "file_blocks": _make_file_blocks(csv_bytes)[::-1],
        "inbox_files": _inbox_file_rows(csv),
        "stored_objects": _stored_object_rows(),
        "file_patterns": _file_pattern_rows(),
    }


def write_tables(folder: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write all tables to `folder` as Parquet. Tables missing from `rows_by_table` are empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        fields = dict(column.split() for column in ddl.split(", "))
        schema = pa.schema(
            {field: _ARROW_TYPES[sql_type] for field, sql_type in fields.items()}
        )
        records = [dict(zip(fields, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
