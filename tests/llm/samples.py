"""Small test corpora. All texts, URLs and chat turns are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "labels": {"doc_id": _ID, "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
    "conversations": {"conv_id": _ID, "turn": _ID, "role": _TEXT, "text": _TEXT},
}

# Column names that the operators also use for their own columns.
CONFLICTING_COLUMNS = (
    "n_words kept score row words key count size lot copy sketch node id shard slot v host weights "
    "chances counts prior language label span turns section digest n_tokens trains passes a.b"
).split()

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "de": "sch ein ung keit ü ä ich zu ge ber".split(),
    "fr": "é eau oi que ment è ier ç ou le".split(),
}


def make_prose(seed: int, n_words: int = 120, language: str = "en") -> str:
    """Generate sentences of random pseudo-words, one per line."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[language]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_menu_text(seed: int, n_words: int = 120) -> str:
    return make_prose(seed, n_words).replace(" ", " | ")


BENCHMARK_TEXT = make_prose(900, 30)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "one two",
    "a a a a a",
    "CC BY cc-by CC_BY; all\nRIGHTS reserved. ccby Écc by general public licenses",
    "\N{KELVIN SIGN}İ É é no\N{NO-BREAK SPACE}break \N{LINE SEPARATOR} \x00 \x85 😀 #*$%&|<>",
    "same line\nsame line\r\nsame line\n\n \n\n \nsame line",
    "it's <|endoftext|>  twice<|endoftext|><|endoftext|> I'LL 123",
    "x" * 30_000,
    make_prose(1, 60_000) + "\n" + BENCHMARK_TEXT + "\nAll rights reserved.",
    make_prose(2),
    make_prose(2),
    make_prose(2) + " more",
    make_prose(3) + "\n" + BENCHMARK_TEXT.upper(),
    *(make_prose(seed, 150, language) for seed in (4, 5, 6) for language in _SYLLABLES),
    make_menu_text(7),
]

EDGE_CASE_ITEMS = [
    (10, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (9, BENCHMARK_TEXT[:150]),
    (1, "One"),
    (2, "..."),
    (3, None),
]

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://net/",
    "http://a.NET",
    "http://internet/",
    "HTTP://WWW.Example.NET/en/A?x=/de/#y",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "x?y=http://example.com/de/://z",
    "http://a.org#/fr/",
    "http://a.org:80/fr/",
    "http://É.org/fr/\n😀",
    "http://long.example.com/" + "x" * 200_000,
    *["http://example.com/de/1"] * 3,
]


def _infer_language(text: str | None) -> str | None:
    return text and next(
        (code for code, marker in (("de", "ü"), ("fr", "ç")) if marker in text), "en"
    )


def make_edge_case_rows() -> dict[str, list[tuple]]:
    sources = ["b", "a", None, "B", "é", ""]
    return {
        "documents": [
            (
                n - 3,
                text,
                _infer_language(text),
                sources[n % 6],
                len(text) if text else None,
            )
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "labels": [
            (-3, 1, 0),
            (10, 1, None),
            (11, None, 1),
            (len(EDGE_CASE_TEXTS) - 4, 0),
            (99, 0),
        ],
        "benchmark": EDGE_CASE_ITEMS,
        "pages": [
            (n, url, text)
            for n, (url, text) in enumerate(zip(EDGE_CASE_URLS, EDGE_CASE_TEXTS))
        ],
        "conversations": [
            (1, 0, "user", "Hi"),
            (1, 0, "user", "Hi"),
            (2, None, None, None),
        ],
    }


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named corpus schema. Missing trailing columns are null."""
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(spark, name: str, rows: list[tuple], n_partitions: int = 2):
    """Build a DataFrame from `make_arrow_table` and add all the `CONFLICTING_COLUMNS`."""
    extra_exprs = (f"'extra' AS `{column}`" for column in CONFLICTING_COLUMNS)
    df = spark.createDataFrame(make_arrow_table(name, rows)).repartition(n_partitions)
    return df.selectExpr("*", *extra_exprs)


def write_corpus(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(corpus: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{corpus}/{name}.parquet").to_pylist()
    ]
