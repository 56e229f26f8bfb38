"""Naive reference parsers for the file formats, implemented independently of the library."""

from __future__ import annotations

import bz2
import gzip
import io
import re
import zipfile
import zlib
from functools import cache
from itertools import groupby
from xml.dom import expatbuilder
from xml.dom.minidom import Element
from xml.parsers.expat import ExpatError

from tests.helpers import BOM

_CODECS = {
    ".gz": "gzip",
    ".bz2": "bzip2",
    ".zip": "zip",
    ".deflate": "deflate",
    ".zlib": "deflate",
}


def decode(raw: bytes | None) -> str | None:
    return None if raw is None else raw.decode("utf-8", "replace")


def count_utf16_units(text: str) -> int:
    return sum(2 if ord(char) > 0xFFFF else 1 for char in text)


def split_lines(text: str) -> list[str]:
    lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
    return lines if lines[-1] else lines[:-1]


def file_lines(text: str | None) -> list[str]:
    return split_lines((text or "").removeprefix(BOM))


def words(text: str | None) -> list[str]:
    return [
        "".join(run) for is_letter, run in groupby(text or "", str.isalpha) if is_letter
    ]


def _is_digits(text: str) -> bool:
    digits = text[1:] if text[:1] in ("+", "-") else text
    return digits.isascii() and digits.isdigit()


def integer(text: str) -> int | None:
    return int(text) if _is_digits(text) and -(2**31) <= int(text) < 2**31 else None


def parse_line(line: str) -> tuple[str, int | None, str | None]:
    """Parse a non-empty line into (name, age, reject reason)."""
    name, age, *_ = [*line.split(";"), ""]
    if integer(age) is not None:
        return name, integer(age), None
    return (
        name,
        None,
        "no_age" if not age else "out_of_range" if _is_digits(age) else "not_integer",
    )


def parse_valid_persons(lines) -> list[tuple[str, int]]:
    return [(name, age) for name, age, error in map(parse_line, lines) if error is None]


def is_bad(line: str) -> bool:
    return line != "" and parse_line(line)[2] is not None


def quoted_fields(line: str) -> list[str]:
    """Split a line into unquoted field values, stopping at the first field with invalid quoting."""
    fields, rest = [], line + ";"
    while rest:
        if not rest.startswith('"'):
            field, _, rest = rest.partition(";")
        else:
            field, _, rest = rest[1:].partition('"')
            while rest.startswith('"'):
                segment, _, rest = rest[1:].partition('"')
                field += '"' + segment
            if not rest.startswith(";"):
                break
            rest = rest[1:]
        fields.append(field)
    return fields


def codec_of(path: str) -> str:
    return next(
        (codec for ext, codec in _CODECS.items() if path.lower().endswith(ext)), "none"
    )


def decompress(raw: bytes | None, codec: str) -> bytes | None:
    if not raw or codec == "none" or (codec == "gzip" and raw[:2] != b"\x1f\x8b"):
        return raw
    try:
        if codec == "zip":
            archive = zipfile.ZipFile(io.BytesIO(raw))
            return b"".join(map(archive.read, archive.infolist()))
        return {"gzip": gzip, "bzip2": bz2, "deflate": zlib}[codec].decompress(raw)
    except Exception:
        return None


@cache
def xml_root(text: str) -> Element | None:
    if "\0" in text:
        return None
    try:
        return expatbuilder.parseString(text, namespaces=False).documentElement
    except ExpatError:
        return None


def child_elements(element: Element, tag: str | None = None) -> list[Element]:
    elements = [node for node in element.childNodes if isinstance(node, Element)]
    return [child for child in elements if tag in (None, child.tagName)]


def xml_status(text: str | None, root_tag: str) -> str:
    if text is None:
        return "unreadable"
    root = xml_root(text)
    return (
        "malformed"
        if root is None
        else "ok" if root.tagName == root_tag else "wrong_root"
    )


def xml_records(text: str | None, root_tag: str, record_tag: str) -> list[Element]:
    return (
        child_elements(xml_root(text), record_tag)
        if xml_status(text, root_tag) == "ok"
        else []
    )


def get_field_text(record: Element, tag: str) -> str | None:
    if not child_elements(record, tag):
        return None
    nodes = child_elements(record, tag)[-1].childNodes
    return "".join(
        n.data for n in nodes if n.nodeType in (n.TEXT_NODE, n.CDATA_SECTION_NODE)
    )


def parse_record_age(record: Element) -> int | None:
    return integer((get_field_text(record, "age") or "").strip(" \t\r\n"))


def person(record: Element) -> tuple[str | None, int]:
    return get_field_text(record, "name"), parse_record_age(record) or 0


def parse_export_persons(text: str) -> list[tuple[str | None, int]]:
    """Parse an export by splitting at every person start tag and trying each candidate end."""
    persons = []
    for fragment in re.split(r"(?=<person[>/ \t\r\n])", text)[1:]:
        roots = (
            xml_root(fragment[: match.end()]) for match in re.finditer(">", fragment)
        )
        if record := next((root for root in roots if root is not None), None):
            persons.append(person(record))
    return persons


def matches(pattern: str, path: str) -> bool:
    """Match a path against a glob pattern by tracking the offsets reachable after each token."""
    offsets = {0}
    for token in re.findall(r"\*\*|.", pattern, re.S):
        if not offsets:
            return False
        if token == "**":
            offsets = set(range(min(offsets), len(path) + 1))
        elif token == "*":
            offsets = {
                j for i in offsets for j in range(i, (path + "/").index("/", i) + 1)
            }
        elif token == "?":
            offsets = {i + 1 for i in offsets if path[i : i + 1] not in ("", "/")}
        else:
            offsets = {i + 1 for i in offsets if path[i : i + 1] == token}
    return len(path) in offsets


def one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if left == right or len(longer) - len(shorter) > 1:
        return False
    diff_index = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        longer[diff_index + 1 :]
        == shorter[diff_index + (len(shorter) == len(longer)) :]
    )


def spelling_groups(counts: dict[str, int]) -> list[tuple[str, int, str, int]]:
    """Find connected components of names at edit distance 1, using pairwise comparison and BFS."""
    rows, unvisited = [], set(counts)
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {name for name in unvisited if one_edit_apart(member, name)}
            unvisited -= neighbors
            component.extend(neighbors)
        canonical_name = min(component, key=lambda name: (-counts[name], name))
        total = sum(counts[name] for name in component)
        rows += [(name, counts[name], canonical_name, total) for name in component]
    return rows
