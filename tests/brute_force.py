"""Plain Python reference implementations of the queries. Each method is named after its query."""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections import Counter, defaultdict, namedtuple
from datetime import UTC, datetime, timedelta
from itertools import groupby

import pyarrow.parquet as pq

from tests import formats as f
from tests.helpers import BOM

_FIRST_RUN_AT = datetime(2024, 3, 8, tzinfo=UTC)
_QUIET_PERIOD = timedelta(seconds=120)
_PERSON_TAGS = ("rootTag", "person")
_RECORD_TAGS = ("root", "record")


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def _sum_by_key(pairs) -> list[tuple]:
    return [
        (key, *map(sum, zip(*values))) for key, values in group_by_key(pairs).items()
    ]


def _format_value(value) -> str:
    return "null" if value is None else str(value)


def _digest(content: bytes | None) -> tuple:
    if content is None:
        return False, None, None
    return True, len(content), hashlib.sha256(content).hexdigest()


def _is_before_first_run(file) -> bool:
    return file.modified_at is not None and file.modified_at < _FIRST_RUN_AT


def _normalize_name(name: str) -> str:
    def is_space(char: str) -> bool:
        return char.isspace() and char not in "\x1c\x1d\x1e\x1f"

    runs = groupby(unicodedata.normalize("NFC", name).lower(), is_space)
    return " ".join("".join(run) for space, run in runs if not space)


class BruteForce:
    def __init__(self, tables: str) -> None:
        self._tables = tables

    def rows(self, name: str) -> list:
        table = pq.read_table(f"{self._tables}/{name}.parquet")
        row_type = namedtuple("Row", table.column_names)
        return [row_type(**values) for values in table.to_pylist()]

    # Text files

    def _readable(self) -> list[tuple[str, bytes, str]]:
        files = [file for file in self.rows("text_files") if file.raw_bytes is not None]
        return [
            (file.file_path, file.raw_bytes, f.decode(file.raw_bytes)) for file in files
        ]

    def text_lengths(self):
        return [
            (path, len(text), f.count_utf16_units(text))
            for path, _, text in self._readable()
        ]

    def file_char_counts(self):
        return [(path, n, f"{path},{n}") for path, _, n in self.text_lengths()]

    def word_count(self):
        return Counter(
            word for *_, text in self._readable() for word in f.words(text)
        ).items()

    def scan_text(self):
        n_files = len(self.rows("text_files"))
        readable = self._readable()
        n_bytes = sum(len(raw) for _, raw, _ in readable)
        n_chars = sum(f.count_utf16_units(text) for *_, text in readable)
        return [(n_files, n_files - len(readable), n_bytes, n_chars)]

    def read_whole_files(self):
        files = self.rows("text_files")
        return [
            (x.file_path, x.raw_bytes is not None, f.decode(x.raw_bytes)) for x in files
        ]

    def text_copy(self):
        output = "".join((text or "") + "\n" for *_, text in self.read_whole_files())
        return [(line.lstrip(BOM),) for line in f.split_lines(output)]

    def read_lines(self):
        return [
            (path, line)
            for path, _, text in self._readable()
            for line in f.file_lines(text)
        ]

    def text_file_stats(self):
        for path, raw, text in self._readable():
            lengths = [f.count_utf16_units(line) for line in f.file_lines(text)]
            sizes = len(raw), f.count_utf16_units(text), len(f.words(text))
            yield path, *sizes, len(lengths), max(lengths, default=0)

    def text_encoding_audit(self):
        for path, raw, text in self._readable():
            endings = Counter(re.findall(b"\r\n|\r|\n", raw))
            counts = endings[b"\r\n"], endings[b"\n"], endings[b"\r"]
            has_final_eol = raw.endswith((b"\r", b"\n"))
            yield path, text.encode() == raw, raw.startswith(
                b"\xef\xbb\xbf"
            ), *counts, has_final_eol

    # Delimited lines

    def _lines(self) -> list[str]:
        return [line.line_text for line in self.rows("csv_lines")]

    def csv_to_avro(self):
        return f.parse_valid_persons(self._lines())

    def quoted_csv_to_avro(self):
        rows = [
            fields for fields in map(f.quoted_fields, self._lines()) if len(fields) > 1
        ]
        return [
            (name, f.integer(age))
            for name, age, *_ in rows
            if f.integer(age) is not None
        ]

    def csv_to_avro_strict(self):
        files = group_by_key(
            (x.file_path, (x.line_no, x.line_text)) for x in self.rows("csv_lines")
        )
        for path, lines in files.items():
            if invalid_lines := [line for line in lines if f.is_bad(line[1])]:
                yield path, False, 0, *min(invalid_lines)
            else:
                yield path, True, sum(text != "" for _, text in lines), None, None

    def drop_empty_lines(self):
        return [
            (path, line_no, text)
            for path, line_no, _, text in self.rows("csv_lines")
            if text
        ]

    def parse_delimited(self):
        return [
            (path, line_no, *f.parse_line(text))
            for path, line_no, text in self.drop_empty_lines()
        ]

    def csv_reject_report(self):
        for folder, lines in group_by_key(
            (x.folder, x) for x in self.rows("csv_lines")
        ).items():
            reasons = Counter(
                f.parse_line(x.line_text)[2] if x.line_text else "empty" for x in lines
            )
            counts = [
                reasons[k]
                for k in ("empty", "no_age", "not_integer", "out_of_range", None)
            ]
            invalid_files = {x.file_path for x in lines if f.is_bad(x.line_text)}
            yield folder, len(lines), *counts, len(invalid_files)

    def count_per_element(self):
        return Counter(self._lines()).items()

    def name_age_profile(self):
        for name, ages in group_by_key(self.csv_to_avro()).items():
            median = sorted(ages)[(len(ages) - 1) // 2]
            yield name, len(ages), min(ages), median, max(ages), sum(ages) / len(ages)

    def age_spellings(self):
        raw_age_counts = Counter((line + ";").split(";")[1] for line in self._lines())
        return [
            (text, f.integer(text), n) for text, n in raw_age_counts.items() if text
        ]

    def name_count_lines(self):
        return [
            (f"{name},{len(ages)}",)
            for name, ages in group_by_key(self.csv_to_avro()).items()
        ]

    def export_to_folder(self):
        return [(line,) for line in self._lines()]

    export_with_prefix = export_and_match_by_uri = export_to_folder

    # XML files

    def person_elements(self) -> list[tuple]:
        files = self.rows("person_files")
        return [
            (x, record)
            for x in files
            for record in f.xml_records(x.raw_text, *_PERSON_TAGS)
        ]

    def _record_elements(self) -> list[tuple]:
        files = self.rows("record_files")
        return [
            (x, record)
            for x in files
            for record in f.xml_records(x.raw_text, *_RECORD_TAGS)
        ]

    def read_xml_records(self):
        records = self._record_elements()
        return [
            (x.file_path, *f.person(r), f.get_field_text(r, "comment"))
            for x, r in records
        ]

    def commented_records_to_avro(self):
        return [row[1:] for row in self.read_xml_records()]

    def records_as_persons(self):
        return [row[1:3] for row in self.read_xml_records()]

    def record_names(self):
        return [row[1:2] for row in self.read_xml_records()]

    def stream_xml_name_counts(self):
        return Counter(name for (name,) in self.record_names()).items()

    def xml_name_counts(self):
        return [
            (name, n, f"{_format_value(name)},{n}")
            for name, n in self.stream_xml_name_counts()
        ]

    def persons_with_defaults(self):
        return [
            (file.file_path, *f.person(record))
            for file, record in self.person_elements()
        ]

    def xml_to_avro(self):
        return [row[1:] for row in self.persons_with_defaults()]

    def person_lines(self):
        return [(f"{_format_value(name)};{age}",) for name, age in self.xml_to_avro()]

    def xml_to_csv(self):
        return [
            (line,)
            for (text,) in self.person_lines()
            for line in f.split_lines(text + "\n")
        ]

    stream_xml_to_avro, stream_xml_to_csv = xml_to_avro, xml_to_csv

    def xml_to_csv_to_avro(self):
        return f.parse_valid_persons(line for (line,) in self.xml_to_csv())

    def conversion_loss_audit(self):
        direct = Counter(self.xml_to_avro())
        via_csv = Counter(self.xml_to_csv_to_avro())
        return [
            (*p, direct[p], via_csv[p])
            for p in direct | via_csv
            if direct[p] != via_csv[p]
        ]

    def stream_scan_xml(self):
        def compute_totals(text):
            persons = [
                f.person(record) for record in f.xml_records(text, *_PERSON_TAGS)
            ]
            n_named = sum(name is not None for name, _ in persons)
            is_invalid = f.xml_status(text, "rootTag") != "ok"
            return 1, is_invalid, len(persons), n_named, sum(age for _, age in persons)

        return _sum_by_key(
            (x.folder, compute_totals(x.raw_text)) for x in self.rows("person_files")
        )

    def scan_xml(self):
        folders = self.stream_scan_xml()
        *counts, age_sum = (
            sum(row[column] for row in folders) for column in range(1, 6)
        )
        return [
            (*counts, sum(len(name or "") for name, _ in self.xml_to_avro()), age_sum)
        ]

    def xml_file_check(self):
        for root, tag in (_RECORD_TAGS, _PERSON_TAGS):
            for file in self.rows(f"{tag}_files"):
                status = f.xml_status(file.raw_text, root)
                n_records = (
                    len(f.xml_records(file.raw_text, root, tag))
                    if status == "ok"
                    else None
                )
                yield f"{tag}s", file.file_path, status, n_records

    def xml_default_audit(self):
        def get_flags(record):
            name = f.get_field_text(record, "name")
            age = f.parse_record_age(record)
            has_age = f.get_field_text(record, "age") is not None
            return (
                1,
                name is None,
                name == "",
                not has_age,
                has_age and age is None,
                age == 0,
            )

        return _sum_by_key(
            (file.folder, get_flags(record)) for file, record in self.person_elements()
        )

    def xml_ignored_fields(self):
        occurrences = []
        for file, record in self._record_elements():
            tags = {child.tagName for child in f.child_elements(record)} - {
                "name",
                "age",
                "comment",
            }
            occurrences += [(("element", tag), file.file_path) for tag in tags]
            occurrences += [
                (("attribute", key), file.file_path) for key in record.attributes.keys()
            ]
        return [
            (*key, len(paths), len(set(paths)))
            for key, paths in group_by_key(occurrences).items()
        ]

    def top_names_per_folder(self):
        folders = group_by_key(
            (x.folder, f.get_field_text(r, "name")) for x, r in self._record_elements()
        )
        for folder, names in folders.items():
            counts = Counter(name for name in names if name is not None)
            top_names = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[
                :10
            ]
            yield from ((folder, rank, *item) for rank, item in enumerate(top_names, 1))

    def _named_counts(self) -> dict[str, int]:
        return {
            name: n for name, n in self.stream_xml_name_counts() if name is not None
        }

    def folded_name_counts(self):
        return _sum_by_key(
            (_normalize_name(name), (n, 1)) for name, n in self._named_counts().items()
        )

    def name_spelling_groups(self):
        return f.spelling_groups(self._named_counts())

    def comment_word_count(self):
        word_counts = [
            Counter(f.words(comment)) for *_, comment in self.read_xml_records()
        ]
        return _sum_by_key(
            (word, (n, 1)) for counts in word_counts for word, n in counts.items()
        )

    # Multi-source queries

    def all_sources_to_avro(self):
        return [
            *(("csv", *person) for person in self.csv_to_avro()),
            *(("persons", *person) for person in self.xml_to_avro()),
            *(("records", *person) for person in self.records_as_persons()),
        ]

    def name_counts_by_source(self):
        return _sum_by_key(
            (name, (source == "csv", source == "persons", source == "records"))
            for source, name, _ in self.all_sources_to_avro()
        )

    # Compressed files

    def _unpacked(self, layout: str, codec: str | None = None) -> list[str | None]:
        files = [file for file in self.rows("packed_files") if file.layout == layout]
        return [
            f.decode(f.decompress(x.raw_bytes, codec or f.codec_of(x.file_path)))
            for x in files
        ]

    def read_auto_decompress(self):
        for file in self.rows("packed_files"):
            codec = f.codec_of(file.file_path)
            yield file.file_path, codec, *_digest(f.decompress(file.raw_bytes, codec))

    def read_forced_gzip(self):
        for file in self.rows("packed_files"):
            is_gzip = (file.raw_bytes or b"").startswith(b"\x1f\x8b")
            yield file.file_path, is_gzip, *_digest(
                f.decompress(file.raw_bytes, "gzip")
            )

    def read_with_placeholders(self):
        for file in self.rows("packed_files"):
            yield file.file_path, f.decode(
                f.decompress(file.raw_bytes, f.codec_of(file.file_path))
            )

    def packed_csv_to_avro(self):
        return f.parse_valid_persons(
            x for text in self._unpacked("csv") for x in f.file_lines(text)
        )

    def stream_gzip_csv_to_avro(self):
        texts = self._unpacked("csv", "gzip")
        return f.parse_valid_persons(
            line for text in texts for line in f.file_lines(text)
        )

    def gzip_xml_to_avro(self):
        texts = self._unpacked("persons", "gzip")
        return [
            f.person(record)
            for text in texts
            for record in f.xml_records(text, *_PERSON_TAGS)
        ]

    def gzip_xml_name_counts(self):
        texts = self._unpacked("records", "gzip")
        records = [
            record for text in texts for record in f.xml_records(text, *_RECORD_TAGS)
        ]
        return Counter(f.get_field_text(record, "name") for record in records).items()

    # Files too large for one task

    def _large_files(self, suffix: str = "") -> dict[str, bytes]:
        files = group_by_key(
            (x.file_path, x.raw_bytes) for x in sorted(self.rows("file_blocks"))
        )
        return {
            path: b"".join(blocks)
            for path, blocks in files.items()
            if path.endswith(suffix)
        }

    def _large_lines(self) -> list[tuple[str, int, str]]:
        return [
            (path, line_no, line)
            for path, raw in self._large_files(".csv").items()
            for line_no, line in enumerate(f.file_lines(f.decode(raw)), 1)
        ]

    def large_file_char_counts(self):
        files = self._large_files().items()
        return [
            (path, len(raw), f.count_utf16_units(f.decode(raw))) for path, raw in files
        ]

    def large_text_copy(self):
        return [(line,) for *_, line in self._large_lines()]

    def large_csv_to_avro(self):
        return f.parse_valid_persons(line for *_, line in self._large_lines())

    def large_file_bad_lines(self):
        return [row for row in self._large_lines() if f.is_bad(row[2])]

    def large_xml_to_avro(self):
        exports = self._large_files(".xml").values()
        return [
            person
            for raw in exports
            for person in f.parse_export_persons(f.decode(raw))
        ]

    def _exports(self) -> list[tuple[str, str, list]]:
        """Return (path, status, person elements) for every person XML file, large or small."""
        texts = [
            (path, f.decode(raw)) for path, raw in self._large_files(".xml").items()
        ]
        texts += [(file.file_path, file.raw_text) for file in self.rows("person_files")]
        return [
            (path, f.xml_status(text, "rootTag"), f.xml_records(text, *_PERSON_TAGS))
            for path, text in texts
        ]

    def checked_xml_export_to_avro(self):
        files = self._exports()
        persons = [
            (*f.person(record), None, None)
            for *_, records in files
            for record in records
        ]
        return persons + [
            (None, None, path, status) for path, status, _ in files if status != "ok"
        ]

    def stream_xml_export_totals(self):
        files = self._exports()
        persons = [f.person(record) for *_, records in files for record in records]
        by_name = [
            ("name", *row, None, None)
            for row in _sum_by_key((n, (1, a)) for n, a in persons)
        ]
        file_counts = len(files), sum(status != "ok" for _, status, _ in files)
        return [
            *by_name,
            ("total", None, len(persons), sum(a for _, a in persons), *file_counts),
        ]

    def large_xml_to_csv(self):
        output = "".join(
            f"{_format_value(name)};{age}\n" for name, age in self.large_xml_to_avro()
        )
        return [(line,) for line in f.split_lines(output)]

    def large_xml_name_counts(self):
        return Counter(name for name, _ in self.large_xml_to_avro()).items()

    def large_scan_xml(self):
        exports = self._large_files(".xml").values()
        persons = self.large_xml_to_avro()
        n_fragments = sum(
            len(re.findall(rb"<person[>/ \t\r\n]", raw)) for raw in exports
        )
        names = [name for name, _ in persons if name is not None]
        totals = len(names), sum(map(len, names)), sum(age for _, age in persons)
        return [(n_fragments - len(persons), len(persons), *totals)]

    # Storage listings

    def _matches(self) -> dict[int, list]:
        entries = self.rows("stored_objects")
        return {
            pattern_id: [
                entry for entry in entries if f.matches(pattern, entry.file_path)
            ]
            for pattern_id, pattern in self.rows("file_patterns")
        }

    def file_match(self):
        for pattern_id, entries in self._matches().items():
            yield from (
                (pattern_id, x.file_path, x.size_bytes) for x in entries if not x.is_dir
            )

    def file_match_check(self):
        for pattern_id, entries in self._matches().items():
            sizes = [entry.size_bytes or 0 for entry in entries if not entry.is_dir]
            status = "ok" if sizes else "only_directories" if entries else "no_match"
            yield pattern_id, status, len(sizes), len(entries) - len(sizes), sum(sizes)

    def folder_size_rollup(self):
        return _sum_by_key(
            (path[: slash.end()], (1, size is None, size or 0))
            for path, is_dir, size in self.rows("stored_objects")
            for slash in re.finditer("/(?!/)", path)
            if not is_dir
        )

    # Incremental loads

    def incremental_xml_to_avro(self):
        for file in self.rows("person_files"):
            is_valid = f.xml_status(file.raw_text, "rootTag") == "ok"
            n_written = len(f.xml_records(file.raw_text, *_PERSON_TAGS))
            yield file.file_path, (
                1 if _is_before_first_run(file) else 2
            ), is_valid, n_written

    def name_counts_merge(self):
        records = self._record_elements()
        return _sum_by_key(
            (f.get_field_text(record, "name"), (_is_before_first_run(file), 1))
            for file, record in records
        )

    def xml_to_avro_by_day(self):
        persons = self.person_elements()
        return [
            (x.modified_at and x.modified_at.date(), *f.person(r)) for x, r in persons
        ]

    # File arrival events

    def _reports_by_path(self) -> list[list]:
        events = sorted(set(self.rows("inbox_files")))
        return list(group_by_key((event.file_path, event) for event in events).values())

    def _first_reports(self) -> list:
        return [events[0] for events in self._reports_by_path()]

    def reload_rewritten_files(self):
        for events in self._reports_by_path():
            if readable := [event for event in events if event.raw_text is not None]:
                latest = max(
                    readable, key=lambda event: (event.landed_at, event.arrival_id)
                )
                for person in f.parse_valid_persons(f.file_lines(latest.raw_text)):
                    yield latest.file_path, latest.arrival_id, *person

    def stream_until_idle(self):
        return _sum_by_key((path, (1, line == "")) for path, line in self.read_lines())

    def stream_csv_to_avro(self):
        return f.parse_valid_persons(
            x for e in self._first_reports() for x in f.file_lines(e.raw_text)
        )

    def stream_new_files(self):
        for event in self._first_reports():
            n_bytes = None if event.raw_text is None else len(event.raw_text.encode())
            yield event.file_path, event.arrival_id, event.folder, event.landed_at, n_bytes

    def stream_poll_volumes(self):
        volumes = []
        for event in self._first_reports():
            landed_at = event.landed_at
            lines = f.file_lines(event.raw_text)
            window_start = landed_at.replace(
                second=landed_at.second // 30 * 30, microsecond=0
            )
            volumes.append(
                (
                    window_start,
                    (1, len(f.parse_valid_persons(lines)), sum(map(f.is_bad, lines))),
                )
            )
        return _sum_by_key(volumes)

    def stream_watch_runs(self):
        arrivals = group_by_key(
            (event.folder, event.landed_at) for event in self._first_reports()
        )
        for folder, timestamps in arrivals.items():
            sessions = []
            for landed_at in sorted(timestamps):
                if not sessions or landed_at - sessions[-1][-1] > _QUIET_PERIOD:
                    sessions.append([])
                sessions[-1].append(landed_at)
            yield from ((folder, s[0], s[-1] + _QUIET_PERIOD, len(s)) for s in sessions)

    def stream_missed_rewrites(self):
        for first, *later in self._reports_by_path():
            if rewrite_ids := [
                e.arrival_id for e in later if e.raw_text != first.raw_text
            ]:
                yield first.file_path, first.arrival_id, len(rewrite_ids), max(
                    rewrite_ids
                )
