"""Expected output schema of each query, keyed by function name."""

EXPECTED_SCHEMAS = {
    "file_char_counts": "file_path string, n_chars bigint, line_text string",
    "word_count": "word string, n_occurrences bigint",
    "scan_text": "n_files bigint, n_unreadable bigint, n_bytes bigint, n_chars bigint",
    "text_copy": "line_text string",
    "read_whole_files": "file_path string, readable boolean, file_text string",
    "read_lines": "file_path string, line_text string",
    "text_lengths": "file_path string, n_code_points bigint, n_chars bigint",
    "text_file_stats": (
        "file_path string, n_bytes bigint, n_chars bigint, n_words bigint, n_lines bigint, "
        "longest_line bigint"
    ),
    "text_encoding_audit": (
        "file_path string, valid_utf8 boolean, has_bom boolean, n_crlf bigint, n_lf bigint, "
        "n_cr bigint, last_line_ended boolean"
    ),
    "approx_frequent_words": "word string, approx_occurrences bigint, total_words bigint",
    "csv_to_avro": "name string, age int",
    "csv_to_avro_strict": (
        "file_path string, accepted boolean, n_written bigint, bad_line_no bigint, "
        "bad_line_text string"
    ),
    "quoted_csv_to_avro": "name string, age int",
    "parse_delimited": "file_path string, line_no bigint, name string, age int, problem string",
    "csv_reject_report": (
        "folder string, n_lines bigint, n_empty bigint, n_no_age bigint, n_not_integer bigint, "
        "n_out_of_range bigint, n_valid bigint, n_bad_files bigint"
    ),
    "count_per_element": "line_text string, n_lines bigint",
    "name_age_profile": (
        "name string, n_persons bigint, min_age int, median_age int, max_age int, mean_age double"
    ),
    "approx_distinct_names": "folder string, n_persons bigint, approx_names bigint",
    "drop_empty_lines": "file_path string, line_no bigint, line_text string",
    "age_spellings": "age_text string, age int, n_lines bigint",
    "name_count_lines": "line_text string",
    "export_to_folder": "line_text string",
    "export_with_prefix": "line_text string",
    "export_and_match_by_uri": "line_text string",
    "xml_name_counts": "name string, n_records bigint, line_text string",
    "scan_xml": (
        "n_files bigint, n_unsound bigint, n_persons bigint, n_named bigint, name_chars bigint, "
        "age_sum bigint"
    ),
    "xml_to_csv": "line_text string",
    "xml_to_avro": "name string, age int",
    "xml_to_csv_to_avro": "name string, age int",
    "conversion_loss_audit": "name string, age int, n_direct bigint, n_via_text bigint",
    "read_xml_records": "file_path string, name string, age int, comment string",
    "xml_file_check": "layout string, file_path string, status string, n_records bigint",
    "xml_default_audit": (
        "folder string, n_persons bigint, n_name_absent bigint, n_name_empty bigint, "
        "n_age_absent bigint, n_age_invalid bigint, n_age_zero bigint"
    ),
    "xml_ignored_fields": "kind string, field_name string, n_records bigint, n_files bigint",
    "top_names_per_folder": "folder string, place int, name string, n_records bigint",
    "folded_name_counts": "folded_name string, n_records bigint, n_spellings bigint",
    "comment_word_count": "word string, n_occurrences bigint, n_records bigint",
    "name_spelling_groups": (
        "name string, n_records bigint, group_name string, group_records bigint"
    ),
    "missing_age_estimates": "name string, n_missing bigint, estimated_age double",
    "persons_with_defaults": "file_path string, name string, age int",
    "record_names": "name string",
    "records_as_persons": "name string, age int",
    "person_lines": "line_text string",
    "commented_records_to_avro": "name string, age int, comment string",
    "all_sources_to_avro": "source string, name string, age int",
    "name_counts_by_source": "name string, n_csv bigint, n_persons bigint, n_records bigint",
    "read_auto_decompress": (
        "file_path string, codec string, readable boolean, n_bytes bigint, sha256 string"
    ),
    "read_forced_gzip": (
        "file_path string, is_gzip boolean, readable boolean, n_bytes bigint, sha256 string"
    ),
    "read_with_placeholders": "file_path string, file_text string",
    "packed_csv_to_avro": "name string, age int",
    "gzip_xml_to_avro": "name string, age int",
    "gzip_xml_name_counts": "name string, n_records bigint",
    "large_file_char_counts": "file_path string, n_bytes bigint, n_chars bigint",
    "large_text_copy": "line_text string",
    "large_csv_to_avro": "name string, age int",
    "large_xml_to_avro": "name string, age int",
    "checked_xml_export_to_avro": "name string, age int, rejected_path string, problem string",
    "large_xml_to_csv": "line_text string",
    "large_xml_name_counts": "name string, n_records bigint",
    "large_scan_xml": (
        "n_damaged bigint, n_records bigint, name_count bigint, name_chars bigint, age_sum bigint"
    ),
    "large_file_bad_lines": "file_path string, line_no bigint, line_text string",
    "file_match": "pattern_id bigint, file_path string, size_bytes bigint",
    "file_match_check": (
        "pattern_id bigint, status string, n_files bigint, n_dirs bigint, total_bytes bigint"
    ),
    "folder_size_rollup": (
        "path_prefix string, n_files bigint, n_unknown bigint, total_bytes bigint"
    ),
    "approx_file_size_quantiles": "suffix string, pct int, n_files bigint, approx_bytes bigint",
    "incremental_xml_to_avro": "file_path string, run_no int, sound boolean, n_written bigint",
    "name_counts_merge": "name string, n_before bigint, n_records bigint",
    "xml_to_avro_by_day": "delivery_date date, name string, age int",
    "reload_rewritten_files": "file_path string, arrival_id bigint, name string, age int",
    "stream_csv_to_avro": "name string, age int",
    "stream_gzip_csv_to_avro": "name string, age int",
    "stream_xml_to_avro": "name string, age int",
    "stream_xml_to_csv": "line_text string",
    "stream_xml_name_counts": "name string, n_records bigint",
    "stream_scan_xml": (
        "folder string, n_files bigint, n_unsound bigint, n_persons bigint, n_named bigint, "
        "age_sum bigint"
    ),
    "stream_xml_export_totals": (
        "kind string, name string, n_persons bigint, age_sum bigint, n_files bigint, "
        "n_unsound bigint"
    ),
    "stream_until_idle": "file_path string, n_lines bigint, n_empty bigint",
    "stream_new_files": (
        "file_path string, arrival_id bigint, folder string, landed_at timestamp, n_bytes bigint"
    ),
    "stream_poll_volumes": "poll_start timestamp, n_files bigint, n_valid bigint, n_bad bigint",
    "stream_watch_runs": (
        "folder string, started_at timestamp, stopped_at timestamp, n_files bigint"
    ),
    "stream_missed_rewrites": (
        "file_path string, read_arrival_id bigint, n_changed bigint, last_changed_id bigint"
    ),
}
