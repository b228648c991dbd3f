"""Tests for the shared column expressions, using plain Python as a reference where possible."""

import itertools
import operator
import posixpath
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changewarden.functions import arrays, paths, patterns, redaction, text, times
from changewarden.functions.changelog_xml import parse_changelog
from changewarden.functions.json_documents import parse_document


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression on each input value."""

    def apply(expression, inputs, data_type="string") -> list:
        df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
        return (
            df.coalesce(1).select(expression(F.col("value"))).toArrow()[0].to_pylist()
        )

    return apply


@pytest.fixture
def check(evaluate):
    """Return a helper that asserts an expression maps each dictionary key to its value."""

    def compare(expression, expected: dict, data_type="string") -> None:
        assert (
            dict(zip(expected, evaluate(expression, expected, data_type))) == expected
        )

    return compare


def test_trim_strips_only_unicode_whitespace(check):
    bom = "\N{BYTE ORDER MARK}a"
    check(
        text.trim, {"\t\xa0 a b\x85\r\n": "a b", bom: bom, "\x1fa": "\x1fa", None: None}
    )


def test_file_lines_strips_one_carriage_return_and_final_newline(check):
    check(
        text.file_lines,
        {
            "": [],
            "\n": [""],
            "a\r\r\nb\r": ["a\r", "b"],
            "a\n\n": ["a", ""],
            "a\n\r": ["a", ""],
        },
    )


def test_pad_right_counts_code_points_and_never_truncates(check):
    non_bmp_char = "\N{MATHEMATICAL BOLD SMALL X}"
    check(
        lambda value: text.pad_right(value, 3),
        {non_bmp_char: f"{non_bmp_char}  ", "long": "long"},
    )


def test_running_sums_match_accumulate_across_array_lengths(evaluate):
    inputs = [list(range(3, 3 + length)) for length in range(35)]
    actual = evaluate(
        lambda value: arrays.running(value, operator.add), inputs, "array<int>"
    )
    assert actual == [list(itertools.accumulate(numbers)) for numbers in inputs]


def test_normalize_matches_posixpath_normpath(evaluate):
    parts = ["a", "..", ".", "", "..b"]
    inputs = ["/".join(segments) for segments in itertools.product(parts, repeat=4)]
    expected = [posixpath.normpath(f"./{path}") for path in inputs]
    assert [path or "." for path in evaluate(paths.normalize, inputs)] == expected


@pytest.mark.parametrize(
    "pattern",
    [r"\bto\b", r"\bt?o", r"\Bo", r"[\w[&]+", "t.", r"\\b", r"[$]|\$", r"\b(to|é)"],
)
def test_patterns_match_python_ascii_regex_semantics(evaluate, pattern):
    inputs = ["éto toé to_ to", "a[b&&c", "t\r t\x85 t\n", "\\b $ o"]
    expected = [
        [m[0] for m in re.finditer(pattern, value, re.ASCII)] for value in inputs
    ]
    assert (
        evaluate(lambda value: patterns.extract_all(value, pattern, 0), inputs)
        == expected
    )


def test_patterns_support_posix_classes_and_quoted_literals(check):
    pattern = r"^[[:alpha:]_][^[:xdigit:]]\Q$[\E$"
    check(lambda value: patterns.matches(value, pattern), {"zg$[": True, "_f$[": False})


def test_dollar_anchor_matches_only_at_end_of_string(check):
    check(lambda value: patterns.matches(value, "a$"), {"a": True, "a\n": False})


def test_duration_text_truncates_instead_of_rounding(check):
    check(
        times.duration_text,
        {
            0: "0ms",
            999: "999ms",
            1999: "1s",
            60_999: "1m",
            72_000: "1m 12s",
            None: None,
        },
        "bigint",
    )


def test_timestamps_are_parsed_and_formatted_in_utc(check):
    in_dst_gap = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    check(
        lambda value: times.parse_utc(value, "yyyy-MM-dd HH:mm:ss"),
        {
            "2025-03-09 02:30:00": in_dst_gap,
            "2025-02-29 00:00:00": None,
            "2025-03-09 24:00:00": None,
            "2025-3-9 02:30:00": None,
        },
    )
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    expected = {
        in_dst_gap: "2025-03-09T02:30:00Z",
        before_epoch: "1969-12-31T23:59:59Z",
    }
    check(times.iso_text, expected, "timestamp")
    check(
        times.week_label,
        {in_dst_gap: "2025-03-03", before_epoch: "1969-12-29"},
        "timestamp",
    )


def test_secrets_are_redacted_literally_and_in_order(evaluate):
    # Dummy secrets for testing.
    secret_lists = [["tok", "tok2"], ["tok2", "tok"], [".", "", None], [], None]
    actual = evaluate(
        lambda value: redaction.redact_secrets(F.lit("tok2 a"), value),
        secret_lists,
        "array<string>",
    )
    assert actual == ["[REDACTED]2 a", "[REDACTED] a", "tok2 a", "tok2 a", "tok2 a"]


def test_parse_document_accepts_only_single_object_matching_schema(check):
    schema = StructType.fromDDL(
        "s string, n bigint, x double, l array<struct<t: string>>"
    )
    valid = [
        "{}",
        ' {"s": null, "other": [1]}\n',
        '{"x": 1, "l": [null, {"t": ""}]}',
        '{"S": 5}',
    ]
    # Deliberately malformed payloads.
    invalid = [
        *(
            None,
            "",
            "null",
            "[{}]",
            "{} {}",
            "{},{}",
            "{}]",
            "{}]}",
            "ok {}",
            '{"s": "a"',
        ),
        *("{'s': 'a'}", '{"s": "a",}', '{"x": NaN}', '{"n": 01}', '{"s": "a\nb"}'),
        *(
            '{"s": 5}',
            '{"s": {}}',
            '{"n": "5"}',
            '{"n": 5.0}',
            '{"n": ""}',
            '{"x": "NaN"}',
        ),
        *('{"l": {}}', '{"l": [1]}', '{"l": [{"t": true}]}', '{},{"_seal": 1}]}'),
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(lambda body: parse_document(body, schema).isNotNull(), expected)


def test_parse_changelog_follows_xml_syntax_rules(check):
    changelog = """<?xml version="1.0" encoding="ISO-8859-1"?>
        <db:log xmlns:db="urn:a"><db:include file='a&#241;o&lt;'/><![CDATA[<include file="no"/>]]>
        <includeAll path="no"/><Include file="no"/><include/>
        <changeSet><rollback><tagDatabase tag="no"/></rollback><tagDatabase tag="ñ"/></changeSet>
        <sqlFile path="no"/>
        <changeSet><sqlFile path="a"/><rollback><sqlFile/></rollback></changeSet>
        </db:log>"""
    malformed = [
        "",
        "<a>",
        "<a/><b/>",
        "<a>&nope;</a>",
        "<a b='1' b='2'/>",
        "<a/>text",
        None,
    ]
    entries = {"includes": ["año<", ""], "tags": ["ñ"], "scripts": ["a", ""]}
    check(parse_changelog, {changelog: entries} | dict.fromkeys(malformed))


def test_external_entities_are_not_fetched(check, tmp_path):
    external_file = tmp_path / "outside.xml"
    external_file.write_text('<include file="fetched"/>')
    changelog = (
        f'<!DOCTYPE log [<!ENTITY x SYSTEM "{external_file.as_uri()}">]><log>&x;</log>'
    )
    check(parse_changelog, {changelog: {"includes": [], "tags": [], "scripts": []}})


def test_parse_changelog_tolerates_non_utf8_input(evaluate):
    latin1_bytes = '<log><!-- año --><include file="a.xml"/></log>'.encode("latin-1")
    actual = evaluate(
        lambda value: parse_changelog(value.cast("string")), [latin1_bytes], "binary"
    )
    assert actual[0]["includes"] == ["a.xml"]
