"""Test parsing. All documents and CSV lines, valid or malformed, are synthetic."""

import csv
import io
import json
import random

import pytest

from marketmart.datasets import ECON, STOCKS
from marketmart.ingest.documents import extract_valid_rows, validate_documents
from marketmart.ingest.replies import classify_responses
from marketmart.ingest.seed import HEADER, parse_seed
from marketmart.sources.raw_zone import scan_raw_zone
from tests.support import (
    make_econ_document,
    make_input_df,
    make_price_document,
    collect_sorted_rows,
)

DAY = "2026-01-05"


def collect_response_statuses(spark, dataset, payloads, http_status=200):
    rows = [
        (n, dataset, DAY, "A", payload, http_status, DAY)
        for n, payload in enumerate(payloads)
    ]
    classified_df = classify_responses(make_input_df(spark, "feed_responses", rows))
    return [
        row[1:]
        for row in collect_sorted_rows(
            classified_df, "response_id", "status", "error_text"
        )
    ]


def make_raw_objects_df(spark, dataset, bodies):
    rows = [
        (f"raw/{dataset.name}/{DAY}/{n:03}.json", body, DAY)
        for n, body in enumerate(bodies)
    ]
    return make_input_df(spark, "raw_objects", rows)


def get_status_by_body(spark, dataset, bodies):
    rows = collect_sorted_rows(
        validate_documents(make_raw_objects_df(spark, dataset, bodies)),
        "object_key",
        "status",
    )
    return dict(zip(bodies, (status for _, status in rows)))


def test_errors_are_detected_by_top_level_key_presence(spark):
    cases = {
        '{"Note": "wait", "Error Message": "caf\\u00e9"}': ("api_error", "café"),
        '{"Error Message": {"code": 1}}': ("api_error", None),
        '{"Note": null}': ("rate_limited", None),
        '{"\\u004eote": "escaped"}': ("rate_limited", "escaped"),
        '{"Note": "first", "Note": "last"}': ("rate_limited", "last"),
        '{"note": 1, "inner": {"Note": 1}, "error_code": 1}': ("ok", None),
        " {}\n": ("ok", None),
    }
    assert collect_response_statuses(spark, "stocks", cases) == list(cases.values())


def test_http_error_takes_precedence_over_body(spark):
    assert (
        collect_response_statuses(spark, "econ", ["{}", None], 503)
        == [("http_error", None)] * 2
    )


def test_json_validation_matches_strict_parser(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    rng = random.Random(1)
    valid_json = '{"a": [1, -2.5e3, {"b": "x\\n"}], "c": null}'
    payloads = [
        '{"a": NaN}',
        "{}]}",
        '{},{"a": 1}]}',
        "{} {}",
        "{},{}",
        '"{}"',
        "[{}]",
        "\ufeff{}",
    ]
    for _ in range(1500):
        pos = rng.randrange(len(valid_json) + 1)
        char = rng.choice([*"{}[]\",:'\\/0e.- \t", ""])
        payloads.append(valid_json[:pos] + char + valid_json[pos + rng.randrange(2) :])
    expected = [
        "ok" if is_json_object(payload) else "invalid_json" for payload in payloads
    ]
    assert [
        status for status, _ in collect_response_statuses(spark, "econ", payloads)
    ] == expected


def test_single_invalid_entry_invalidates_price_document(spark):
    invalid_closes = [
        None,
        "",
        " 1",
        "1,5",
        "NaN",
        "٣",
        "1|2",
        "99999999.99995",
        "1e-999999999",
        True,
        [1],
    ]
    bodies = [
        make_price_document({DAY: "1", "2026-01-06": close}) for close in invalid_closes
    ]
    bodies += [
        make_price_document({day: "1"})
        for day in ("2026-1-5", "2026-02-29", f"{DAY}\n", f"{DAY}|1")
    ]
    bodies += [
        make_price_document({DAY: "1"}, **{"5. volume": v})
        for v in ("1.0", 1.0, "1e3", 2**63)
    ]
    invalid_series = (None, [], "", 5, {DAY: None}, {DAY: 5}, {DAY: {}})
    bodies += [json.dumps({"Time Series (Daily)": series}) for series in invalid_series]
    assert get_status_by_body(spark, STOCKS, bodies) == dict.fromkeys(
        bodies, "invalid_entry"
    )


def test_macro_documents_get_expected_validation_status(spark):
    cases = {
        "{}": "empty",
        make_econ_document([]): "empty",
        make_econ_document([("no date", ".")]): "empty",
        make_econ_document([(DAY, "."), (DAY, 1)]): "ok",
        make_econ_document([(DAY, None)]): "invalid_entry",
        '{"observations": [null]}': "invalid_entry",
        '{"observations": {"date": "2026-01-05", "value": "1"}}': "invalid_entry",
        '{"observations": [{"date": "2026-01-05", "value": 01}]}': "invalid_json",
        make_econ_document([(DAY, 1)]) + "}": "invalid_json",
    }
    assert get_status_by_body(spark, ECON, cases) == cases


def test_quoted_and_unquoted_numbers_parse_as_exact_decimals(spark):
    literals = ["99999999999999.9999", '"-0.00005"', "1.00005", '"1.00004999"', "2e3"]
    bodies = [
        f'{{"observations": [{{"date": "{DAY}", "value" :{n}}}]}}' for n in literals
    ]
    rows = (
        extract_valid_rows(make_raw_objects_df(spark, ECON, bodies), ECON)
        .orderBy("object_key")
        .collect()
    )
    expected = ["99999999999999.9999", "-0.0001", "1.0001", "1.0000", "2000.0000"]
    assert [str(row.value) for row in rows] == expected


def test_duplicate_date_keeps_last_entry(spark):
    body = make_price_document({DAY: 1, "2026-01-06": 2, "again": 12345678.5}).replace(
        "again", DAY
    )
    parsed_df = extract_valid_rows(make_raw_objects_df(spark, STOCKS, [body]), STOCKS)
    assert collect_sorted_rows(parsed_df, "date", "close_price") == [
        (DAY, 12345678.5),
        ("2026-01-06", 2),
    ]


def test_raw_zone_scan_reads_whole_files_with_object_keys(spark, tmp_path):
    root = tmp_path / "raw" / "a b+c%20"
    names = [
        f"{DAY}/^A+.B.json",
        f"{DAY}/retry/É é.json.json",
        "manual/C.json",
        f"{DAY}/D.JSON",
    ]
    for name in names:
        path = root / "raw" / "econ" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(make_econ_document([(DAY, "1")]))
    parsed_df = extract_valid_rows(scan_raw_zone(spark, str(root)), ECON)
    assert collect_sorted_rows(
        parsed_df, "series_id", "extract_date", "object_key"
    ) == [
        ("C", None, f"raw/econ/{names[2]}"),
        ("^A+.B", DAY, f"raw/econ/{names[0]}"),
        ("É é", DAY, f"raw/econ/{names[1]}"),
    ]


def test_raw_zone_scan_allows_empty_directory_and_raises_if_missing(spark, tmp_path):
    assert scan_raw_zone(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        scan_raw_zone(spark, str(tmp_path / "missing"))


def test_seed_fields_round_trip_through_csv_writer(spark):
    rng, buffer = random.Random(2), io.StringIO()
    records = [
        ["".join(rng.choices("a é,\"\\#\t'", k=rng.randrange(4))) for _ in range(5)]
        for _ in range(600)
    ]
    for record in records:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(record)
    lines_df = make_input_df(
        spark, "company_csv", list(enumerate(buffer.getvalue().splitlines()))
    )
    companies_df, malformed_df = parse_seed(lines_df)
    expected = [tuple(field or None for field in record) for record in records]
    assert sorted(collect_sorted_rows(companies_df), key=repr) == sorted(
        expected, key=repr
    )
    assert malformed_df.isEmpty()


def test_malformed_seed_lines_are_quarantined(spark):
    malformed_lines = ['a,b,c,d,"e', 'a,b,c,d,"e""', "a,b,c,d", "a,b,c,d,e,", " "]
    lines_df = make_input_df(
        spark,
        "company_csv",
        list(enumerate([HEADER, "", 'a,5" disk,c,d,e', *malformed_lines])),
    )
    companies_df, malformed_df = parse_seed(lines_df)
    assert collect_sorted_rows(companies_df) == [("a", '5" disk', "c", "d", "e")]
    assert collect_sorted_rows(malformed_df, "line_text") == [
        (line,) for line in sorted(malformed_lines)
    ]


def test_text_after_closing_quote_stays_in_same_field(spark):
    lines = ['A,"x" ,c,d,e', '"a,""b"c"d,c,d,e,f']
    companies_df, _ = parse_seed(
        make_input_df(spark, "company_csv", list(enumerate(lines)))
    )
    assert collect_sorted_rows(companies_df) == [
        ("A", "x ", "c", "d", "e"),
        ('a,"bc"d', "c", "d", "e", "f"),
    ]


def test_unquoted_prices_parse_without_precision_loss(spark):
    literals = ["2.0000499999999999", "99999999.999949999999"]
    quoted = [make_price_document({DAY: literal}) for literal in literals]
    unquoted = [
        body.replace(f'"{literal}"', literal) for body, literal in zip(quoted, literals)
    ]
    parsed_df = extract_valid_rows(
        make_raw_objects_df(spark, STOCKS, quoted + unquoted), STOCKS
    )
    assert (
        collect_sorted_rows(parsed_df, "close_price")
        == [(2,)] * 2 + [(99999999.9999,)] * 2
    )
