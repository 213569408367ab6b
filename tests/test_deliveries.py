"""Test parsing of delivered sales files. All file contents are synthetic."""

import csv
import io
import random
import re
from itertools import product

from platmark.sources import deliveries
from tests.helpers import assert_rows_equal, get_physical_plan, table

HEADER = b"Sale ID,Status,Type,Closed Date,City,State,Notes\n"


def make_sale_files_df(spark, *contents):
    rows = [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents)
    ]
    return table(spark, "sale_files", *rows)


def get_valid_records(parsed):
    return deliveries.good_records(parsed).drop("delivered_at")


def generate_random_csv(rng):
    tokens = ["a", "7", " ", ",", '"', "\n", "\r\n", "ñ", "\\", "#", "\t", "'", "😀"]
    buffer = io.StringIO()
    for _ in range(rng.randrange(8)):
        line_ending = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        sale_id = rng.choice(
            ["1", "007", "9" * 18, "9" * 19, "", " 1", "-1", "1\n", "٣", "42"]
        )
        num_fields = rng.choice([0, 5, 6, 6, 6, 6, 7])
        fields = [
            "".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(num_fields)
        ]
        csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerow(
            [sale_id, *fields]
        )
        buffer.write(line_ending * (rng.random() < 0.2))
    content = (
        buffer.getvalue()
        .encode()
        .replace(b"#", rng.choice([b"#", b"\xff", b"\xe2\x82"]))
    )
    content = rng.choice([b"", b"\xef\xbb\xbf", b"\xef\xbb\xbf\r\n"]) + content
    return content.rstrip(b"\r\n") if rng.random() < 0.5 else content


def parse_with_python_csv(content):
    buffer = io.StringIO(content.decode("utf-8-sig", errors="ignore"), newline="")
    return [record for record in csv.reader(buffer) if record][1:]


def test_parser_matches_python_csv_on_random_files(spark):
    rng = random.Random(7)
    contents = [generate_random_csv(rng) for _ in range(1_500)]
    records = [
        (n, r)
        for n, content in enumerate(contents)
        for r in parse_with_python_csv(content)
    ]
    expected = [
        (file_id, int(record[0]), *(field or None for field in record[1:6]))
        for file_id, record in records
        if len(record) == 7 and re.fullmatch("[0-9]{1,18}", record[0])
    ]
    parsed = deliveries.parse_deliveries(make_sale_files_df(spark, *contents))
    assert_rows_equal(get_valid_records(parsed), expected)
    assert (
        deliveries.rejected_records(parsed).count() == len(records) - len(expected) > 0
    )


def test_very_long_fields_are_not_truncated(spark):
    city = 'a,"b"\n' * 100_000
    record = '1,,,,"{}",OR,{}\n'.format(city.replace('"', '""'), "x" * 500_000).encode()
    parsed = deliveries.parse_deliveries(make_sale_files_df(spark, HEADER + record))
    assert_rows_equal(get_valid_records(parsed), [(0, 1, None, None, None, city, "OR")])


def test_unescaped_quote_does_not_corrupt_other_records(spark):
    content = HEADER + b'1,,,,Elm,OR,6" pipe\n2,,,,Oak,OR,"a, b"\n'
    parsed = deliveries.parse_deliveries(make_sale_files_df(spark, content))
    assert_rows_equal(
        get_valid_records(parsed).select("sale_id", "city"), [(1, "Elm"), (2, "Oak")]
    )


def test_rejected_records_include_a_reason(spark):
    parsed = deliveries.parse_deliveries(
        make_sale_files_df(spark, HEADER + b"1,2\n \nx,,,,,,\n")
    )
    expected = [
        (0, "field count", "1,2"),
        (0, "field count", " "),
        (0, "sale id", "x,,,,,,"),
    ]
    assert_rows_equal(deliveries.rejected_records(parsed), expected)


def test_audit_includes_empty_and_duplicate_files(spark):
    mixed = HEADER + b"1,,,,\xff,,\nx\n"
    audit = deliveries.audit_deliveries(
        make_sale_files_df(spark, b"", HEADER, mixed, mixed, b"")
    )
    expected = [
        (0, 0, 0, 0, False, False),
        (1, 0, 0, 0, False, False),
        (2, 2, 1, 1, True, False),
        (3, 2, 1, 1, True, True),
        (4, 0, 0, 0, False, True),
    ]
    assert_rows_equal(audit, expected)


def test_bad_encoding_flag_matches_python_utf8_decoder(spark):
    lead_bytes = (0x41, 0x80, 0xC0, 0xC2, 0xE0, 0xED, 0xEF, 0xF0, 0xF4, 0xF5)
    continuation_bytes = (0x80, 0x90, 0xBD)
    suffixes = [
        suffix
        for length in range(4)
        for suffix in product(continuation_bytes, repeat=length)
    ]
    contents = [bytes([lead, *suffix]) for lead in lead_bytes for suffix in suffixes]
    contents.append("\N{REPLACEMENT CHARACTER}".encode())
    expected = enumerate(
        raw.decode(errors="ignore").encode() != raw for raw in contents
    )
    audit = deliveries.audit_deliveries(make_sale_files_df(spark, *contents))
    assert_rows_equal(audit.select("file_id", "bad_encoding"), expected)


def test_each_record_is_parsed_once(spark, small_dir):
    parsed = deliveries.parse_deliveries(
        spark.read.parquet(f"{small_dir}/sale_files.parquet")
    )
    plan = get_physical_plan(get_valid_records(parsed))
    assert (plan.count("from_csv("), plan.count("regexp_extract_all(")) == (1, 1)
