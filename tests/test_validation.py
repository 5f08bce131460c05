"""Tests for request validation, checked against Python's JSON parser."""

import json
from random import Random

import pytest
from ordermill.operators.validation import NumberField, TextField, validate_requests
from ordermill.plans.request_log import validate_log
from ordermill.sources import versions
from ordermill.sources.schemas import REQUEST_LOG_SCHEMA, to_ddl
from ordermill.sources.small_tables import create_small_dataframe
from tests.brute_force import validate_request
from tests.support import collect_records

FIELDS = (
    NumberField("count", 0, 100, whole=True),
    NumberField("amount", required=False),
    TextField("state", 8),
    TextField("seller", 4, cleaned=False, required=False),
)

# All request bodies below are synthetic, and many are intentionally malformed.
FIELD_VALUES = (
    *(
        "0",
        "-0",
        "2.0",
        "2.5",
        "1e2",
        "1E+2",
        "100.0000001",
        "-1",
        "1e999",
        "1e-999",
        "1" + "0" * 40,
        "0." + "1" * 50,
    ),
    *(
        "true",
        "false",
        "null",
        "[]",
        "[1]",
        "{}",
        '{"count":1}',
        '{"x":1,"x":2}',
        '[{"x":1,"x":2}]',
    ),
    *('{"x":1,"x":{"x":1,"x":2}}', '"_"', '"_7"', '"a:\\""', '"\\\\"'),
    *(
        '"7"',
        '" 7"',
        '"7\\n"',
        '"07"',
        '"+7"',
        '"7."',
        '"1e1"',
        '"0x1"',
        '"1d"',
        '"NaN"',
        '"true"',
        '"٧"',
        '"null"',
    ),
    *(
        '""',
        '" "',
        '"\\u00a0SP\\u2003\\t"',
        '"S P"',
        '"\\u200bSP"',
        '"12345678"',
        '"123456789"',
        '"\\u0000"',
    ),
    json.dumps("\U0001f381" * 4),
    json.dumps("\U0001f381" * 8, ensure_ascii=False),
)
VALID_BODY = '{"count":1,"state":"SP"}'
REQUEST_BODIES = (
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{}",
        "{",
        f"[{VALID_BODY}]",
        f" \r\n{VALID_BODY}\t",
        f"\ufeff{VALID_BODY}",
        VALID_BODY * 2,
    ),
    *(
        VALID_BODY + suffix
        for suffix in (
            ",",
            " x",
            "]",
            "}",
            "]}",
            "}]",
            f",{VALID_BODY}",
            ',"broken":null',
            "],[{}",
            "//",
        )
    ),
    *(
        "{'count':1}",
        "{count:1}",
        '{"count":NaN}',
        '{"count":01}',
        '{"count":1,}',
        '{"x":"\\q"}',
        '{"x":"\t"}',
    ),
    *(
        '{"\\u0063ount":1,"state":"SP"}',
        '{"Count":1,"state":"SP"}',
        '{"request":' + VALID_BODY + "}",
    ),
    '{"count":1,"state":"SP","broken":"x","deep":{"a":1,"a":[{"count":-1}]}}',
    *(
        VALID_BODY + ',{"ended":true}]}',
        '{"ended":true}',
        '{"_count":1,"state":"SP"}',
        '{"x":"' + '\\"' * 50_000,
    ),
    '{"count":1,"state":"SP","amount":' + '{"a":' * 900 + "1" + "}" * 901,
    '{"count":1,"state":"S' + " " * 50_000 + 'P"}',
)


def assert_matches_python_validation(spark, bodies):
    validated_df = validate_requests(
        create_small_dataframe(spark, [(body,) for body in bodies], "body string"),
        FIELDS,
    )
    rows = collect_records(validated_df)
    assert len(rows) == len(bodies)
    for row in rows:
        errors, values = validate_request(row["body"], FIELDS)
        assert row == {
            "body": row["body"],
            **values,
            "faults": errors,
            "valid": not errors,
        }


def test_malformed_and_unusual_bodies(spark):
    assert_matches_python_validation(spark, REQUEST_BODIES)


def test_validates_bodies_exceeding_parser_limits(spark):
    members = [
        '"x":' + "[" * 1100 + "]" * 1100,
        '"x":' + "7" * 1100,
        f'"{"k" * 60_000}":1',
        '"amount":0.' + "3" * 1100,
    ]
    valid_bodies = [f"{VALID_BODY[:-1]},{member}}}" for member in members]
    assert all(
        row.valid
        for row in validate_requests(
            create_small_dataframe(spark, zip(valid_bodies), "body string"), FIELDS
        ).collect()
    )
    nested_prefix = valid_bodies[0][:-1]
    field_variants = [
        f'{nested_prefix},"{field.name}":{value}}}'
        for field in FIELDS
        for value in FIELD_VALUES
    ]
    malformed_bodies = [
        valid_bodies[0].replace("[]", fragment)
        for fragment in ("[,]", "[}", "[", "[1 []]", "[NaN]")
    ]
    assert_matches_python_validation(
        spark,
        [
            *valid_bodies,
            *field_variants,
            *malformed_bodies,
            nested_prefix,
            f"{nested_prefix}}}}}",
            f"[{valid_bodies[0]}]",
        ],
    )


def test_all_field_value_combinations_including_duplicate_keys(spark):
    valid_members = '"count":1,"amount":2,"state":"SP","seller":"s"'
    templates = (
        '{{"{0}":{1}}}',
        '{{{2},"{0}":{1}}}',
        '{{"{0}":{1},{2}}}',
        '{{"{0}":{1},"count":true,"state":"RJ"}}',
    )
    assert_matches_python_validation(
        spark,
        [
            template.format(field.name, value, valid_members)
            for template in templates
            for field in FIELDS
            for value in FIELD_VALUES
        ],
    )


def test_fuzzed_bodies(spark):
    rng = Random(11)
    bodies = []
    for _ in range(3000):
        text = (
            "{"
            + ",".join(
                f'"{field.name}":{rng.choice(FIELD_VALUES)}'
                for field in rng.choices(FIELDS, k=4)
            )
            + "}"
        )
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *'{}[]",:\\ 0e'])
                + text[offset + rng.randrange(2) :]
            )
        bodies.append(text)
    assert_matches_python_validation(
        spark, [body for body in bodies if "ud83c" not in body and "udf81" not in body]
    )


def test_quarantine_preserves_body_and_validation_errors(spark, folder):
    log_df = create_small_dataframe(
        spark, [(1, None, VALID_BODY), (2, None, "{")], to_ddl(REQUEST_LOG_SCHEMA)
    )
    validate_log(log_df.union(log_df), FIELDS, folder)
    table_path = versions.latest_version(folder).table_path("requests")
    (rejected,) = spark.read.parquet(f"{table_path}/outcome=quarantined").collect()
    (accepted,) = spark.read.parquet(f"{table_path}/outcome=accepted").collect()
    assert (rejected.body, rejected.faults, accepted.state) == ("{", ["body"], "SP")
