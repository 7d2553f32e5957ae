"""Tests for strict JSON parsing. The malformed inputs are synthetic."""

from __future__ import annotations

import json
from random import Random

from pyspark.sql.functions import col

from tests import made_up
from tests.comparison import rows
from touchpath.datasets.features import unpack_features
from touchpath.functions.json_text import is_json_object
from touchpath.sources.json_lines import parse_lines
from touchpath.sources.tables import create_literal_df

VALID_FIELDS = '"event_date":"20240101","event_timestamp":5,"event_name":"click"'


def is_object(text: str | None) -> bool:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text or "", parse_constant=reject_constant), dict)
    except ValueError:
        return False


def malformed_json_texts() -> list[str | None]:
    texts = [
        None,
        "",
        "{}",
        " {}\r\n",
        "{}{}",
        "{},{}",
        "{}]",
        "{},1]",
        "{'a':1}",
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
    ]
    texts += [
        '{"a":1,"a":2}',
        '{"a":1,"a":2}x',
        '{"end_marker":{}}',
        "﻿{}",
        "{}\0",
        '{"a":1e999}',
        "{/**/}",
        "\f{}",
    ]
    rng = Random(1)
    valid_json = '{"a": [1, -2.5e3, {"b": null}], "c\\u00e9": "x\\"y\\\\", "d": true}'
    for _ in range(3000):
        position = rng.randrange(len(valid_json) + 1)
        inserted = rng.choice(["", *"{}[]\",:\\ \t\n'0-+.eux"])
        texts.append(
            valid_json[:position]
            + inserted
            + valid_json[position + rng.choice([0, 1, 2, 99]) :]
        )
    return list(dict.fromkeys(texts))


def parse_and_collect(spark, *lines: str | None):
    records = [
        {"line_id": line_id, "file_name": "f", "line": line}
        for line_id, line in enumerate(lines)
    ]
    return (
        parse_lines(made_up.table(spark, "export_lines", records))
        .orderBy("line_id")
        .collect()
    )


def test_json_object_detection_matches_strict_parser(spark):
    texts = malformed_json_texts()
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    is_object_by_text = dict(rows(df.select("text", is_json_object(col("text")))))
    assert [text for text in texts if is_object_by_text[text] != is_object(text)] == []
    parsed_lines = zip(texts, parse_and_collect(spark, *texts))
    assert [
        text
        for text, line in parsed_lines
        if (line.status != "unreadable") != is_object(text)
    ] == []


def test_string_features_preserve_formatting_and_seats_must_be_integers(spark):
    expected_by_json = {
        '{"plan": 1.50, "seats": 1.0}': ("1.50", None),
        '{"plan": 1E2, "seats": 1e2}': ("1E2", None),
        '{"plan": false, "seats": -7}': ("false", -7),
        '{"plan": null, "seats": "-7"}': (None, None),
        '{"plan": "null", "seats": "007"}': ("null", 7),
        '{"plan": "=a=", "seats": "7\\n"}': ("=a=", None),
        '{"plan": "", "seats": " 7"}': ("", None),
        '{"pl\\u0061n": " \\ud83d\\ude00\\/", "seats": "\\u0037"}': (" 😀/", 7),
        '{"plan": ["a"], "seats": 9223372036854775808}': (None, None),
        '{"plan": null, "plan": "second", "seats": 9223372036854775807}': (
            None,
            2**63 - 1,
        ),
        '{"inner": {"plan": "a", "seats": 1}, "Plan": "b"}': (None, None),
        json.dumps({"note": '\\"x' * 50_000, "plan": "long"}): ("long", None),
    }
    df = create_literal_df(
        spark,
        [(text, text) for text in expected_by_json],
        "bag string, feature_json string",
    )
    assert rows(unpack_features(df, ["plan"], ["seats"])) == sorted(
        (text, True, *expected_by_json[text]) for text in expected_by_json
    )


def test_line_status_reports_first_validation_failure(spark):
    status_by_line = {
        "{}": "bad_timestamp",
        '{"event_timestamp":5.0}': "bad_timestamp",
        '{"event_timestamp":"5 "}': "bad_timestamp",
        '{"event_timestamp":9223372036854775808}': "bad_timestamp",
        '{"Event_Timestamp":5}': "bad_timestamp",
        '{"event_timestamp":"5","event_date":20240101}': "bad_date",
        '{"event_timestamp":-5,"event_date":"20240101","event_name":5}': "no_name",
        '{"event_timestamp":5,"event_date":"20240101","event_name":""}': "loaded",
        f'{{{VALID_FIELDS},"unknown":1,"unknown":2}}': "loaded",
        f'{{{VALID_FIELDS},"event_params":"none","device":[],"geo":{{"country":5}}}}': "loaded",
    }
    assert [line.status for line in parse_and_collect(spark, *status_by_line)] == list(
        status_by_line.values()
    )


def test_optional_field_with_wrong_type_is_null_without_affecting_other_fields(spark):
    params = [
        7,
        {"key": 1, "value": {"int_value": "2"}},
        {"key": "a", "value": {"int_value": 2.5, "string_value": 3, "double_value": 4}},
        {"key": "b", "value": "text"},
    ]
    optional_fields = f'"event_params":{json.dumps(params)},"user_id":9,"user_pseudo_id":"9","device":"x","geo":{{"country":"é"}}'
    for line in parse_and_collect(
        spark,
        f"{{{VALID_FIELDS},{optional_fields}}}",
        f'{{"twice":1,"twice":2,{optional_fields},{VALID_FIELDS}}}',
    ):
        assert (line.user_id, line.user_pseudo_id, line.device, line.geo) == (
            None,
            "9",
            None,
            ("é",),
        )
        assert line.event_params == [
            None,
            (None, (None, 2, None, None)),
            ("a", (None, None, None, 4.0)),
            ("b", None),
        ]


def test_parsing_preserves_spark_session_config(spark):
    (line,) = parse_and_collect(spark, '{"event_name": "first", "event_name": "last"}')
    assert line.event_name == "last"
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys", None) is None
