import json
import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from auditloom.functions import classifiers, times
from auditloom.functions.json_fields import (
    json_has,
    json_keys,
    json_string,
    with_json,
    with_json_object,
)
from auditloom.functions.measures import percent
from auditloom.functions.text import contains_any, is_service, concat_sorted
from tests.support import (
    make_event,
    events,
    make_df,
    collect_in_order,
    get_physical_plan,
)

# Synthetic inputs that are not a single valid JSON object.
INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "1",
    '"a"',
    '[{"a":1}]',
    '{"a":1',
    '{"a":1} junk',
    '{"a":1}{"a":2}',
    '{"a":1},{"a":2}',
    '{"a":1},{"a":2}]',
    '{"a":1}]}',
    "{'a':1}",
    '{"a":1,}',
    '{"a":1,"b":NaN}',
    '{"a":1,"b":"\t"}',
    '{"a":1,"b":{"c":}}',
]


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_single_column_df(spark, data_type: str, values):
    return make_df(spark, f"x {data_type}", [{"x": value} for value in values])


def evaluate(spark, expression, cases: dict, data_type: str = "string") -> dict:
    return dict(
        zip(
            cases,
            collect_in_order(
                make_single_column_df(spark, data_type, cases).select(expression)
            ),
        )
    )


def test_json_values_are_extracted_as_strings(spark):
    cases = {
        '{"a": "é\\n"}': ("é\n", "é\n", True),
        '{"a": null}': ("null", None, True),
        '{"a": "null"}': ("null", "null", True),
        '{"a": 200}': ("200", None, True),
        '{"a": true}': ("true", None, True),
        '{"a": {"z": [1, 2], "b": "\\u00e9"}}': ('{"b":"é","z":[1,2]}', None, True),
        ' {\n"\\u0061": "escaped"}\n': ("escaped", "escaped", True),
        '{"a": "first", "a": "last"}': ("last", "last", True),
        '{"A": 1, "b": {"a": 2}}': (None, None, False),
    }
    parsed_df = with_json(
        make_single_column_df(spark, "string", cases),
        "x",
        text="a",
        string=json_string("a"),
        has=json_has("a"),
    )
    assert collect_in_order(parsed_df, "text", "string", "has") == list(cases.values())


def test_json_paths_index_arrays_and_return_null_on_type_mismatch(spark):
    cases = {
        '{"t":[{"k":"v"},5]}': "v",
        '{"t":[{"k":null}]}': "null",
        '{"t":[]}': None,
        '{"t":{"k":"v"}}': None,
    }
    assert collect_in_order(
        with_json(make_single_column_df(spark, "string", cases), "x", key="t[0].k"),
        "key",
    ) == list(cases.values())


def test_invalid_json_objects_parse_to_null(spark):
    documents_df = make_single_column_df(spark, "string", INVALID_JSON_OBJECTS)
    assert set(
        collect_in_order(
            with_json(documents_df, "x", a="a", keys=json_keys()), "a", "keys"
        )
    ) == {(None, None)}
    assert (
        collect_in_order(
            with_json_object(documents_df, "body", "x", "a string").filter(
                "body is not null"
            ),
            "x",
        )
        == []
    )


def test_fuzzed_json_validity_matches_strict_parser(spark):
    # The document and its mutations are synthetic.
    rng = random.Random(6)
    valid_json = json.dumps(
        {"a": "x\\é", "s": {"a": [1, -2.5e3, {"b": None}]}, "t": [True, "}"], "z": {}}
    )

    def mutate(text):
        position = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", *"{}[]\",:\\ 0.e-n'/\t\x00"])
        return (
            text[:position]
            + inserted
            + text[position + rng.choice([0, 0, 1, 1, 5, len(text)]) :]
        )

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    documents = [
        mutate(rng.choice([valid_json, mutate(valid_json)])) for _ in range(20_000)
    ]
    parsed_df = with_json_object(
        make_single_column_df(spark, "string", documents),
        "body",
        "x",
        "a string, s struct<a string>, t variant",
    )
    parsed_df = with_json(parsed_df, "x", keys=json_keys())
    results = collect_in_order(
        parsed_df.select(
            "x",
            F.isnotnull("body"),
            F.isnotnull("keys") | F.col("x").rlike(r"\A\{\s*\}\s*\z"),
        )
    )
    assert [
        text
        for text, *parsed_flags in results
        if set(parsed_flags) != {is_json_object(text)}
    ] == []


def test_type_mismatch_does_not_affect_other_fields(spark):
    documents_df = make_single_column_df(
        spark, "string", ['{"s":"text","a":"kept"}', '{"s":[{"a":"inner"}],"a":"kept"}']
    )
    parsed_df = with_json_object(
        documents_df, "body", "x", "s struct<a string>, a string"
    )
    assert collect_in_order(parsed_df, "body.s", "body.a") == [(None, "kept")] * 2


def test_filters_on_json_fields_do_not_reparse(spark):
    filtered_df = with_json(
        spark.range(3).selectExpr("string(id) as x"), "x", a="a", b="b"
    ).filter("a > b or b = ''")
    assert get_physical_plan(filtered_df).count("parseJson") == 1


def test_parse_iso_timestamp(spark):
    cases = {
        "2026-04-20T12:00:00Z": utc_datetime(2026, 4, 20, 12),
        "2026-04-20T12:00:00.999999999Z": utc_datetime(2026, 4, 20, 12),
        "2026-04-20T00:30:00+05:30": utc_datetime(2026, 4, 19, 19),
        "1969-12-31T23:59:59.5Z": utc_datetime(1969, 12, 31, 23, 59, 59),
        "2024-02-29T00:00:00-00:00": utc_datetime(2024, 2, 29),
        **dict.fromkeys(
            [
                "2026-02-29T00:00:00Z",
                "2026-04-20T24:00:00Z",
                "2026-04-20T23:59:60Z",
                "2026-04-20",
                "now",
            ]
        ),
        **dict.fromkeys(
            [
                "2026-04-20T12:00:00",
                "2026-04-20 12:00:00Z",
                "2026-04-20T12:00:00Z\n",
                "",
                None,
            ]
        ),
    }
    assert evaluate(spark, times.parse_iso_timestamp(F.col("x")), cases) == cases


def test_parse_epoch_seconds(spark):
    cases = {
        "86400": utc_datetime(1970, 1, 2),
        "86400.999": utc_datetime(1970, 1, 2),
        "8.64E4": utc_datetime(1970, 1, 2),
        "-0.5": utc_datetime(1969, 12, 31, 23, 59, 59),
        **dict.fromkeys(["1777000000000", "1e400", "NaN", "n/a", " 1", "", None]),
    }
    assert evaluate(spark, times.parse_epoch(F.col("x")), cases) == cases


def test_business_hours_include_entire_end_hour(spark):
    friday = (2026, 4, 24)
    cases = {
        utc_datetime(*friday, 8, 59, 59): False,
        utc_datetime(*friday, 9): True,
        utc_datetime(*friday, 18, 59, 59): True,
        utc_datetime(*friday, 19): False,
        utc_datetime(2026, 4, 25, 12): False,
    }
    assert evaluate(spark, times.in_business_hours("x"), cases, "timestamp") == cases


def test_business_hours_in_local_timezone(spark):
    cases = {utc_datetime(2026, 4, 24, 0): True, utc_datetime(2026, 4, 24, 12): False}
    assert (
        evaluate(
            spark,
            times.in_business_hours(times.to_local_time("x", "Asia/Tokyo")),
            cases,
            "timestamp",
        )
        == cases
    )


def test_trailing_dates_include_run_date_and_lookback_days():
    assert times.trailing_dates(date(2026, 3, 1), 1) == [
        date(2026, 2, 28),
        date(2026, 3, 1),
    ]
    with pytest.raises(ValueError):
        times.trailing_dates(date(2026, 3, 1), -1)


@pytest.mark.parametrize(
    ("part", "whole", "decimals", "expected"),
    [
        (201, 20_000, 2, 1.01),
        (1, 16, 1, 6.3),
        (2, 3, 1, 66.7),
        (0, 5, 1, 0.0),
        (0, 0, 1, None),
        (2**40, 2**41, 2, 50),
    ],
)
def test_percent_rounds_half_up(spark, part, whole, decimals, expected):
    counts_df = make_df(
        spark, "part bigint, whole bigint", [{"part": part, "whole": whole}]
    )
    assert collect_in_order(counts_df.select(percent("part", "whole", decimals))) == [
        expected
    ]


def test_contains_any_matches_literally_and_is_service_matches_full_name(spark):
    cases = {
        "a%B.x": (True, False),
        "axb": (False, False),
        "S3.example": (False, True),
        "s3x.example": (False, False),
    }
    result_df = make_single_column_df(spark, "string", cases).select(
        contains_any("x", "a%b"), is_service("x", "s3")
    )
    assert collect_in_order(result_df) == list(cases.values())


def test_concat_sorted_orders_by_lowercase_then_original_value(spark):
    cases = {("b", "Z", "a", "B"): "a,B,b,Z", ("",): "", (): None}
    assert evaluate(spark, concat_sorted("x", ","), cases, "array<string>") == cases


def test_latency_classes(spark):
    cases = {
        0: "fast",
        9: "fast",
        10: "normal",
        100: "slow",
        499: "slow",
        500: "very_slow",
        None: "very_slow",
    }
    assert (
        evaluate(spark, classifiers.latency_class(F.col("x")), cases, "bigint") == cases
    )


CLASSIFIER_CASES = {
    classifiers.credential_source: [
        (make_event(name="AssumeRole", identity_type="iamuser"), "long_term_key"),
        (
            make_event(name="AssumeRole", identity_type="AWSService", invoked_by="x"),
            "service_assumes_role",
        ),
        (make_event(principal_id="AROA1:s", invoked_by="x"), "role_session"),
        (
            make_event(name="AssumeRole", principal_id="AROA1:s", invoked_by=""),
            "service_principal",
        ),
        (make_event(identity_type="AWSService"), "aws_service"),
        (make_event(mfa_authenticated=True, user_agent="aws-cli"), "mfa_session"),
        (make_event(user_agent="aws-cli/1 Botocore/1"), "sdk_session"),
        (make_event(user_agent="aws-cli/2"), "cli"),
        (make_event(identity_type="IAMUser "), "other"),
    ],
    classifiers.actor_class: [
        (make_event(identity_type="IAMUser", user_agent="Mozilla"), "iam_user"),
        (
            make_event(identity_type="AssumedRole", user_agent="mozilla"),
            "console_human",
        ),
        (make_event(identity_type="AssumedRole", invoked_by="x"), "role_application"),
        (make_event(identity_type="AWSService", invoked_by="x"), "aws_service"),
        (make_event(invoked_by="x"), "cross_service"),
        (make_event(identity_type="Root"), "Root"),
        (make_event(), None),
    ],
    classifiers.client_class: [
        (make_event(user_agent="AWS-CLI/2 botocore"), "cli"),
        (make_event(user_agent="Boto3/1 Botocore/1"), "boto3"),
        (make_event(user_agent="Mozilla/5 Console"), "web_console"),
        (make_event(user_agent="console.cloud.example"), "other_console"),
        (make_event(user_agent="aws-sdk-go Pulumi Terraform"), "terraform"),
        (make_event(user_agent="autoscaling.cloud.example"), "aws_service"),
        (make_event(user_agent="Botocore/1"), "botocore"),
        (make_event(user_agent="aws-sdk-go"), "other_sdk"),
        (make_event(), "no_agent"),
        (make_event(user_agent=""), ""),
        (make_event(user_agent="😀" * 60), "😀" * 50),
    ],
    classifiers.operation_category: [
        (make_event(name="GetPolicy"), "ConfigRead"),
        (make_event(name="putInvokeConfig"), "ConfigWrite"),
        (make_event(name="Invoke"), "Execution"),
        (make_event(name="AddPermission"), "Security"),
        (make_event(name="FlushStageCache"), "Tagging"),
        (make_event(name="Publish"), "Other"),
    ],
    classifiers.error_class: [
        (make_event(error_code="forbiddenException"), "authorization"),
        (make_event(error_code="InvalidSignature"), "authentication"),
        (make_event(error_code="Client.UnauthorizedOperation"), "service"),
    ],
}


@pytest.mark.parametrize(
    "classifier", CLASSIFIER_CASES, ids=lambda classifier: classifier.__name__
)
def test_classifier_applies_first_matching_rule(spark, classifier):
    rows, expected_labels = zip(*CLASSIFIER_CASES[classifier])
    assert collect_in_order(events(spark, *rows).select(classifier())) == list(
        expected_labels
    )
