"""Generate a small random dataset with frequent edge cases: ties, nulls, mixed casing, malformed JSON and hot keys.

All data is synthetic, including the access keys and malformed payloads.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import SparkSession

from auditloom.sources import tables
from tests.support import make_df

# Events cluster around these times to straddle midnight, business-hour boundaries, a weekend and default job cutoffs.
BASE_TIMESTAMPS = [
    datetime(2026, 4, day, hour, minute, tzinfo=timezone.utc)
    for day, hour, minute in [
        (18, 12, 0),
        (20, 9, 0),
        (21, 0, 0),
        (21, 9, 0),
        (21, 16, 30),
        (23, 19, 0),
        (24, 14, 0),
    ]
]
API_CALLS = [
    ("apigateway", "Invoke"),
    ("APIGATEWAY", "invoke"),
    ("apigateway", "ExecuteApi"),
    ("lambda", "Invoke"),
    ("lambda", "Invoke"),
    ("lambda", "CreateFunction"),
    ("lambda", "UpdateFunctionCode"),
    ("lambda", "TagResource"),
    ("s3", "CreateBucket"),
    ("s3", "ListBuckets"),
    ("s3", "ListBuckets "),
    ("sts", "AssumeRole"),
    ("sts", "assumerole"),
    ("sts", "AssumeRoleWithSAML"),
    ("iam", "PassRole"),
    ("iam", "AttachRolePolicy"),
    ("ec2", "RunInstances"),
    ("ec2", "RunInstances"),
    ("ec2", "GetConsolePage"),
    ("cloudformation", "CreateStack"),
    ("sns", "Publish"),
    ("sqs", "SendMessage"),
    ("dynamodb", "Query"),
    ("signin", "ConsoleLogin"),
    ("größe", "Änderung"),
]
ERROR_CODES = [
    *[None] * 14,
    "AccessDenied",
    "AccessDenied",
    "accessdeniedexception",
    "Throttling",
    "NoSuchBucket",
    "NotFound",
    "Client.UnauthorizedOperation",
    "ExpiredToken",
    "",
]
INVOKERS = [
    "cloudformation",
    "cloudformation",
    "cloudformation",
    "autoscaling",
    "events",
    "SNS",
    "eks",
    "lambda",
]
USER_AGENTS = [
    "aws-cli/1",
    "Boto3/1",
    "Mozilla/5 Console",
    "console",
    "Terraform/1",
    "botocore",
    "",
    "ü" * 70,
    None,
]
IDENTITY_TYPES = [
    "IAMUser",
    "iamuser",
    "AssumedRole",
    "AssumedRole",
    "AWSService",
    "SAMLUser",
    "Root",
    None,
]
ACCOUNTS = ["001", "001", "1", "002", None]
ACCESS_KEYS = [f"key-{i}" for i in range(40)]
ROLES = [f"role/r{i}" for i in range(60)]
BROKEN_JSON = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '"text"',
    '{"roleArn":"cut',
    '{"roleArn":"x"} junk',
    "{'roleArn':'x'}",
]


def write_tables(
    spark: SparkSession, output_dir: Path, seed: int, size: int = 2_000
) -> None:
    """Write every input table as ``<name>.parquet``, generating ``size`` events before deduplication."""
    rng = random.Random(seed)
    events = list(
        {
            (row["event_id"], row["event_time"]): row
            for row in (_random_event(rng) for _ in range(size))
        }.values()
    )
    envelopes = [_random_envelope(rng, 10 * i, events) for i in range(size // 2)]
    rows_by_table = {
        tables.EVENTS: events,
        tables.RESOURCES: [
            _random_resource(rng, rng.choice(events[: size // 4]))
            for _ in range(size // 4)
        ],
        tables.ENVELOPES: envelopes + envelopes[::7] + envelopes[:1] * (size // 4),
        tables.LOOKUP_PAGES: [
            _random_page(rng, i, envelopes) for i in range(size // 50)
        ],
        tables.FACTS: [_random_fact(rng, row) for row in events[::5]],
        tables.LEDGER: [
            {"ingested_date": date(2026, 4, day), "execution_time": BASE_TIMESTAMPS[0]}
            for day in (20, 23, 27)
        ],
        tables.DIMENSION_VALUES: [
            {
                "value_id": i - 3,
                "dimension": rng.choice(["user_agent", "invoker"]),
                "value_text": text,
            }
            for i, text in enumerate(
                USER_AGENTS[:-1] * 2 + [f"{name}.cloud.example" for name in INVOKERS]
            )
        ],
        tables.IDENTITIES: [_random_identity(rng, i) for i in range(30)],
        tables.ISSUERS: [_random_issuer(rng, i) for i in range(8)],
    }
    for table, rows in rows_by_table.items():
        make_df(spark, table.schema, rows if size else []).write.parquet(
            str(output_dir / f"{table.name}.parquet")
        )


def _value_or_null(rng: random.Random, value, keep_probability: float = 0.9):
    return value if rng.random() < keep_probability else None


def _skewed_choice(rng: random.Random, values: list):
    """Return the first value a third of the time; otherwise choose uniformly from all values."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_json(
    rng: random.Random, fields: dict, keep_probability: float = 0.6
) -> str | None:
    """Serialize a random subset of fields in random order and formatting, or occasionally return a ``BROKEN_JSON`` value."""
    if rng.random() < 0.08:
        return rng.choice(BROKEN_JSON)
    sampled_fields = [
        (key, _value_or_null(rng, value, 0.95))
        for key, value in fields.items()
        if rng.random() < keep_probability
    ]
    rng.shuffle(sampled_fields)
    text = json.dumps(
        dict(sampled_fields),
        indent=rng.choice([None, 1]),
        ensure_ascii=rng.random() < 0.5,
    )
    return (
        text.replace("Name", "N\\u0061me").replace("Arn", "\\u0041rn")
        if rng.random() < 0.1
        else text
    )


def _random_request_parameters(rng: random.Random) -> dict:
    tag = dict(rng.sample([("key", "env"), ("value", rng.choice(["prüf", None]))], 2))
    return {
        "roleArn": rng.choice([*ROLES, 7]),
        "bucketName": _skewed_choice(rng, ["b1", "b2"]),
        "functionName": _skewed_choice(rng, ["f1", "f2", "f3", 4]),
        "instanceType": rng.choice(["t3.micro", "t3.micro", "T3.MICRO"]),
        "tagSpecificationSet": {"items": [{"tags": [tag]}]},
        "tags": rng.choice([[tag, 5], tag, []]),
        "clientToken": rng.choice(["t1", "t2"]),
        "includeAllInstances": rng.choice([True, "true"]),
        "Key": {"id": 1},
        "Message": rng.choice(["hi", 'say "hi"\n']),
        rng.choice(["NextToken", "nextToken"]): "n",
        rng.choice(["MaxResults", "maxResults"]): 10,
    }


def _random_caller(rng: random.Random) -> dict:
    return {
        "identity_type": rng.choice(IDENTITY_TYPES),
        "principal_id": rng.choice(
            ["AROA1:AutoScaling", "aroa2:Debug-Session", "", None, None]
        ),
        "identity_arn": rng.choice(["user/a", "assumed-role/DebugRole/b", None, None]),
        "identity_account": rng.choice(ACCOUNTS),
        "user_name": rng.choice(["ana", "BuildService", None]),
    }


def _random_event(rng: random.Random) -> dict:
    service, event_name = rng.choice(API_CALLS)
    base_time = rng.choice(BASE_TIMESTAMPS)
    offset_seconds = rng.choice(
        [rng.randint(-6, 6), 60 * rng.randint(-3, 10), rng.randint(-700, 700)]
    )
    credentials = {
        "accessKeyId": rng.choice([*ACCESS_KEYS, 1]),
        "sessionToken": "made-up-token-text",
    }
    return {
        "event_id": f"e{rng.randrange(1_500)}",
        "event_time": base_time + timedelta(seconds=offset_seconds),
        "event_name": _value_or_null(rng, event_name),
        "event_source": f"{service}.cloud.example",
        "identity_id": _skewed_choice(rng, list(range(4))),
        "region": rng.choice(["north-1", "south-1", "south-1", None]),
        "user_agent": rng.choice(USER_AGENTS),
        "error_code": rng.choice(ERROR_CODES),
        "error_message": rng.choice(
            [None, "", "first line\nplease RETRY", "Nothing at 10.0.0.1"]
        ),
        **_random_caller(rng),
        "access_key_id": _value_or_null(rng, _skewed_choice(rng, ACCESS_KEYS), 0.8),
        "invoked_by": _value_or_null(rng, f"{rng.choice(INVOKERS)}.cloud.example", 0.6),
        "issuer_arn": _value_or_null(rng, _skewed_choice(rng, ROLES[:25]), 0.6),
        "issuer_name": rng.choice(["AWSServiceRoleForAutoScaling", "App", None]),
        "request_id": _value_or_null(
            rng,
            _skewed_choice(
                rng, ["hot", "", *(f"{base_time:%d%H}-{n}" for n in range(30))]
            ),
        ),
        "recipient_account_id": rng.choice(ACCOUNTS),
        "source_ip": rng.choice(
            ["192.168.0.1", "192.168.0.1", "2001:db8::1", "", None]
        ),
        **{
            flag: rng.random() < 0.5
            for flag, dtype in tables.EVENTS.columns.items()
            if dtype == "boolean"
        },
        "session_creation_date": _value_or_null(rng, base_time, 0.5),
        "request_parameters": _random_json(rng, _random_request_parameters(rng)),
        "response_elements": _random_json(
            rng, {"credentials": credentials, "statusCode": 200}, 0.9
        ),
        "tls_details": _random_json(
            rng,
            {"tlsVersion": rng.choice(["v1", "null"]), "cipherSuite": "c", "host": "h"},
        ),
    }


def _random_resource(rng: random.Random, event: dict) -> dict:
    resource_name = _value_or_null(
        rng, _skewed_choice(rng, [f"res-{i}" for i in range(300)])
    )
    time_offset = timedelta(seconds=rng.random() < 0.05)
    join_key = {
        "event_id": event["event_id"],
        "event_time": event["event_time"] + time_offset,
    }
    resource_type = "Bucket" if event["event_source"].startswith("s3.") else "function"
    return {
        **join_key,
        "resource_type": f"Cloud::{resource_type}",
        "resource_name": resource_name,
    }


def _random_envelope(rng: random.Random, fetch_seq: int, events: list[dict]) -> dict:
    existing_event = rng.choice(events[:200])
    event_time = existing_event["event_time"] + timedelta(
        days=rng.choice([0, 0, 1, 6, 9])
    )
    local_time = event_time.astimezone(timezone(timedelta(hours=5, minutes=30)))
    valid_times = [
        f"{event_time:%Y-%m-%dT%H:%M:%S}Z",
        f"{event_time:%Y-%m-%dT%H:%M:%S}.9999999Z",
        local_time.isoformat(),
    ]
    invalid_times = [
        "",
        "2026-02-30T00:00:00Z",
        "2026-04-24T24:00:00Z",
        "2026-04-24 10:00:00",
        1777000000,
    ]
    caller = _random_caller(rng)
    session = {
        "sessionIssuer": {
            "arn": rng.choice([*ROLES[:3], "", None]),
            "principalId": rng.choice(["AROA1", "", None]),
            "userName": f"name-{fetch_seq}",
        },
        "attributes": {
            "mfaAuthenticated": rng.choice(["true", True, "false"]),
            "creationDate": rng.choice([*valid_times, *invalid_times]),
        },
    }
    identity = {
        "type": caller["identity_type"],
        "principalId": caller["principal_id"],
        "arn": caller["identity_arn"],
        "accountId": caller["identity_account"],
        "invokedBy": _value_or_null(
            rng, f"{rng.choice([*INVOKERS, 'new'])}.cloud.example", 0.5
        ),
        "sessionContext": rng.choice([session, session, session, "none", []]),
    }
    payload_resources = [
        {"type": "t", "ARN": "a", "accountId": "001"},
        {"ResourceType": "", "ResourceName": "n"},
        None,
        3,
    ]
    payload = {
        "eventTime": rng.choice(valid_times * 8 + invalid_times),
        "userIdentity": rng.choice([identity] * 9 + ["nobody"]),
        "awsRegion": "north-1",
        "userAgent": rng.choice(USER_AGENTS),
        "errorCode": rng.choice(ERROR_CODES),
        "managementEvent": rng.choice([True, "true", False]),
        "requestParameters": _random_request_parameters(rng),
        "responseElements": rng.choice([{"ok": [1, None]}, "text", 0, []]),
        "resources": rng.choice([rng.sample(payload_resources, rng.randrange(4)), {}]),
    }
    envelope_resources = [
        {"resource_type": "t", "resource_name": ""},
        {"resource_name": "n"},
        None,
    ]
    return {
        "fetch_seq": fetch_seq,
        "event_id": rng.choice([existing_event["event_id"]] * 20 + ["", None]),
        "event_name": _value_or_null(rng, rng.choice(API_CALLS)[1]),
        "event_source": rng.choice(
            [existing_event["event_source"]] * 20
            + [f"new-{fetch_seq}.cloud.example", "", None]
        ),
        "envelope_time": _value_or_null(
            rng, event_time + timedelta(days=rng.choice([0, 0, 0, 0, 2]), seconds=0.5)
        ),
        "user_name": f"user-{fetch_seq}",
        "access_key_id": rng.choice([ACCESS_KEYS[0], None, None]),
        "read_only": rng.choice(["true", "TRUE", "tRue", "false", None]),
        "resources": _value_or_null(
            rng, rng.sample(envelope_resources, rng.randrange(3))
        ),
        "payload": _random_json(rng, payload, 0.95),
    }


def _random_page(rng: random.Random, page_id: int, envelopes: list[dict]) -> dict:
    entries = [
        {
            "EventId": row["event_id"],
            "EventSource": row["event_source"],
            "EventTime": rng.choice(
                [
                    1777000000,
                    1777000000.75,
                    "1777000000",
                    "2026-05-01T01:00:00.9-02:00",
                    "n/a",
                ]
            ),
            "ReadOnly": rng.choice([True, "False", None]),
            "Resources": rng.choice([[{"ResourceName": "n"}, None], [], None, "none"]),
            "Payload": row["payload"],
        }
        for row in rng.sample(envelopes, 5)
    ]
    return {
        "page_id": page_id,
        "body": _random_json(
            rng, {"Events": [*entries, None, 1], "NextToken": "n"}, 0.9
        ),
    }


def _random_fact(rng: random.Random, event: dict) -> dict:
    foreign_keys = {
        name: rng.randint(-4, 22)
        for name, dtype in tables.FACTS.columns.items()
        if dtype == "bigint"
    }
    nullable_keys = {
        name: _value_or_null(rng, foreign_keys[name], 0.5)
        for name in ("issuer_id", "error_code_id")
    }
    return {
        **{name: event.get(name) for name in tables.FACTS.columns},
        **foreign_keys,
        **nullable_keys,
    }


def _random_identity(rng: random.Random, identity_id: int) -> dict:
    return {
        "identity_id": identity_id,
        **_random_caller(rng),
        "invoker_id": _value_or_null(rng, rng.randint(12, 24), 0.5),
    }


def _random_issuer(rng: random.Random, issuer_id: int) -> dict:
    natural_key = {
        "issuer_arn": rng.choice([ROLES[0], None]),
        "issuer_principal_id": rng.choice(["AROA1", None]),
    }
    return {"issuer_id": issuer_id, **natural_key, "issuer_name": f"stored-{issuer_id}"}
