"""Rule-based classifiers for events, callers, clients and services. The first matching rule takes precedence."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditloom.functions.columns import first_match, all_not_null
from auditloom.functions.text import (
    contains_any,
    equals_any,
    is_service,
    starts_with_any,
)

# Verbs in operation names. Attach, Detach and Process affect call counts but not the service pattern.
CHANGE_VERBS = (
    "Create",
    "Put",
    "Update",
    "Delete",
    "Register",
    "Add",
    "Remove",
    "Modify",
)
WRITE_VERBS = (*CHANGE_VERBS, "Attach", "Detach")
READ_VERBS = ("Get", "List", "Describe", "Query", "Scan", "Search", "Fetch", "View")
DISPATCH_VERBS = ("Invoke", "Send", "Publish")
ACTION_VERBS = (*DISPATCH_VERBS, "Process")

# Service name keywords for each domain.
SERVICE_DOMAINS = {
    "DataStorage": ("s3", "dynamodb", "rds"),
    "Messaging": ("sns", "sqs", "eventbridge"),
    "Security": ("iam", "kms", "secretsmanager"),
    "Observability": ("cloudwatch", "logs", "xray"),
    "Compute": ("ec2", "ecs", "eks"),
    "Infrastructure": ("cloudformation", "terraform", "cloudcontrol"),
}

# Provisioning tools that can be identified from the user agent.
PROVISIONING_TOOLS = ("terraform", "pulumi", "kops", "eksctl", "cloudformation")

# The service behind each layer of a serverless application.
LAYERS = {"1_entry": "apigateway", "2_compute": "lambda", "3_storage": "dynamodb"}

# Exclusive upper bound of each latency class, in milliseconds.
LATENCY_LIMITS = {"fast": 10, "normal": 100, "slow": 500}

# Error code prefixes that indicate an authorization failure.
AUTHORIZATION_ERRORS = ("AccessDenied", "Unauthorized", "Forbidden")

# An operation is a permission change if its name contains one of these verbs and one of these objects.
PERMISSION_VERBS = ("Create", "Delete", "Put", "Attach", "Detach")
PERMISSION_OBJECTS = ("Role", "Policy", "User", "Group", "AccessKey")

# IAM operations that can expand a principal's permissions or issue credentials for it.
GRANTING_OPERATIONS = (
    "AddUserToGroup",
    "AttachGroupPolicy",
    "AttachRolePolicy",
    "AttachUserPolicy",
    "CreateAccessKey",
    "CreateLoginProfile",
    "CreatePolicyVersion",
    "DeleteGroupPolicy",
    "DeleteRolePermissionsBoundary",
    "DeleteRolePolicy",
    "DeleteUserPermissionsBoundary",
    "DeleteUserPolicy",
    "DetachGroupPolicy",
    "DetachRolePolicy",
    "DetachUserPolicy",
    "PutGroupPolicy",
    "PutRolePermissionsBoundary",
    "PutRolePolicy",
    "PutUserPermissionsBoundary",
    "PutUserPolicy",
    "SetDefaultPolicyVersion",
    "UpdateAssumeRolePolicy",
    "UpdateLoginProfile",
)

UNKNOWN_CLIENT_LABEL_LENGTH = 50


def has_identity_type(*types: str) -> Column:
    """True where the caller has one of the given identity types."""
    return equals_any("identity_type", *types)


def user_agent_contains(*substrings: str) -> Column:
    """True where the user agent contains any of the given substrings."""
    return contains_any("user_agent", *substrings)


def is_role_assumption() -> Column:
    """True for any ``AssumeRole*`` call, whether or not it succeeded."""
    return starts_with_any("event_name", "AssumeRole")


def is_permission_change() -> Column:
    """True for operations that modify permissions."""
    return contains_any("event_name", *PERMISSION_VERBS) & contains_any(
        "event_name", *PERMISSION_OBJECTS
    )


def can_grant_access() -> Column:
    """True for IAM calls that can escalate privileges, including policy removals, which can lift an explicit deny."""
    return is_service("event_source", "iam") & equals_any(
        "event_name", *GRANTING_OPERATIONS
    )


def is_gateway_call() -> Column:
    """True where a request enters an application through API Gateway."""
    return is_service("event_source", "apigateway") & contains_any(
        "event_name", "Invoke", "Execute"
    )


def is_authorization_error() -> Column:
    """True where a call failed because the caller lacked permission."""
    return starts_with_any("error_code", *AUTHORIZATION_ERRORS)


def contains_authorization_error() -> Column:
    """Like ``is_authorization_error``, but also behind a prefix, as in ``Client.UnauthorizedOperation``."""
    return starts_with_any(
        F.regexp_replace("error_code", r"(?s)^.*[.:#]", ""), *AUTHORIZATION_ERRORS
    )


def is_access_denied() -> Column:
    """True for ``AccessDenied*`` errors, which are typical of permission probing."""
    return starts_with_any("error_code", "AccessDenied")


def outcome_code() -> Column:
    """Return the error code for a failed call, otherwise ``OK``."""
    return F.coalesce("error_code", F.lit("OK"))


def outcome_flag() -> Column:
    """Return ``ERROR`` for a failed call, otherwise ``OK``."""
    return F.when(all_not_null("error_code"), "ERROR").otherwise("OK")


def credential_source() -> Column:
    """Classify the type of credential used for a call."""
    is_assume_role = equals_any("event_name", "AssumeRole")
    rules = {
        "long_term_key": has_identity_type("IAMUser"),
        "service_assumes_role": is_assume_role & has_identity_type("AWSService"),
        "role_session": starts_with_any("principal_id", "AROA") & ~is_assume_role,
        "service_principal": all_not_null("invoked_by"),
        "aws_service": has_identity_type("AWSService"),
        "mfa_session": F.col("mfa_authenticated"),
        "sdk_session": user_agent_contains("botocore"),
        "cli": user_agent_contains("aws-cli"),
    }
    return first_match(rules, "other")


def actor_class() -> Column:
    """Classify the caller as a human, application or service, falling back to the raw identity type."""
    rules = {
        "iam_user": has_identity_type("IAMUser"),
        "console_human": has_identity_type("AssumedRole")
        & user_agent_contains("Mozilla"),
        "role_application": has_identity_type("AssumedRole"),
        "aws_service": has_identity_type("AWSService"),
        "cross_service": all_not_null("invoked_by"),
    }
    return first_match(rules, F.col("identity_type"))


def client_class() -> Column:
    """Classify the client tool by user agent, falling back to the truncated user agent for unknown tools."""
    rules = {
        "cli": user_agent_contains("aws-cli"),
        "boto3": user_agent_contains("boto3"),
        "web_console": user_agent_contains("console") & user_agent_contains("Mozilla"),
        "other_console": user_agent_contains("console"),
        **{tool: user_agent_contains(tool) for tool in PROVISIONING_TOOLS},
        "aws_service": user_agent_contains("AWSService")
        | is_service("user_agent", "autoscaling"),
        "botocore": user_agent_contains("botocore"),
        "other_sdk": user_agent_contains("aws-sdk-"),
        "no_agent": F.isnull("user_agent"),
    }
    return first_match(rules, F.substring("user_agent", 1, UNKNOWN_CLIENT_LABEL_LENGTH))


def interactive_client() -> Column:
    """Classify the client as ``cli``, ``boto3`` or ``console``. Return null for any other client."""
    return first_match(
        {
            "cli": user_agent_contains("aws-cli"),
            "boto3": user_agent_contains("boto3"),
            "console": user_agent_contains("Mozilla"),
        }
    )


def operation_category() -> Column:
    """Derive an operation's category from its name."""
    rules = {
        "ConfigRead": starts_with_any("event_name", "Get", "List"),
        "ConfigWrite": starts_with_any(
            "event_name", "Create", "Update", "Put", "Delete"
        ),
        "Execution": contains_any("event_name", "Invoke"),
        "Security": contains_any("event_name", "Permission", "Policy"),
        "Tagging": contains_any("event_name", "Tag"),
    }
    return first_match(rules, "Other")


def service_pattern(changes: Column, reads: Column, dispatches: Column) -> Column:
    """Classify a service's behaviour pattern by whether it has any change, read or dispatch calls."""
    return first_match(
        {"ReadOnly": ~changes, "WriteOnly": ~reads, "ActionBased": dispatches}, "CRUD"
    )


def service_domain(is_invoked: Column) -> Column:
    """Derive a service's domain from its name. Invoked services run code, so are always ``Compute/Orchestration``."""
    name_rules = {
        domain: contains_any("event_source", *keywords)
        for domain, keywords in SERVICE_DOMAINS.items()
    }
    return first_match({"Compute/Orchestration": is_invoked, **name_rules}, "Other")


def architecture_layer() -> Column:
    """Map a call to its serverless application layer. Labels sort from the entry layer inwards."""
    return first_match(
        {
            layer: is_service("event_source", service)
            for layer, service in LAYERS.items()
        },
        "4_other",
    )


def latency_class(latency_ms: Column) -> Column:
    """Bucket a step's latency. A null latency matches no threshold and is classified as ``very_slow``."""
    return first_match(
        {label: latency_ms < threshold for label, threshold in LATENCY_LIMITS.items()},
        "very_slow",
    )


def error_class() -> Column:
    """Classify a failure as an authorization, authentication or service error."""
    rules = {
        "authorization": is_authorization_error(),
        "authentication": contains_any("error_code", "Signature", "ExpiredToken"),
    }
    return first_match(rules, "service")
