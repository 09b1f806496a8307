-- Events with their UTC clock time, their readable JSON, and lower-case copies of the text that is matched.
SELECT
    *,
    timezone('UTC', event_time) AS utc,
    isodow(utc) <= 5 AND hour(utc) BETWEEN 9 AND 18 AS in_office_hours,
    lower(event_name) AS op,
    lower(event_source) AS src,
    lower(identity_type) AS kind,
    lower(invoked_by) AS via,
    lower(user_agent) AS client,
    lower(error_code) AS err,
    CASE WHEN error_code IS NULL THEN 'OK' ELSE 'ERROR' END AS ok_or_error,
    try_cast(request_parameters AS JSON) AS params,
    try_cast(response_elements AS JSON) AS response
FROM audit_events
