"""Analyses of audit events.

Each is a function from flat events, the columns of ``audit_events``, to a DataFrame, so they compose with filters and
with ``DataFrame.transform``. Ranked reports come in their order. Results that grow with the log are left unsorted,
because a total order would cost a shuffle that most readers do not need.

Most only build a plan. Those that follow timelines, spans or graphs also run jobs when they are called, to find hot
keys or to keep an intermediate result in the shared work folder.
"""
