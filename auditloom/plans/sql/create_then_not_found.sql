SELECT * FROM {{missing_after_create}}
