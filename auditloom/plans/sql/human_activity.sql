SELECT * FROM {{human_calls}}
