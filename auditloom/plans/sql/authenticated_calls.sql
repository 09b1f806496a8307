SELECT * FROM {{authenticated}}
