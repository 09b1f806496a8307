SELECT * FROM {{credential_sources}}
