SELECT * FROM {{enriched}}
WHERE lower(identity_type) IN ('iamuser', 'assumedrole', 'samluser', 'webidentityuser')
    AND regexp_matches(lower(user_agent), 'mozilla|safari|chrome|firefox')
    AND NOT contains(lower(user_name), 'service')
    AND lower(event_name) NOT IN ('consolelogin', 'checkmfa')
