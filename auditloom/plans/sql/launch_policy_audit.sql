SELECT * FROM {{launch_verdicts}}
