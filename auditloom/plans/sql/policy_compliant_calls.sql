SELECT * EXCLUDE (verdict, reasons) FROM {{launch_verdicts}} WHERE verdict = 'compliant'
