FROM ${logged_findings} WHERE status != 'PASS'
