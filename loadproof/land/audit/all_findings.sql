-- The logged findings and those of the side checks.
FROM ${logged_findings} UNION ALL FROM ${provision_side_findings}
