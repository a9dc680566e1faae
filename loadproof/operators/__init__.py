"""Schema-agnostic DataFrame operators: checks, reports, joins, merges and graphs."""
