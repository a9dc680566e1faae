"""Audit components: rules, rule files, waivers, the stored log, the report and its sign-offs."""
