"""Triage reports: ownership of fixes, root causes of failures, and gaps in checklist coverage."""
