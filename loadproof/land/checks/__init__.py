"""Land checks grouped by subject, for validating part of a load without running the full audit."""
