"""Audit and supporting jobs for a land system (leases, tracts, wells and owners)."""
