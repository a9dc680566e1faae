"""Registry of the land jobs and streams available from the CLI, keyed by name."""

from loadproof.land.audit import jobs, overview
from loadproof.land.estimates import profiles, suggestions
from loadproof.land.repair import (
    accounting,
    defaults,
    interest_lines,
    links,
    promotion,
    tract_numbers,
)
from loadproof.land.streams import watches
from loadproof.land.triage import (
    blind_spots,
    causes,
    documents,
    linked,
    owners,
    plausibility,
    rollups,
)

# Read-only jobs, called with (spark, source).
REPORTS = {
    job.__name__: job
    for job in (
        jobs.load_staging,
        jobs.audit_before_setup,
        overview.status_scorecard,
        overview.failure_message_counts,
        overview.record_worklist,
        overview.review_sample,
        overview.approx_failing_records,
        rollups.agreement_readiness,
        rollups.unit_worklist,
        rollups.owner_exposure,
        blind_spots.orphan_records,
        blind_spots.dangling_links,
        blind_spots.unenforced_checklist_rules,
        plausibility.implausible_values,
        plausibility.reloaded_records,
        plausibility.oversubscribed_tracts,
        plausibility.well_header_differences,
        causes.invalid_code_combinations,
        causes.landgrid_gaps_by_county,
        causes.payee_imbalances,
        causes.well_value_differences,
        causes.accounting_unmatched_numbers,
        owners.owner_match_candidates,
        owners.duplicate_owner_groups,
        linked.linked_entity_groups,
        linked.failure_reach,
        profiles.missing_value_profile,
        profiles.approx_frequent_owner_numbers,
        profiles.approx_owner_number_coverage,
        profiles.approx_imbalance_quantiles,
    )
}

# Read-only jobs with the same signature, run on the document register and its file listing.
DOCUMENT_REPORTS = {
    job.__name__: job
    for job in (documents.document_file_audit, documents.unclaimed_files)
}

# Jobs that write tables, called with (spark, source, output).
REPAIRS = {
    job.__name__: job
    for job in (
        jobs.audit_rerun_after_fixes,
        defaults.fix_doi_defaults,
        defaults.fix_client_defaults,
        interest_lines.fix_company_interest_types,
        interest_lines.quarantine_interest_lines,
        links.fix_one_way_links,
        links.fix_asset_tract_duplicates,
        tract_numbers.fix_tract_numbers,
        accounting.merge_well_interests,
        accounting.upsert_owners,
        suggestions.suggest_jib_category,
        suggestions.estimate_provision_amounts,
        promotion.promote_ready_agreements,
    )
}

# Streaming jobs, called with (staging, landing, output).
WATCHES = {
    job.__name__.removeprefix("watch_"): job
    for job in (
        watches.watch_interest_lines,
        watches.watch_daily_failure_rates,
        watches.watch_owner_feed,
        watches.watch_one_way_links,
        watches.watch_payee_totals,
        watches.watch_well_tract_duplicates,
    )
}
