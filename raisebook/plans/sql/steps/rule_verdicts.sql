-- One row per clean filing and rule.
UNPIVOT (SELECT * EXCLUDE (has_any_issue, quality_tier) FROM audit_filings)
ON COLUMNS(* EXCLUDE ingest_seq) INTO NAME issue_type VALUE fires
