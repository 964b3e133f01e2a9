"""End-to-end jobs (ingest, registry replay, ledger, reports) and their storage."""
