"""Readers for the ledger's inputs: transaction tables, raw CSV drop files,
landed rate documents, the rate message topic and the rate backfill fetcher."""
