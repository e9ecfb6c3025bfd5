"""Composed jobs over the ledger: imports, price enrichment and edit merging."""
