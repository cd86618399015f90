"""Premium accounting and portfolio views, built on the ledger."""
