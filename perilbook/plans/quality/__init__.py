"""Data quality audits that explain excluded, duplicated and misinterpreted data in the report."""
