"""Data quality audits: warehouse constraint checks and pre-load feed analysis."""
