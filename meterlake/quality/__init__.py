"""Data quality audits for issues that the cleaning rules do not catch."""
