"""Data quality checks, audits and the summary scorecard."""
