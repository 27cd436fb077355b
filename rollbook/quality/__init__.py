"""Data quality checks to review before an upload. Each returns its findings as rows, and none blocks an export."""
