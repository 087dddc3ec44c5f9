"""Report plans: published rows, the report table, exports, state tables and jobs."""
