"""DataFrame operators: CDC state, cohort rows, measures, diagnostics, identities, scoring."""
