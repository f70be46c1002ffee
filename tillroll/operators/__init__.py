"""DataFrame-to-DataFrame operators: cleaning, audits, star schema and metrics."""
