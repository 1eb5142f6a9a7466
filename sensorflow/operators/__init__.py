"""DataFrame-to-DataFrame operators: windows, sessions, ordered scans, aggregates."""
