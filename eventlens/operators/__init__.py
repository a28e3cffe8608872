"""DataFrame operators: windows, rankings, sequences, progress audits, words."""
