"""Feature encoding, elastic-net regressions and their evaluation."""
