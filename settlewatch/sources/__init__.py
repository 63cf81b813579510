"""Data sources and sinks: the payment topic, the settlement folder, stored tables and the run log."""
