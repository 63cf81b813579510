"""Health metrics for pipeline runs, with anomaly detection and explanation."""
