"""Payment reconciliation and run monitoring on Apache Spark."""
