"""Finance, operations and data quality reports over the bronze, silver and gold layers."""
