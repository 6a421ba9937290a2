"""Plan, run and audit large-scale sorts of binary records and pairs."""
