"""Synthetic workloads of configurable size: random records for load tests, and pi estimation."""
