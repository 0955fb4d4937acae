"""Data quality gates that block invalid months, plus profiling and audits to diagnose failures."""
