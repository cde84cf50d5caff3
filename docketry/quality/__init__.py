"""The data quality gate, with diagnostics and profiling to explain its results."""
