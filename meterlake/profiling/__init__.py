"""Data profiling: exact, incremental and approximate profiles, and stratified sampling."""
