"""Job monitoring reports: load history, failures and compute cost."""
