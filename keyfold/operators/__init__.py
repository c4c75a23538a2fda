"""Generic operators of keyed logs: record transforms, keyed aggregates,
running scans and user-supplied folds."""
