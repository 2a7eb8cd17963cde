"""Shared utilities for corpus operators: executor-side array helpers, column expressions and block aggregation."""
