"""Spark runtime utilities: file system access, shared scratch storage and plan evaluation."""
