"""Batch jobs. Each reads input directories, writes its tables in a single commit, and is safe to rerun.

A report's latest commit supersedes earlier ones, so its tables are read with `CommitFolder.latest`.
"""
