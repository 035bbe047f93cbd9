"""Audit jobs. Each job composes operators and writes its results to a workspace."""
