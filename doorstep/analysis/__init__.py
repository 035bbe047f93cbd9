"""Analyses of decided attempts: patterns, outliers and input data quality checks."""
