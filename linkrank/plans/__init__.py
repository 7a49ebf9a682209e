"""Whole jobs and table-driven reports built from the operators."""
