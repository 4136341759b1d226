"""Whole jobs built from the operators: batch scoring, publishing to the
result store and incremental re-publishing."""
