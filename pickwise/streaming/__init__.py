"""Continuously updated recommendations driven by a stream of lookup cells."""
