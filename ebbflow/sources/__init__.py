"""Readers and writers for the study's tables."""
