"""Readers for the topic and the stored tables."""
