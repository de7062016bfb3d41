"""Readers for message archives, message streams and catalog metadata."""
