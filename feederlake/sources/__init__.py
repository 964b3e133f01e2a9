"""Readers for the raw tables and parsers for inbound device messages."""
