"""Readers that parse landing zone files and clinical messages into typed rows."""
