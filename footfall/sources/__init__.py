"""Readers that load the programme's tables from files or a database and validate their schemas."""
