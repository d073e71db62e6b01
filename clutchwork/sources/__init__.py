"""Readers, writers and the persistent tables that jobs maintain."""
