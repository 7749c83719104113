"""Readers for landing data and storage for the persistent tables that jobs maintain."""
