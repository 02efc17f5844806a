"""Readers and writers: stored tables, request bodies, CSV backups, snapshots and models."""
