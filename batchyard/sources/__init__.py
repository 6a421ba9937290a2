"""Readers and writers. Paths may lie on any file system that the session can reach."""
