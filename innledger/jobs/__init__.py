"""Batch jobs that read and write persisted tables."""
