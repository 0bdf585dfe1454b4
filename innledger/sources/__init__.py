"""Readers and writers for exports, the landing folder, lake tables and scratch space."""
