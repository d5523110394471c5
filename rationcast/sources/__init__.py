"""Readers and writers for input tables, delivered files, published outputs and scratch space."""
