"""Readers and writers for input tables, JSON Lines files, published outputs and saved models."""
