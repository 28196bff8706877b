"""Distributed building blocks that the operators share, composed from DataFrame operations."""
