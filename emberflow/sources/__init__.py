"""Readers for tables, files, message logs, sockets and in-memory rows, always with a declared schema."""
