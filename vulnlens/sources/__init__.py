"""Readers of landed source files: catalogs, feeds and their raw documents."""
