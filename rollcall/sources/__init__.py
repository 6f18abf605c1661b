"""Readers: export tables, report grids and drop-folder files."""
