"""Readers for what the schools send: landed tables, and CSV, HTML and XLSX documents as rows of cells."""
