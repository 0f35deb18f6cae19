"""Readers: tables of a data folder, generic file/table sources, landed payloads and raw purchases."""
