"""Readers for landed tables, downloaded workbooks and manually maintained lists, all with explicit schemas."""
