"""Readers for raw and reference tables, validation and de-duplication."""
