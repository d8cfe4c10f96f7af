"""Readers and writers for stored tables, vitals files and exports."""
