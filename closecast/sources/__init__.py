"""Readers for warehouse reports and manually maintained planning sheets, with explicit schemas."""
