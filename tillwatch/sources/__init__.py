"""Readers and writers for ledgers, CSV exports, reports and incremental tables."""
