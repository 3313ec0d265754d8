"""Phrase and company name extraction from announcement text."""
