"""Graph analysis of companies linked by ownership, counterparty events and shared names."""
