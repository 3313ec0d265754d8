"""Weakly supervised toxicity detection: voters, a label model and a linear classifier."""
