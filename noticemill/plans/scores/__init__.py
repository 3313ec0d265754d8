"""Company status and score records: validation, ranking, summaries and links to events."""
