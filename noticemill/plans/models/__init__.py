"""Models trained on announcements, events and scores."""
