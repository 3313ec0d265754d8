"""Company listings, listing history, and matching of event subjects to listed companies."""
