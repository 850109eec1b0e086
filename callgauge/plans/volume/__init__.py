"""Call volume metrics by institution and API."""
