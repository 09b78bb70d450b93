"""Keeping the fix table current as the feed delivers pings day by day."""
