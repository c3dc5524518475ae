"""Readers of the landing area, the IP-location file and stored tables."""
