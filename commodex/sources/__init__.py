"""Sources: the landing area and the payloads landed in it."""
