"""``Column -> Column`` helpers."""
