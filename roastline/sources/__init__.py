"""Input tables, CSV exchange and the shared folder jobs write to."""
