"""Table access, JSON sources and sinks, and append-only change logs."""
