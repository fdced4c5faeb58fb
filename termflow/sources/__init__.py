"""Table, text-folder and stream sources."""
