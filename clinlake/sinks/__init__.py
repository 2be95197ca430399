"""Table storage and safe overwrites."""
