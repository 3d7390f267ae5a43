"""Raw input sources: landing tables and record extraction for each delivery method."""
