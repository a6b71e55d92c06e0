"""Reading raw tables and landing folders, and storing results."""
