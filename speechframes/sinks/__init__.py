"""Where results go: text part files, caller callbacks and keyed tables."""
