"""The write path: validate queued commands, check them against the constraints, and apply them to the tables."""
