"""Models fitted to the front-month history."""
