"""Market statistics over ticks, staged bars and the front-month history."""
