"""Initial data load for an airline: import its files, generate its schedule, and publish its rows as events."""
