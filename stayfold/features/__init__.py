"""Point-in-time model features that use only data available at booking time."""
