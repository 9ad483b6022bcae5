"""Training, saving, scoring and validation of temperature forecast models."""
