"""Bronze, silver and gold tables computed directly from a landing folder."""
