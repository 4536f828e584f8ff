"""Weather station queries."""
