"""Reading raw exports and storing tables in the session catalog."""
