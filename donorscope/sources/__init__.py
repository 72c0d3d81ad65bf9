"""Reading CRM extracts, checking their columns and writing report tables."""
