"""Column expressions shared by the analyses: value cleansing and display labels."""
