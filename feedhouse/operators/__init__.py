"""Generic DataFrame operators, parameterized by column name and independent of any one table."""
