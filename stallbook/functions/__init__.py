"""Column expressions for parsing messy spreadsheet values. All of them run natively in the JVM."""
