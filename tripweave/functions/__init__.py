"""Column expressions for clock times, coordinates, CSV text and row ordering."""
