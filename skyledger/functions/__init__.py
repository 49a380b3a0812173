"""Column expressions for exact rounding, calendar fields, weather categories, geometry and display formatting."""
