"""Entity resolution and geospatial analysis of applicants."""
