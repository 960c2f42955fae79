"""sources of orderlens."""
