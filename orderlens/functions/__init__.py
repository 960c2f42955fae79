"""functions of orderlens."""
