"""operators of orderlens."""
