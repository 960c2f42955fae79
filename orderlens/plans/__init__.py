"""plans of orderlens."""
