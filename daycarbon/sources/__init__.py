"""Typed readers of the inputs, landed feed pages, and table writers."""
