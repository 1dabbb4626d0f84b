"""Readers: landing lines, stored tables, raw text files and JDBC sources."""
