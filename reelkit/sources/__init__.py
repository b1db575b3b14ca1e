"""Readers for the service's raw inputs: tables, text files, bus captures and scrapes."""
