"""Whole jobs over a data folder: each takes a session and the folder and returns a DataFrame."""
