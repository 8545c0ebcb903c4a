"""Readers of the input tables and writers of the star schema and exports."""
