"""Runnable queries and jobs over an input folder, and their reference SQL."""
